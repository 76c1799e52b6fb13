"""Word and number pairs: the secondary sort and its first row per word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.functions import field, int32, int64, parsed_rows, split_fields
from linesmith.operators.ordering import with_position

SEP = "\t"


def pairs(lines: DataFrame, bits: int = 64) -> DataFrame:
    """``(file_name, line_no, word, num)`` of lines with two fields or more and an integer field 1."""
    parse = int64 if bits == 64 else int32
    f = F.col("f")
    parsed = parsed_rows(
        lines,
        ["file_name", "line_no"],
        split_fields(F.col("line"), SEP),
        [F.size(f).alias("n"), field(f, 0).alias("word"), parse(field(f, 1)).alias("num")],
    )
    return parsed.filter((F.col("n") >= 2) & F.col("num").isNotNull()).select("file_name", "line_no", "word", "num")


def secondary_sort(lines: DataFrame, bits: int = 64) -> DataFrame:
    """Pairs ranked by word ascending, then number descending; equal pairs are consecutive."""
    ranked = with_position(
        pairs(lines, bits), [F.col("word").asc(), F.col("num").desc()], tiebreak=["file_name", "line_no"]
    )
    return ranked.select("position", "word", "num")


def top_per_word(lines: DataFrame) -> DataFrame:
    """Greatest number and number of pairs of each word."""
    return pairs(lines).groupBy("word").agg(F.max("num").alias("top_num"), F.count(F.lit(1)).alias("pairs"))
