"""Jobs over word and number pairs (``pair_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linesmith.operators import pairs as p
from linesmith.sinks import delimited, write_ordered_lines
from linesmith.sources import read_line_table
from linesmith.plans.sql import PAIR_FIELDS, int_sql


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, "pair_lines")


def secondary_sort_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs by word ascending then 64-bit number descending."""
    return p.secondary_sort(_lines(spark, tables_dir), bits=64)


def secondary_sort_pairs_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs by word ascending then 32-bit number descending."""
    return p.secondary_sort(_lines(spark, tables_dir), bits=32)


def run_secondary_sort_pairs(spark: SparkSession, tables_dir: str, out: str, bits: int = 64) -> DataFrame:
    """Write ``word num`` lines in order."""
    result = p.secondary_sort(_lines(spark, tables_dir), bits=bits)
    write_ordered_lines(result, delimited("word", "num", sep=" "), ["position"], out)
    return result


def pair_top_per_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest number and pair count per word."""
    return p.top_per_word(_lines(spark, tables_dir))


# DuckDB SQL that states each job's result over the ``pair_lines`` table.

SECONDARY_SORT_PAIRS_SQL = f"""WITH {PAIR_FIELDS},
p AS (SELECT f[1] AS word, {int_sql('f[2]')} AS num FROM pair_split WHERE len(f) >= 2)
SELECT row_number() OVER (ORDER BY word, num DESC) AS position, word, num FROM p WHERE num IS NOT NULL"""

SECONDARY_SORT_PAIRS_INT_SQL = f"""WITH {PAIR_FIELDS},
p AS (SELECT f[1] AS word, {int_sql('f[2]', 'INTEGER')} AS num FROM pair_split WHERE len(f) >= 2)
SELECT row_number() OVER (ORDER BY word, num DESC) AS position, word, num FROM p WHERE num IS NOT NULL"""

PAIR_TOP_PER_WORD_SQL = f"""WITH {PAIR_FIELDS},
p AS (SELECT f[1] AS word, {int_sql('f[2]')} AS num FROM pair_split WHERE len(f) >= 2)
SELECT word, max(num) AS top_num, count(*) AS pairs FROM p WHERE num IS NOT NULL GROUP BY word"""
