"""Input files on any Hadoop-compatible file system, read as line tables or listed as file tables.

Lines end in a single ``\\n``; a ``\\r`` before it stays part of the line.
Every line keeps its exact 0-based position in its file, which the header
rule and byte offsets need, and files are read split by split however large
they are.  ``file_name`` is the path below the folder that was read.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


#: File streams skip files much older than the newest one unless told otherwise;
#: files that were moved or restored with their old times must not be lost.
ANY_AGE = "36500d"

#: Bytes of new files that a stream takes into one micro-batch.  Each batch has a fixed
#: cost, so their number must follow the amount of text and not the number of files.
BATCH_BYTES = 1 << 30


def arriving_text(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The text source over files as they arrive: ``BATCH_BYTES`` of files a micro-batch, or at most ``max_files``."""
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.option("maxFileAge", ANY_AGE).option(*limit).text(path, lineSep="\n")


def _root_marker(root: str) -> str:
    """The path part of ``root`` as it appears in Spark's qualified file paths, ending in '/'.

    ``hdfs://nn:8020/logs`` gives ``/logs/``, ``file:/tmp/x`` gives ``/tmp/x/``
    and a relative local path is made absolute.
    """
    if "://" in root:
        rest = root.split("://", 1)[1]
        path = rest[rest.index("/"):] if "/" in rest else "/"
    elif root.startswith("file:"):
        path = root[len("file:"):]
    else:
        path = os.path.abspath(root)
    return path.rstrip("/") + "/"


def relative_path(file_path: Column, root: str) -> Column:
    """``file_path`` without everything up to and including ``root``."""
    marker = _root_marker(root)
    start = F.locate(marker, file_path)
    return F.when(start > 0, file_path.substr(start + len(marker), F.lit(1 << 30))).otherwise(file_path)


def number_lines(raw: DataFrame, root: str) -> DataFrame:
    """``(file_name, line_no, line)`` from text-source rows with ``_path``, ``_block`` and ``line``.

    ``_path`` and ``_block`` are the row's ``_metadata.file_path`` and
    ``file_block_start``.  A line belongs to the split it starts in; its
    position in its file is its index inside its split plus the lines of the
    file's earlier splits, counted in a table of one row per split.
    """
    rows = raw.withColumn("_row", F.monotonically_increasing_id())
    splits = rows.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before")
    )
    return rows.join(starts, ["_path", "_block"]).select(
        relative_path(F.col("_path"), root).alias("file_name"),
        (F.col("_before") + F.col("_row") - F.col("_first")).alias("line_no"),
        "line",
    )


def text_source_columns(text: DataFrame) -> DataFrame:
    """The columns ``number_lines`` needs, from a text source (batch or stream)."""
    return text.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def read_text_lines(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """``(file_name, line_no, line)`` of UTF-8 text files under ``root`` (recursively), split as usual."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return number_lines(text_source_columns(reader.text(root, lineSep="\n")), root)


def binary_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, raw)`` from numbered text-source lines, each line's bytes as stored.

    The text source does not decode lines: each row holds the line's bytes
    as read, so casting back to binary gives them exactly, valid UTF-8 or
    not.  No GBK byte is 0x0A, so splitting GBK files on '\\n' is safe.
    """
    return lines.select("file_name", "line_no", F.col("line").cast("binary").alias("raw"))


def read_binary_lines(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """``(file_name, line_no, raw)`` of files under ``root``, lines kept as raw bytes, split as usual."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return binary_lines(number_lines(text_source_columns(reader.text(root, lineSep="\n")), root))


def file_inventory(spark: SparkSession, root: str, relative_to: str | None = None) -> DataFrame:
    """``(path, name, length)`` of every file below ``root``, without reading file contents.

    ``content`` is never selected, so the binary-file source only lists files.
    Paths are relative to ``relative_to`` (default ``root``).
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(relative_path(F.col("path"), relative_to or root).alias("path"), F.col("length"))
    )
    return listing.select("path", F.substring_index("path", "/", -1).alias("name"), F.col("length").cast("bigint"))


def file_names(spark: SparkSession, root: str, relative_to: str | None = None) -> DataFrame:
    """``(file_name, name)`` of every file below ``root``; each file once, however it is split."""
    return file_inventory(spark, root, relative_to).select(F.col("path").alias("file_name"), "name")
