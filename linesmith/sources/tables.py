"""Parquet copies of the raw input, one row per line.

Each table has ``file_name`` (path of the input file), ``line_no`` (0-based
position in the file) and the line itself: ``line`` as text, or ``raw`` bytes
for the GBK member exports.  Selecting the columns up front keeps the scan's
``ReadSchema`` to what a job needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The five line tables and the column that holds each line.
LINE_TABLES = {
    "flow_lines": "line",
    "ticket_lines": "line",
    "member_lines": "raw",
    "text_lines": "line",
    "pair_lines": "line",
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``(file_name, line_no, line)`` of one text line table."""
    value = LINE_TABLES[name]
    return spark.read.parquet(table_path(tables_dir, name)).select("file_name", "line_no", value)


def read_member_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_name, line_no, raw)`` of the GBK member exports."""
    return read_line_table(spark, tables_dir, "member_lines")
