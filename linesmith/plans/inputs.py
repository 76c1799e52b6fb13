"""Jobs over the input data sets as a whole: counts, file names and file inventories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.operators.inputs import record_counts as count_records
from linesmith.operators.ordering import with_position
from linesmith.sources import LINE_TABLES, file_inventory as list_files, file_names, read_line_table


def record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and lines of each line table."""
    tables = {name: read_line_table(spark, tables_dir, name).select("file_name") for name in LINE_TABLES}
    return count_records(tables)


def input_file_names(spark: SparkSession, root: str, relative_to: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Base names of the files below ``root`` ranked by name then path, and the file count.

    Files are listed, never read, and each appears once however many splits
    a reader would cut it into.
    """
    names = file_names(spark, root, relative_to)
    ranked = with_position(names, [F.col("name").asc(), F.col("file_name").asc()]).select(
        "position", "name", "file_name"
    )
    count = names.agg(F.count(F.lit(1)).alias("files"))
    return ranked, count


def file_inventory(spark: SparkSession, root: str, relative_to: str | None = None) -> DataFrame:
    """Path, name and length of every file below ``root``."""
    return list_files(spark, root, relative_to)


# DuckDB SQL that states the record counts over the five line tables.
RECORD_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(DISTINCT file_name) AS files, count(*) AS lines FROM {name}"
    for name in LINE_TABLES
)
