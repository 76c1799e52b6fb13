"""Counts over whole input data sets: files and lines of each line table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def record_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(dataset, files, lines)`` per named line table; headers and blank lines count."""
    parts = [
        df.agg(F.countDistinct("file_name").alias("files"), F.count(F.lit(1)).alias("lines")).select(
            F.lit(name).alias("dataset"), "files", "lines"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
