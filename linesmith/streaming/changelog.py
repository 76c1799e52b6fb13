"""Changelog tables: each micro-batch appends the rows it changed under ``batch_id=<n>/``.

The current value of a key is its row from the greatest batch id (or, for
stateful rows that carry one, the greatest ``version``).  A replayed batch
overwrites its own folder, which makes the sink idempotent.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def write_batch(df: DataFrame, changelog: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``changelog/batch_id=<batch_id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(os.path.join(changelog, f"batch_id={batch_id}"))


def latest_rows(spark: SparkSession, changelog: str, keys: list[str], version: str = "batch_id") -> DataFrame:
    """The latest row of every key in a changelog table."""
    log = spark.read.parquet(changelog)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    order = F.struct(F.col(version), F.col("batch_id")) if version != "batch_id" else F.col("batch_id")
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Versions of a snapshot table whose write committed, from its ``_versions`` log."""
    log = os.path.join(table, "_versions")
    try:
        rows = spark.read.parquet(log).select("version").distinct().collect()
    except AnalysisException:
        return []
    return sorted(row.version for row in rows)


def commit_version(spark: SparkSession, table: str, version: int) -> None:
    """Record ``version`` as committed; called only after its snapshot write succeeded."""
    spark.createDataFrame([(version,)], "version bigint").write.mode("append").parquet(os.path.join(table, "_versions"))


def snapshot_path(table: str, version: int) -> str:
    return os.path.join(table, f"version={version}")
