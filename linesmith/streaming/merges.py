"""Incremental merges of newly arrived files into standing tables.

The file source hands each micro-batch a set of files no earlier batch took.
The batch's own per-key rows are written as a delta ``_deltas/batch_id=<n>``,
so a batch costs what its files hold, not what the table holds.  Every
``compact_every`` batches the latest snapshot and the newer deltas are folded
into a snapshot ``version=<n>``, which is then appended to the ``_versions``
log.  The table is the latest logged snapshot combined with the deltas after
it: sums for traffic totals, the greatest (file_name, line_no) for members,
both of which give the same rows in any batch order.  A batch replayed after
a failure overwrites its own delta and snapshot, so nothing is lost or
counted twice.  The files of each batch are recorded under ``_merged_files/``.

A batch takes ``files_per_batch`` files, or with ``None`` as many as fit in
``sources.files.BATCH_BYTES``, which suits a backlog of many files.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from linesmith.functions import wide_sum
from linesmith.operators import traffic as t
from linesmith.operators.members import (
    MEMBER_TABLE_COLUMNS,
    export_states,
    latest_members,
    member_candidates,
    member_versions,
)
from linesmith.sources.files import arriving_text, binary_lines, number_lines, relative_path, text_source_columns
from linesmith.streaming.changelog import commit_version, committed_versions, snapshot_path

_TOTALS_SCHEMA = "phone string, up decimal(38,0), down decimal(38,0), files bigint"
_MEMBER_SCHEMA = (
    "member_id string, gender string, tier string, prev_flights int, last_flights int, "
    "file_name string, line_no bigint"
)


def _deltas(spark: SparkSession, table: str, after: int, upto: int | None, schema: str) -> DataFrame:
    """Batch deltas with ``after < batch_id <= upto``, or all after ``after`` (none when there are none)."""
    log = os.path.join(table, "_deltas")
    if upto is not None:  # named one by one, so that older deltas are not even listed
        paths = [os.path.join(log, f"batch_id={i}") for i in range(after + 1, upto + 1)]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    try:
        deltas = spark.read.schema(f"{schema}, batch_id bigint").parquet(log)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return deltas.filter(F.col("batch_id") > after).drop("batch_id")


def _table_as_of(spark: SparkSession, table: str, upto: int | None, schema: str, combine) -> DataFrame:
    """The table after batch ``upto`` (or the last one): the latest snapshot by then combined with the later deltas."""
    versions = [v for v in committed_versions(spark, table) if upto is None or v <= upto]
    if versions:
        base = spark.read.schema(schema).parquet(snapshot_path(table, versions[-1]))
        after = versions[-1]
    else:
        base, after = spark.createDataFrame([], schema), -1
    deltas = _deltas(spark, table, after, upto, schema)
    return combine(base.unionByName(deltas))


def current_table(spark: SparkSession, table: str, schema: str, combine) -> DataFrame:
    """The table after every merged batch."""
    return _table_as_of(spark, table, None, schema, combine)


def _merge_batch(spark, table, batch_id, delta: DataFrame, schema: str, combine, compact_every: int) -> None:
    """Write the batch's delta; every ``compact_every`` batches also write and log a compacted snapshot."""
    delta.write.mode("overwrite").parquet(os.path.join(table, "_deltas", f"batch_id={batch_id}"))
    if batch_id % compact_every == 0:
        snapshot = _table_as_of(spark, table, batch_id, schema, combine)
        snapshot.write.mode("overwrite").parquet(snapshot_path(table, batch_id))
        commit_version(spark, table, batch_id)


def _sum_totals(rows: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast("decimal(38,0)").alias(c) for c in ("up", "down")]
    return rows.groupBy("phone").agg(*sums, F.sum("files").alias("files"))


def _record_files(batch: DataFrame, table: str, batch_id: int) -> None:
    batch.select("file_name").distinct().write.mode("overwrite").parquet(
        os.path.join(table, "_merged_files", f"batch_id={batch_id}")
    )


def _merge_stream(stream: DataFrame, checkpoint: str, merge) -> None:
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def merge_traffic_files(
    spark: SparkSession,
    path: str,
    checkpoint: str,
    table: str,
    files_per_batch: int | None = 1,
    relative_to: str | None = None,
    compact_every: int = 8,
) -> DataFrame:
    """Fold per-phone sums of new log files into the totals table; return the current totals.

    ``files`` counts the distinct files with a usable line of the phone; a file
    lies wholly in one batch, so the per-batch counts add up.  Sums are stored
    as decimals; one that does not fit in 64 bits in the end is null.
    """
    lines = arriving_text(spark, path, files_per_batch).select(
        relative_path(F.col("_metadata.file_path"), relative_to or path.split("*", 1)[0]).alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        records = t.flow_records(batch)
        sums = records.groupBy("phone").agg(
            wide_sum("up").cast("decimal(38,0)").alias("up"),
            wide_sum("down").cast("decimal(38,0)").alias("down"),
            F.countDistinct("file_name").alias("files"),
        )
        _merge_batch(spark, table, batch_id, sums, _TOTALS_SCHEMA, _sum_totals, compact_every)
        _record_files(batch, table, batch_id)

    _merge_stream(lines, checkpoint, merge)
    totals = current_table(spark, table, _TOTALS_SCHEMA, _sum_totals).withColumn("total", F.col("up") + F.col("down"))
    return totals.select("phone", *(F.col(c).try_cast("bigint").alias(c) for c in ("up", "down", "total")), "files")


def _merge_members(
    spark: SparkSession, path: str, checkpoint: str, table: str, files_per_batch: int | None, relative_to: str | None,
    compact_every: int, combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge the rows that ``combine`` keeps of new member exports into a table; return the table."""
    rows = text_source_columns(arriving_text(spark, path, files_per_batch))
    root = relative_to or path.split("*", 1)[0]

    def merge(batch: DataFrame, batch_id: int) -> None:
        lines = binary_lines(number_lines(batch, root))
        _merge_batch(spark, table, batch_id, combine(member_candidates(lines)), _MEMBER_SCHEMA, combine, compact_every)
        _record_files(lines, table, batch_id)

    _merge_stream(rows, checkpoint, merge)
    return current_table(spark, table, _MEMBER_SCHEMA, combine)


def merge_member_exports(
    spark: SparkSession,
    path: str,
    checkpoint: str,
    table: str,
    files_per_batch: int | None = 1,
    relative_to: str | None = None,
    compact_every: int = 8,
) -> DataFrame:
    """Upsert member exports into a table with one current row per member; return the table.

    A member's row comes from its line with the greatest (file_name, line_no),
    so re-merging a file changes nothing and the merge order does not matter.
    """
    return _merge_members(spark, path, checkpoint, table, files_per_batch, relative_to, compact_every, _latest)


def merge_member_history(
    spark: SparkSession,
    path: str,
    checkpoint: str,
    table: str,
    files_per_batch: int | None = 1,
    relative_to: str | None = None,
    compact_every: int = 8,
) -> DataFrame:
    """Merge member exports into a history table and return every version of each member.

    The table keeps one state per member and file.  An export that arrives late
    therefore splits or starts the right version, and merging one again changes
    nothing.
    """
    return member_versions(
        _merge_members(spark, path, checkpoint, table, files_per_batch, relative_to, compact_every, export_states)
    )


def _latest(rows: DataFrame) -> DataFrame:
    return latest_members(rows).select(*MEMBER_TABLE_COLUMNS)
