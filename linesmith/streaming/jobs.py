"""Streaming aggregations over arriving files.

``traffic_totals_stream`` and ``word_count_stream`` keep running counts in
Spark's state store (update mode) and publish the rows each batch changed.
``ticket_reject_stream`` writes each batch's outcome counts, which add up to
the running counts.  ``hourly_traffic_stream`` adds up the hours that are
still open: a line more than the lateness limit older than the latest time of
the files before its own is dropped, and an hour that no later line can reach
is written as final and no longer kept, so what is kept stays bounded by the
lateness limit.

Each function runs until every file present has been processed
(``availableNow``) and returns the current result.  A micro-batch takes files
up to a number of bytes, so a backlog of many small files needs few batches;
``max_files`` limits their number instead.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesmith.functions import tokens, wide_sum
from linesmith.operators import repairs as r
from linesmith.operators import traffic as t
from linesmith.sources.files import arriving_text, number_lines, text_source_columns
from linesmith.streaming.changelog import latest_rows, write_batch

_HOUR_MS = 3_600_000


def _flow_lines(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    return arriving_text(spark, path, max_files).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )


def _run_batches(stream: DataFrame, checkpoint: str, add: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Hand every micro-batch of the files present to ``add``."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(add)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _run(stream: DataFrame, checkpoint: str, changelog: str) -> None:
    _run_batches(stream, checkpoint, lambda df, batch_id: write_batch(df, changelog, batch_id), mode="update")


def traffic_totals_stream(
    spark: SparkSession, path: str, checkpoint: str, changelog: str, max_files: int | None = None
) -> DataFrame:
    """Running up, down and total bytes per phone over the log files below ``path``."""
    records = t.flow_records(_flow_lines(spark, path, max_files))
    totals = t.traffic_per_phone(records)
    _run(totals, checkpoint, changelog)
    return latest_rows(spark, changelog, ["phone"]).select("phone", "up", "down", "total")


def word_count_stream(
    spark: SparkSession, path: str, checkpoint: str, changelog: str, max_files: int | None = None
) -> DataFrame:
    """Running counts of tokens (punctuation , . : as spaces) over the text files below ``path``."""
    lines = arriving_text(spark, path, max_files)
    counts = lines.select(F.explode(tokens(F.col("value"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )
    _run(counts, checkpoint, changelog)
    return latest_rows(spark, changelog, ["word"]).select("word", "n")


def ticket_reject_stream(
    spark: SparkSession,
    path: str,
    checkpoint: str,
    changelog: str,
    max_files: int | None = None,
    relative_to: str | None = None,
) -> DataFrame:
    """Running lines per validation outcome over arriving ticket files; all four outcomes in the result.

    Each micro-batch numbers its lines split by split (the header rule needs
    line 0 of every file), counts the outcomes and writes them under its
    batch id; the running counts are the sums over the batches.
    """
    rows = text_source_columns(arriving_text(spark, path, max_files))
    root = relative_to or path.split("*", 1)[0]

    def count(batch: DataFrame, batch_id: int) -> None:
        write_batch(r.reject_counts(number_lines(batch, root)), changelog, batch_id)

    _run_batches(rows, checkpoint, count)
    totals = spark.read.parquet(changelog).groupBy("outcome").agg(F.sum("n").alias("n"))
    wide = totals.groupBy().pivot("outcome", list(r.OUTCOMES)).agg(F.first("n"))
    filled = wide.select(*[F.coalesce(F.col(o), F.lit(0)).cast("bigint").alias(o) for o in r.OUTCOMES])
    return filled.unpivot([], list(r.OUTCOMES), "outcome", "n")


_HOURS_SCHEMA = (
    "phone string, hour_ms bigint, lines bigint, up decimal(38,0), down decimal(38,0), latest_ms bigint, "
    "final boolean, batch_id bigint"
)


def _timely(records: DataFrame, latest: int | None, lateness_ms: int) -> DataFrame:
    """The records that are not more than ``lateness_ms`` older than the latest time of the files before theirs.

    ``latest`` is the latest time of earlier batches.  The files of this batch
    count in the order of their ``file_name``; one row for each is sent to all
    tasks, so the lines of a large file stay where they were read.
    """
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = records.groupBy("file_name").agg(F.max("event_ms").alias("_latest"))
    reached = F.greatest(F.max("_latest").over(before), F.lit(latest).cast("bigint"))
    oldest = files.select("file_name", (reached - lateness_ms).alias("_oldest"))
    timely = F.col("_oldest").isNull() | (F.col("event_ms") >= F.col("_oldest"))
    return records.join(F.broadcast(oldest), "file_name").filter(timely)


def _hourly_sums(records: DataFrame) -> DataFrame:
    hour_ms = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(_HOUR_MS))
    return records.groupBy("phone", hour_ms.alias("hour_ms")).agg(
        F.count(F.lit(1)).alias("lines"),
        wide_sum("up").cast("decimal(38,0)").alias("up"),
        wide_sum("down").cast("decimal(38,0)").alias("down"),
        F.max("event_ms").alias("latest_ms"),
    )


def _open_hours(spark: SparkSession, changelog: str, batch_id: int) -> DataFrame:
    """The hours that could still change after a batch."""
    if batch_id < 0:
        return spark.createDataFrame([], _HOURS_SCHEMA)
    return spark.read.schema(_HOURS_SCHEMA).parquet(_hours_path(changelog, batch_id)).filter(~F.col("final"))


def _hours_path(changelog: str, batch_id: int) -> str:
    """Where a batch keeps its hours: two folders in turn, so the previous batch's are there if it is replayed."""
    return os.path.join(changelog, "hours", f"turn={batch_id % 2}")


def hourly_traffic_stream(
    spark: SparkSession,
    path: str,
    checkpoint: str,
    changelog: str,
    lateness_hours: int = 72,
    max_files: int | None = None,
) -> DataFrame:
    """Per-phone traffic per event-time hour, dropping lines more than ``lateness_hours`` late.

    A line is late against the latest time of all files that arrived before
    its own, whether they came in earlier batches or in the same one, so the
    result does not depend on how files are dealt into batches.  Files arrive
    in the order of their modification times, then of their paths.

    Each batch adds its sums to the hours that are still open.  Hours that no
    accepted line can reach any more are written once, as final, under
    ``changelog/final``; only the others are kept for the next batch.
    """
    lateness_ms = lateness_hours * _HOUR_MS
    finals = os.path.join(changelog, "final")
    arrival = F.struct(F.col("_metadata.file_modification_time"), F.col("_metadata.file_path"))
    lines = arriving_text(spark, path, max_files).select(
        arrival.alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line")
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        timed = t.flow_records(batch).filter(F.col("event_ms").isNotNull())
        records = timed.select("file_name", "phone", "event_ms", "up", "down").persist()
        kept = _open_hours(spark, changelog, batch_id - 1)
        earlier = kept.agg(F.max("latest_ms")).first()[0]
        latest = max((ms for ms in (earlier, records.agg(F.max("event_ms")).first()[0]) if ms is not None), default=None)
        added = _hourly_sums(_timely(records, earlier, lateness_ms))
        hours = kept.select(*added.columns).unionByName(added).groupBy("phone", "hour_ms").agg(
            F.sum("lines").alias("lines"),
            *[F.sum(c).cast("decimal(38,0)").alias(c) for c in ("up", "down")],
            F.max("latest_ms").alias("latest_ms"),
        )
        closed = F.col("hour_ms") + _HOUR_MS <= F.lit(latest).cast("bigint") - lateness_ms
        hours = hours.withColumn("final", closed).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        hours.write.mode("overwrite").parquet(_hours_path(changelog, batch_id))
        records.unpersist()
        written = spark.read.schema(_HOURS_SCHEMA).parquet(_hours_path(changelog, batch_id))
        write_batch(written.filter("final").drop("batch_id"), finals, batch_id)

    _run_batches(lines, checkpoint, add)
    hours = spark.read.schema(_HOURS_SCHEMA).parquet(os.path.join(changelog, "hours")).drop("turn")
    last = hours.agg(F.max("batch_id")).first()[0]
    still_open = hours.filter(~F.col("final") & (F.col("batch_id") == F.lit(last)))
    every = spark.read.schema(_HOURS_SCHEMA).parquet(finals).unionByName(still_open)
    return every.select(
        "phone",
        F.timestamp_millis("hour_ms").alias("hour"),
        "lines",
        F.col("up").try_cast("bigint").alias("up"),
        F.col("down").try_cast("bigint").alias("down"),
        (F.col("up") + F.col("down")).try_cast("bigint").alias("total"),
        "final",
    )
