"""How many different phones were active in any range of hours, from small hourly summaries.

A summary is a HyperLogLog sketch of an hour's phones, 16 KB at most whatever
the traffic.  Sketches of several hours, or of one hour's early and late lines,
unite without counting a phone twice, so stored summaries answer any range
without reading the log again.  Estimates have a standard error of 0.8 %.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesmith.operators.traffic import MIN_FIELDS, flow_fields
from linesmith.sinks import write_table

#: Binary logarithm of a sketch's registers; each step up divides the error by 1.41 and doubles the size.
LG_REGISTERS = 14
_HOUR_MS = 3_600_000


def hourly_summaries(lines: DataFrame) -> DataFrame:
    """``hour`` (UTC) and the sketch of its ``phones``; lines need an event time and a phone, and repeats change nothing."""
    timed = flow_fields(lines).where((F.col("n") >= MIN_FIELDS) & F.col("event_ms").isNotNull() & (F.col("phone") != ""))
    hour = F.timestamp_millis(F.col("event_ms") - F.col("event_ms") % _HOUR_MS)
    return timed.groupBy(hour.alias("hour")).agg(F.hll_sketch_agg("phone", LG_REGISTERS).alias("phones"))


def add_summaries(lines: DataFrame, path: str) -> None:
    """Append the summaries of ``lines`` to the table at ``path``.

    Late lines add a further row to their own hour, and rows of an hour unite
    when they are read.  Adding the same lines again changes no answer.
    """
    write_table(hourly_summaries(lines), path, mode="append")


def phones_between(spark: SparkSession, path: str, start: datetime, end: datetime) -> float:
    """Distinct phones from the hour ``start`` up to, not including, the hour ``end``."""
    hours = spark.read.parquet(path).where((F.col("hour") >= F.lit(start)) & (F.col("hour") < F.lit(end)))
    phones = F.hll_sketch_estimate(F.hll_union_agg("phones"))
    return float(hours.agg(F.coalesce(phones, F.lit(0)).alias("phones")).first()["phones"])


def phone_reach(summaries: DataFrame) -> DataFrame:
    """Distinct phones of each hour, of the 24 hours that end with it, and of all hours up to it.

    ``summaries`` is read several times, so store it first.  The running union
    goes over days, then over the hours within each.
    """
    hours = summaries.groupBy("hour").agg(F.hll_union_agg("phones").alias("phones"))
    later = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("later")
    spread = hours.select("hour", "phones", later).select(
        F.timestamp_millis(F.unix_millis("hour") + F.col("later") * _HOUR_MS).alias("hour"), "phones"
    )
    last_day = spread.groupBy("hour").agg(F.hll_sketch_estimate(F.hll_union_agg("phones")).alias("phones_24h"))
    day = F.floor(F.unix_millis("hour") / (24 * _HOUR_MS)).alias("day")
    days = summaries.groupBy(day).agg(F.hll_union_agg("phones").alias("phones"))
    by_day = Window.orderBy("day")
    earlier = F.hll_union_agg("phones").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    before = days.select("day", F.when(F.row_number().over(by_day) > 1, earlier).alias("before"))
    same_day = Window.partitionBy("day").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    so_far = hours.select("*", day).withColumn("so_far", F.hll_union_agg("phones").over(same_day)).join(before, "day")
    return so_far.join(last_day, "hour").select(
        "hour",
        F.hll_sketch_estimate("phones").cast("double").alias("phones"),
        F.col("phones_24h").cast("double").alias("phones_24h"),
        F.hll_sketch_estimate(F.coalesce(F.hll_union("so_far", "before"), "so_far")).cast("double").alias("phones_to_date"),
    )
