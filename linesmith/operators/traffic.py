"""Mobile traffic log: parsing, per-phone sums, buckets, time rollups and data quality.

A flow line is tab-separated and ragged: the phone is field 1, and the byte
counts are read from the end of the row, down at ``n-3`` and up at ``n-2``.
A line is *usable* when it has at least five fields and both byte counts are
an optional sign and digits within 64 bits; the phone is kept exactly as
written, so ``''`` and ``' 138...'`` are phones of their own.  Field 0 is the
event time in epoch milliseconds when it is only digits and a timestamp can
hold it.  Sums are exact whatever the order of the lines; one that exceeds
64 bits is NULL for its own group only.

Sums are plain ``groupBy().agg()``: Spark adds a partial aggregate before each
shuffle, so the hot phone is combined inside every map task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.functions import (
    exact_sum,
    field,
    field_from_end,
    int64,
    keep_or_fail,
    only_digits,
    parsed_rows,
    phone_bucket,
    split_fields,
)
from linesmith.operators.ordering import top_k, with_group_position, with_position

SEP = "\t"
MIN_FIELDS = 5
_HOUR_MS = 3_600_000
_DAY_MS = 86_400_000
#: The latest time a timestamp can hold; greater numbers are no event times.
LAST_MS = 9_223_372_036_854_775

# Parse outcomes of a flow line, in the order the rules are tried.
OUTCOMES = ("blank", "short", "bad_number", "accepted")


def flow_fields(lines: DataFrame) -> DataFrame:
    """Lines plus their field count ``n``, phone, byte counts and event time."""
    f = F.col("f")
    ts = field(f, 0)
    event_ms = ts.try_cast("bigint")
    event_ms = F.when(only_digits(ts) & (event_ms <= LAST_MS), event_ms)
    return parsed_rows(
        lines,
        ["file_name", "line_no", "line"],
        split_fields(F.col("line"), SEP),
        [
            F.size(f).alias("n"),
            field(f, 1).alias("phone"),
            int64(field_from_end(f, 3)).alias("down"),
            int64(field_from_end(f, 2)).alias("up"),
            event_ms.alias("event_ms"),
        ],
    ).withColumn("event_time", F.timestamp_millis(F.col("event_ms")))


def _usable(parsed: DataFrame) -> Column:
    return (F.col("n") >= MIN_FIELDS) & F.col("down").isNotNull() & F.col("up").isNotNull()


def outcome() -> Column:
    """The first parse rule a line fails, or ``accepted``."""
    return (
        F.when(F.col("line") == "", F.lit("blank"))
        .when(F.col("n") < MIN_FIELDS, F.lit("short"))
        .when(F.col("down").isNull() | F.col("up").isNull(), F.lit("bad_number"))
        .otherwise(F.lit("accepted"))
    )


def flow_records(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed records of the usable lines: phone, event_time, down, up and total.

    ``on_error="fail"`` stops the job at the first unusable line instead of skipping it.
    """
    parsed = flow_fields(lines)
    return keep_or_fail(parsed, _usable(parsed), on_error, "traffic").select(
        "file_name",
        "line_no",
        "phone",
        "event_time",
        "event_ms",
        "down",
        "up",
        F.try_add("up", "down").alias("total"),
    )


def flow_quarantine(lines: DataFrame) -> DataFrame:
    """The lines that are not usable, with the rule they fail as ``reason``."""
    parsed = flow_fields(lines)
    return parsed.filter(~_usable(parsed)).select("file_name", "line_no", "line", outcome().alias("reason"))


def parse_outcome_counts(lines: DataFrame) -> DataFrame:
    """``(outcome, n)`` for all four outcomes, counted in one pass and then unpivoted."""
    parsed = flow_fields(lines).withColumn("outcome", outcome())
    counts = parsed.agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    return counts.unpivot([], list(OUTCOMES), "outcome", "n")


def traffic_per_phone(records: DataFrame) -> DataFrame:
    """``(phone, up, down, total)`` summed per phone."""
    return records.groupBy("phone").agg(
        exact_sum("up").alias("up"), exact_sum("down").alias("down"), exact_sum("up", "down").alias("total")
    )


def traffic_total(records: DataFrame) -> DataFrame:
    """``(phone, total, position)``, position being the phone's rank in byte order."""
    totals = records.groupBy("phone").agg(exact_sum("up", "down").alias("total"))
    return with_position(totals, [F.col("phone").asc()]).select("phone", "total", "position")


def top_phones(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` phones with the most traffic, ties by phone."""
    totals = records.groupBy("phone").agg(exact_sum("up", "down").alias("total"))
    return top_k(totals, [F.col("total").desc(), F.col("phone").asc()], k).select("position", "phone", "total")


def traffic_by_bucket(records: DataFrame) -> DataFrame:
    """Usable lines, distinct phones and byte sums per phone-prefix bucket."""
    return (
        records.withColumn("bucket", phone_bucket(F.col("phone")))
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("phone").alias("phones"),
            exact_sum("up").alias("up"),
            exact_sum("down").alias("down"),
            exact_sum("up", "down").alias("total"),
        )
    )


def _floor_ms(ms: Column, unit: int) -> Column:
    return ms - F.pmod(ms, F.lit(unit))


def hourly_traffic(records: DataFrame) -> DataFrame:
    """Traffic per phone and UTC hour of the line's own event time."""
    timed = records.filter(F.col("event_ms").isNotNull())
    return (
        timed.withColumn("hour", F.timestamp_millis(_floor_ms(F.col("event_ms"), _HOUR_MS)))
        .groupBy("phone", "hour")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            exact_sum("up").alias("up"),
            exact_sum("down").alias("down"),
            exact_sum("up", "down").alias("total"),
        )
    )


def daily_summary(records: DataFrame) -> DataFrame:
    """Lines, distinct phones and traffic per UTC day of event time."""
    timed = records.filter(F.col("event_ms").isNotNull())
    day = F.date_from_unix_date(F.floor(F.col("event_ms") / _DAY_MS).cast("int"))
    return (
        timed.withColumn("day", day)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("phone").alias("phones"),
            exact_sum("up").alias("up"),
            exact_sum("down").alias("down"),
            exact_sum("up", "down").alias("total"),
        )
    )


_FILE_HOUR = r"^mobileflow/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/"


def file_hour(file_name: Column) -> Column:
    """The UTC hour a log file belongs to, from ``mobileflow/<yyyy-MM-dd>/<HH>/<name>``."""
    day = F.try_to_date(F.regexp_extract(file_name, _FILE_HOUR, 1), "yyyy-MM-dd")
    hour = F.regexp_extract(file_name, _FILE_HOUR, 2).try_cast("int")
    seconds = F.unix_date(day).cast("bigint") * 86400 + hour * 3600
    return F.when(hour < 24, F.timestamp_seconds(seconds))


def late_lines_by_file(lines: DataFrame) -> DataFrame:
    """Per file: timed lines, lines timed before the file's hour, and the earliest time."""
    parsed = flow_fields(lines)
    timed = (F.col("n") >= MIN_FIELDS) & F.col("event_time").isNotNull()
    hour = file_hour(F.col("file_name"))
    return (
        parsed.withColumn("_timed", timed)
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("_timed")).alias("timed_lines"),
            F.count_if(F.col("_timed") & (F.col("event_time") < file_hour(F.col("file_name")))).alias("late_lines"),
            F.min(F.when(F.col("_timed"), F.col("event_time"))).alias("earliest"),
        )
        .select("file_name", hour.alias("file_hour"), "timed_lines", "late_lines", "earliest")
    )


def prefix_buckets(lines: DataFrame) -> DataFrame:
    """Phone of every line with two fields or more, its bucket and its rank in the bucket.

    The sort carries ``(file_name, line_no)`` as a tiebreak so the hot phone's
    rows are range-partitioned over many tasks.
    """
    parsed = flow_fields(lines).filter(F.col("n") >= 2)
    bucketed = parsed.select("file_name", "line_no", "phone", phone_bucket(F.col("phone")).alias("bucket"))
    ranked = with_group_position(bucketed, ["bucket"], [F.col("phone").asc()], tiebreak=["file_name", "line_no"])
    return ranked.select("bucket", "phone", "position")


def route_containing(lines: DataFrame, needle: str = "133") -> DataFrame:
    """Every line routed to ``match`` when it contains ``needle``, else ``other``, ranked per route."""
    routed = lines.select(
        "file_name",
        "line_no",
        "line",
        F.when(F.col("line").contains(needle), F.lit("match")).otherwise(F.lit("other")).alias("route"),
    )
    ranked = with_group_position(routed, ["route"], [F.col("line").asc()], tiebreak=["file_name", "line_no"])
    return ranked.select("route", "line", "position")


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Lines that occur twice or more, with how often and in how many files."""
    return (
        lines.groupBy("line")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("file_name").alias("files"))
        .filter(F.col("occurrences") >= 2)
    )


def approx_distinct_phones(records: DataFrame, rsd: float = 0.0125) -> DataFrame:
    """Usable lines (exact) and a HyperLogLog++ estimate of distinct phones per bucket.

    ``rsd`` 0.0125 gives 2^13 registers, a standard error of about 1.15%, so a
    5% error bound holds with more than four standard errors of margin.
    """
    return (
        records.withColumn("bucket", phone_bucket(F.col("phone")))
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("phone", rsd).cast("double").alias("phones_est"),
        )
    )


def approx_traffic_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Number of phones and approximate 50th, 90th and 99th percentiles of per-phone totals.

    ``percentile_approx`` keeps a mergeable summary per task; with
    ``accuracy`` 10,000 its rank error is at most 1/10,000.
    """
    totals = records.groupBy("phone").agg(exact_sum("up", "down").alias("total"))
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return totals.agg(F.count(F.lit(1)).alias("phones"), q.alias("q")).select(
        "phones",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def traffic_by_network(lines: DataFrame) -> DataFrame:
    """Usable lines, distinct phones and traffic per network type.

    The network is the part of field 2 (``mac:network``) after its first
    ``':'``; a field without one has network ``''``.
    """
    parsed = parsed_rows(
        lines,
        ["line"],
        split_fields(F.col("line"), SEP),
        [
            F.size("f").alias("n"),
            field(F.col("f"), 1).alias("phone"),
            field(F.col("f"), 2).alias("mac_network"),
            int64(field_from_end(F.col("f"), 3)).alias("down"),
            int64(field_from_end(F.col("f"), 2)).alias("up"),
        ],
    )
    usable = parsed.filter(_usable(parsed))
    network = F.coalesce(F.get(F.split(F.col("mac_network"), ":", 2), 1), F.lit(""))
    return (
        usable.withColumn("network", network)
        .groupBy("network")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("phone").alias("phones"),
            exact_sum("up").alias("up"),
            exact_sum("down").alias("down"),
            exact_sum("up", "down").alias("total"),
        )
    )


def status_counts(lines: DataFrame) -> DataFrame:
    """Usable lines and traffic per response status, the last field of the line."""
    parsed = parsed_rows(
        lines,
        ["line"],
        split_fields(F.col("line"), SEP),
        [
            F.size("f").alias("n"),
            field_from_end(F.col("f"), 1).alias("status"),
            int64(field_from_end(F.col("f"), 3)).alias("down"),
            int64(field_from_end(F.col("f"), 2)).alias("up"),
        ],
    )
    return (
        parsed.filter(_usable(parsed))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("lines"), exact_sum("up", "down").alias("total"))
    )
