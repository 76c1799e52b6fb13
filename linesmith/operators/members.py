"""Airline member exports: segment shares, running shares, flight trends, typed and merged member tables.

Exports are GBK, comma-separated with no quoting, and line 0 of every file is a
header.  Gender is field 3 (``男`` male, ``女`` female), tier field 4, and the
first- and second-year flight counts are fields 48 and 49.  Values compare
exactly as decoded, so ``' 男'`` and ``'4 '`` are segments of their own.

Segment tables are tiny (genders x tiers), so totals and running sums are
windows over the aggregated rows, never over member lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesmith.functions import field, int32, keep_or_fail, parsed_rows, segment_bucket, split_fields
from linesmith.functions.buckets import FEMALE, MALE
from linesmith.operators.ordering import with_position
from linesmith.sources.gbk import decoded_member_lines, has_undecodable_bytes

SEP = ","
SEGMENT_MIN_FIELDS = 5
TREND_MIN_FIELDS = 50
RECORD_FIELDS = 50

# Trend labels: second-year flights above, below or equal to the first year's.
GROWTH = "正增长率"
DECLINE = "负增长率"
FLAT = "平"

_POSITIONS = {
    "member_id": 0,
    "join_date": 1,
    "gender": 3,
    "tier": 4,
    "work_city": 5,
    "age_text": 8,
    "snapshot_date": 9,
    "prev_text": 48,
    "last_text": 49,
}


def member_fields(member_lines: DataFrame) -> DataFrame:
    """Decoded data lines (headers dropped) with ``n`` and the named fields as text."""
    decoded = decoded_member_lines(member_lines.filter(F.col("line_no") != 0))
    named = [field(F.col("f"), i).alias(name) for name, i in _POSITIONS.items()]
    return parsed_rows(
        decoded, ["file_name", "line_no", "line"], split_fields(F.col("line"), SEP), [F.size("f").alias("n"), *named]
    )


def segment_counts(members: DataFrame) -> DataFrame:
    """``(gender, tier, n)`` over data lines with at least five fields."""
    return (
        members.filter(F.col("n") >= SEGMENT_MIN_FIELDS)
        .groupBy("gender", "tier")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _all_groups() -> Window:
    return Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _known_gender(n: Column) -> Column:
    return F.when(F.col("gender").isin(MALE, FEMALE), n).otherwise(F.lit(0))


def segment_share(member_lines: DataFrame) -> DataFrame:
    """Count and share of all counted lines per (gender, tier), with the segment bucket."""
    counts = segment_counts(member_fields(member_lines))
    total = F.sum("n").over(_all_groups())
    return counts.select(
        "gender",
        "tier",
        "n",
        total.alias("total"),
        (F.col("n") / total).alias("share"),
        segment_bucket(F.col("gender"), F.col("tier")).alias("bucket"),
    )


def known_gender_share(member_lines: DataFrame) -> DataFrame:
    """Count per (gender, tier) as a share of the lines whose gender is exactly male or female."""
    counts = segment_counts(member_fields(member_lines))
    total = F.sum(_known_gender(F.col("n"))).over(_all_groups())
    return counts.select(
        "gender",
        "tier",
        "n",
        total.alias("total"),
        F.try_divide(F.col("n"), total).alias("share"),
        segment_bucket(F.col("gender"), F.col("tier")).alias("bucket"),
    )


def segment_running_share(member_lines: DataFrame) -> DataFrame:
    """Running count inside each bucket in (gender, tier) byte order, over the known-gender total."""
    counts = segment_counts(member_fields(member_lines)).withColumn(
        "bucket", segment_bucket(F.col("gender"), F.col("tier"))
    )
    running = F.sum("n").over(
        Window.partitionBy("bucket").orderBy("gender", "tier").rowsBetween(Window.unboundedPreceding, 0)
    )
    known = F.sum(_known_gender(F.col("n"))).over(_all_groups())
    return counts.select(
        "bucket",
        "gender",
        "tier",
        "n",
        running.alias("running_n"),
        F.try_divide(running, known).alias("share"),
    )


def trend_label(prev: Column, last: Column) -> Column:
    """Growth, decline or flat; NULL when either count is missing."""
    return F.when(last > prev, F.lit(GROWTH)).when(last < prev, F.lit(DECLINE)).when(last == prev, F.lit(FLAT))


def member_trends(member_lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Data lines with 50 fields or more and two 32-bit flight counts, labelled with their trend.

    ``on_error="fail"`` stops the job at the first data line without them.
    """
    members = member_fields(member_lines)
    typed = members.select(
        "file_name",
        "line_no",
        "member_id",
        "gender",
        "tier",
        int32(F.col("prev_text")).alias("prev_flights"),
        int32(F.col("last_text")).alias("last_flights"),
        "n",
    )
    usable = (F.col("n") >= TREND_MIN_FIELDS) & F.col("prev_flights").isNotNull() & F.col("last_flights").isNotNull()
    kept = keep_or_fail(typed, usable, on_error, "member").drop("n")
    return kept.withColumn("trend", trend_label(F.col("prev_flights"), F.col("last_flights")))


def trend_share(member_lines: DataFrame) -> DataFrame:
    """Count and share per trend over all counted lines."""
    counts = member_trends(member_lines).groupBy("trend").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(_all_groups())
    return counts.select("trend", "n", (F.col("n") / total).alias("share"))


def trend_by_segment(member_lines: DataFrame) -> DataFrame:
    """Trend counts per (gender, tier) and each trend's share inside its segment."""
    counts = member_trends(member_lines).groupBy("gender", "tier", "trend").agg(F.count(F.lit(1)).alias("n"))
    segment_total = F.sum("n").over(Window.partitionBy("gender", "tier"))
    return counts.select("gender", "tier", "trend", "n", (F.col("n") / segment_total).alias("share"))


def transcoded_lines(member_lines: DataFrame) -> DataFrame:
    """Every line decoded, headers included, ranked by UTF-8 bytes."""
    decoded = decoded_member_lines(member_lines)
    ranked = with_position(decoded, [F.col("line").asc()], tiebreak=["file_name", "line_no"])
    return ranked.select("line", "position")


def _typed(members: DataFrame) -> DataFrame:
    return members.select(
        "file_name",
        "line_no",
        "member_id",
        "gender",
        "tier",
        "work_city",
        int32(F.col("age_text")).alias("age"),
        int32(F.col("prev_text")).alias("prev_flights"),
        int32(F.col("last_text")).alias("last_flights"),
    )


def _valid() -> Column:
    return ~has_undecodable_bytes(F.col("line")) & (F.col("n") == RECORD_FIELDS)


def member_records(member_lines: DataFrame) -> DataFrame:
    """Typed members of the data lines that decode fully and have exactly 50 fields."""
    return _typed(member_fields(member_lines).filter(_valid()))


def member_quarantine(member_lines: DataFrame) -> DataFrame:
    """Data lines that fail decoding or the field count, with the first reason."""
    members = member_fields(member_lines).filter(~_valid())
    reason = F.when(has_undecodable_bytes(F.col("line")), F.lit("undecodable_bytes")).otherwise(
        F.lit("field_count")
    )
    return members.select("file_name", "line_no", "line", reason.alias("reason"))


def duplicate_members(member_lines: DataFrame) -> DataFrame:
    """Member ids on two data lines or more: lines, distinct decoded texts, distinct files."""
    return (
        member_fields(member_lines)
        .filter(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("line").alias("versions"),
            F.countDistinct("file_name").alias("files"),
        )
        .filter(F.col("lines") >= 2)
    )


MEMBER_TABLE_COLUMNS = ("member_id", "gender", "tier", "prev_flights", "last_flights", "file_name", "line_no")


def member_candidates(member_lines: DataFrame) -> DataFrame:
    """Rows of the member table offered by some export lines: data lines with exactly 50 fields."""
    members = member_fields(member_lines).filter(F.col("n") == RECORD_FIELDS)
    return members.select(
        "member_id",
        "gender",
        "tier",
        int32(F.col("prev_text")).alias("prev_flights"),
        int32(F.col("last_text")).alias("last_flights"),
        "file_name",
        "line_no",
    )


def latest_members(candidates: DataFrame) -> DataFrame:
    """One row per member: the candidate with the greatest (file_name, line_no).

    ``max_by`` is an ordinary aggregate, partially combined in every task, so a
    member exported many times never gathers its lines in one place.  Taking
    the greatest version is idempotent and order-free: merging exports one at
    a time or all at once gives the same table.
    """
    version = F.struct("file_name", "line_no")
    row = F.struct(*[F.col(c) for c in MEMBER_TABLE_COLUMNS if c != "member_id"])
    return (
        candidates.groupBy("member_id")
        .agg(F.max_by(row, version).alias("r"))
        .select("member_id", *[F.col(f"r.{c}").alias(c) for c in MEMBER_TABLE_COLUMNS if c != "member_id"])
    )


def tier_flight_summary(member_lines: DataFrame) -> DataFrame:
    """Per tier of the current member table: members, mean flights in each year and the growth share.

    Each member counts once, from its latest line (see ``latest_members``).
    Means skip missing counts; ``growth_share`` is the share of members with
    both counts whose second-year flights are higher.
    """
    current = latest_members(member_candidates(member_lines))
    both = F.col("prev_flights").isNotNull() & F.col("last_flights").isNotNull()
    return current.groupBy("tier").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("prev_flights").alias("mean_prev_flights"),
        F.avg("last_flights").alias("mean_last_flights"),
        F.try_divide(
            F.count_if(both & (F.col("last_flights") > F.col("prev_flights"))).cast("double"), F.count_if(both)
        ).alias("growth_share"),
    )


MEMBER_STATE = ("gender", "tier", "prev_flights", "last_flights")


def export_states(candidates: DataFrame) -> DataFrame:
    """The state of each member in each export file: its last line there.

    Taking the greatest line number is free of order and repeats, so states of
    the same file can be combined with themselves any number of times.
    """
    row = F.struct(*MEMBER_STATE, "line_no")
    latest = candidates.groupBy("member_id", "file_name").agg(F.max_by(row, "line_no").alias("r"))
    return latest.select("member_id", "r.*", "file_name").select(*MEMBER_TABLE_COLUMNS)


def member_versions(states: DataFrame) -> DataFrame:
    """Every version of each member: what held, from which export file, and to which one.

    Exports follow each other by file name.  A state that differs from the one
    before in any value starts a version; nulls are equal.  A member has at most
    one state for each file, so its history is small however large the exports are.
    """
    exports = Window.partitionBy("member_id").orderBy("file_name")
    state = F.struct(*MEMBER_STATE)
    started = states.withColumn("changed", ~F.lag(state).over(exports).eqNullSafe(state)).where("changed")
    return started.select(
        "member_id",
        F.row_number().over(exports).alias("version"),
        *MEMBER_STATE,
        F.col("file_name").alias("from_file"),
        F.lead("file_name").over(exports).alias("to_file"),
    )
