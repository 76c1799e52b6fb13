"""What phones do one line after the other: sessions, moves between gateways, and sites visited by the same phones.

Lines are sorted by phone and time over all partitions, and each is compared
with the one before, also across partition borders.  A phone with a tenth of
the log is therefore spread over as many tasks as its lines need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.functions import exact_sum, field, parsed_rows, split_fields
from linesmith.operators.ordering import stretched, top_k_per_group, with_previous, with_running_count
from linesmith.operators.traffic import MIN_FIELDS, SEP, flow_fields, flow_records

GAP_MINUTES = 30


def gateway(file_name: Column) -> Column:
    """The gateway that wrote a log file: its base name up to the first ``-``."""
    return F.substring_index(F.substring_index(file_name, "/", -1), "-", 1)


def phone_sessions(lines: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions of each phone: start, end, lines and traffic.

    A usable line with an event time starts a new session when it comes
    ``gap_minutes`` or more after the phone's line before it, whatever files
    the two are in.  Repeated lines count each time; a sum beyond 64 bits is NULL.
    """
    timed = flow_records(lines).where("event_ms is not null").select("phone", "event_ms", "up", "down")
    rows = with_previous(stretched(timed, ["phone", "event_ms"]), ["phone", "event_ms"])
    goes_on = (F.col("previous.phone") == F.col("phone")) & (
        F.col("event_ms") - F.col("previous.event_ms") < gap_minutes * 60_000
    )
    numbered = with_running_count(rows, ~F.coalesce(goes_on, F.lit(False)), "session")
    return numbered.groupBy("phone", "session").agg(
        F.timestamp_millis(F.min("event_ms")).alias("session_start"),
        F.timestamp_millis(F.max("event_ms")).alias("session_end"),
        F.count(F.lit(1)).alias("lines"),
        exact_sum("up").alias("up"),
        exact_sum("down").alias("down"),
        exact_sum("up", "down").alias("total"),
    ).drop("session")


def gateway_moves(lines: DataFrame) -> DataFrame:
    """Moves between gateways and the distinct phones that made them, per pair of gateways.

    A phone moves when two of its lines that follow each other in time come
    from different gateways, however far apart.  Replayed lines count once;
    lines need an event time and a phone, not byte counts.
    """
    parsed = flow_fields(lines)
    timed = parsed.where((F.col("n") >= MIN_FIELDS) & F.col("event_ms").isNotNull() & (F.col("phone") != ""))
    first = F.min(F.struct("file_name", "line_no", "phone", "event_ms")).alias("first")
    timed = timed.groupBy(F.sha2("line", 256)).agg(first).select("first.*")
    timed = timed.withColumn("gateway", gateway(F.col("file_name")))
    rows = with_previous(stretched(timed, ["phone", "event_ms", "file_name", "line_no"]), ["phone", "gateway"])
    moved = (F.col("previous.phone") == F.col("phone")) & (F.col("previous.gateway") != F.col("gateway"))
    moves = rows.where(moved).select(F.col("previous.gateway").alias("from_gateway"), F.col("gateway").alias("to_gateway"), "phone")
    by_phone = moves.groupBy("from_gateway", "to_gateway", "phone").agg(F.count(F.lit(1)).alias("n"))
    return by_phone.groupBy("from_gateway", "to_gateway").agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("phones"))


def site_visitors(lines: DataFrame) -> DataFrame:
    """Each ``site`` with each ``phone`` that visited it, once.

    A visit is a line of ten fields or more with a host (field 4, one with a
    ``.``) and a phone; the site is the host up to its first ``/``.
    """
    fields = F.col("f")
    visits = parsed_rows(
        lines, [], split_fields(F.col("line"), SEP),
        [F.size(fields).alias("n"), field(fields, 1).alias("phone"), field(fields, 4).alias("host")],
    )
    visits = visits.where((F.col("n") >= 10) & (F.col("phone") != "") & F.col("host").contains("."))
    return visits.select("phone", F.substring_index("host", "/", 1).alias("site")).where("site != ''").distinct()


def related_sites(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sites whose visitors overlap most with those of each site.

    ``overlap`` is the share of phones that visit both among those that visit
    either.  Only sites with a phone in common are ever paired: visits are
    joined on the phone and counted by pair before anything is shuffled again,
    and a phone with very many sites is split between tasks by the skew join.
    """
    visits = site_visitors(lines)
    phones = visits.groupBy("site").agg(F.count(F.lit(1)).alias("phones"))
    other = visits.select("phone", F.col("site").alias("related_site"))
    shared = visits.join(other, "phone").where("site < related_site").groupBy("site", "related_site")
    shared = shared.agg(F.count(F.lit(1)).alias("shared")).join(phones, "site")
    shared = shared.join(phones.select(F.col("site").alias("related_site"), F.col("phones").alias("others")), "related_site")
    overlap = F.col("shared") / (F.col("phones") + F.col("others") - F.col("shared"))
    pairs = shared.withColumn("overlap", overlap)
    ways = [F.struct(F.col(a).alias("site"), F.col(b).alias("related_site")) for a, b in (("site", "related_site"), ("related_site", "site"))]
    both = pairs.select(F.inline(F.array(*ways)), "shared", "overlap")
    ranked = top_k_per_group(both, ["site"], [F.desc("overlap"), F.asc("related_site")], k)
    return ranked.select("site", "rank", "related_site", "shared", "overlap")
