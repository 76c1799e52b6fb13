"""Sessions, gateway moves and related sites on small logs with results written by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import lines_df
from linesmith.operators import ordering, sessions
from linesmith.operators.traffic import traffic_per_phone, flow_records

MINUTE = 60_000


def log_line(ms, phone, up=1, down=2, host=None):
    """A line of the traffic log, made up for these tests."""
    return "\t".join([str(ms), phone, "mac:4G", "10.0.0.1", *([host] if host else []), "5", "6", str(down), str(up), "200"])


def log(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


@pytest.fixture
def many_partitions(spark):
    """Sorted rows stay in several partitions, as they would on a large table."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_gap_of_exactly_thirty_minutes_starts_a_session(spark):
    times = [0, 30 * MINUTE - 1, 60 * MINUTE - 1, 60 * MINUTE]
    lines = lines_df(spark, [log_line(t, "a", up=t) for t in reversed(times)] + [log_line(5, "b"), "", "x\ty", log_line("", "a")])
    got = {tuple(r) for r in sessions.phone_sessions(lines).select(
        "phone", F.unix_millis("session_start"), F.unix_millis("session_end"), "lines", "up", "down", "total").collect()}
    half = 30 * MINUTE - 1
    assert got == {
        ("a", 0, half, 2, half, 4, half + 4),
        ("a", 60 * MINUTE - 1, 60 * MINUTE, 2, 120 * MINUTE - 1, 4, 120 * MINUTE + 3),
        ("b", 5, 5, 1, 1, 2, 3),
    }


def test_rows_are_compared_across_partition_borders(spark, many_partitions):
    rows = spark.range(1000).select((F.col("id") % 2).alias("phone"), "id").repartition(7)
    stretches = ordering.stretched(rows, ["phone", "id"])
    assert stretches.select("_ls_pid").distinct().count() > 1
    seen = ordering.with_running_count(ordering.with_previous(stretches, ["id"]), F.col("id") % 10 == 0, "tens").orderBy("phone", "id")
    rows = seen.select("id", "previous.id", "tens").collect()
    ids = [*range(0, 1000, 2), *range(1, 1000, 2)]
    assert [r[0] for r in rows] == ids
    assert [r[1] for r in rows] == [None, *ids[:-1]]
    assert [r[2] for r in rows] == [sum(i % 10 == 0 for i in ids[: n + 1]) for n in range(1000)]


def test_sessions_of_a_phone_that_fills_many_partitions(spark, many_partitions):
    times = spark.range(5000).select(F.concat_ws("\t", (F.col("id") * 20 * MINUTE + F.floor(F.col("id") / 100) * 10 * MINUTE).cast("string"),
                                     F.lit("hot\tm\ti\t1\t1\t1\t1\t200")).alias("line"))
    lines = times.select(F.lit("f").alias("file_name"), F.monotonically_increasing_id().alias("line_no"), "line")
    got = sessions.phone_sessions(lines).collect()
    assert sorted(r.lines for r in got) == [100] * 50


def test_moves_follow_time_and_count_replays_once(spark):
    first, second = log_line(1, "a"), log_line(2, "a")
    rows = [
        ("d/gw1-1.log", 0, first), ("d/gw2-1.log", 0, second), ("d/gw2-1.log", 1, first), ("d/gw1-2.log", 0, log_line(3, "a")),
        ("d/gw1-2.log", 1, log_line(3, "b")), ("d/gw2-9.log", 0, log_line(4, "b")), ("d/gw3", 0, log_line(9, "")), ("d/gw3", 1, "9\tb"),
    ]
    got = {tuple(r) for r in sessions.gateway_moves(log(spark, rows)).collect()}
    assert got == {("gw1", "gw2", 2, 2), ("gw2", "gw1", 1, 1)}


def test_sites_are_related_by_their_common_phones(spark):
    visits = [("a", "x.de/1"), ("a", "x.de/2"), ("a", "y.de"), ("b", "x.de"), ("b", "y.de"), ("c", "x.de"), ("c", "z.de"), ("d", "w.de"), ("", "w.de"), ("a", "/w.de"), ("a", "video")]
    lines = lines_df(spark, [log_line(1, phone, host=host) for phone, host in visits])
    got = {tuple(r) for r in sessions.related_sites(lines).collect()}
    assert got == {("x.de", 1, "y.de", 2, 2 / 3), ("x.de", 2, "z.de", 1, 1 / 3), ("y.de", 1, "x.de", 2, 2 / 3), ("z.de", 1, "x.de", 1, 1 / 3)}
    assert sessions.related_sites(lines, 1).count() == 3


def test_sums_near_the_limit_are_exact_in_any_order(spark):
    top = 2**63 - 1
    ups = [("a", [top - 5, 100, -200]), ("b", [top, 1]), ("c", [-top, -1, top])]
    lines = lines_df(spark, [log_line(1, phone, up=up, down=0) for phone, values in ups for up in values])
    got = {tuple(r) for r in traffic_per_phone(flow_records(lines)).collect()}
    assert got == {("a", top - 105, 0, top - 105), ("b", None, 0, None), ("c", -1, 0, -1)}
