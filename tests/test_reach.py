"""Phone reach against exact counts, and repair rates by age with results written by hand."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from conftest import lines_df
from linesmith.operators import reach, repairs

HOUR = 3_600_000


def visit(hour, phone):
    """A line of the traffic log, made up for these tests."""
    return "\t".join([str(hour * HOUR + 5), phone, "mac:4G", "10.0.0.1", "5", "6", "2", "1", "200"])


def test_reach_is_close_to_exact_counts(spark, tmp_path):
    active = {h: {f"p{i}" for i in range(h * 40, h * 40 + 300)} for h in (0, 1, 5, 23, 24, 30, 60)}
    rows = [visit(h, p) for h, phones in active.items() for p in phones]
    path = str(tmp_path / "hours")
    reach.add_summaries(lines_df(spark, rows[:900] + ["", visit(2, ""), "x\tp1\ta\tb\tc"]), path)
    reach.add_summaries(lines_df(spark, rows[800:]), path)  # some lines again, others late for their hour
    got = {r[0] // HOUR: r[1:] for r in reach.phone_reach(spark.read.parquet(path)).select(
        F.unix_millis("hour"), "phones", "phones_24h", "phones_to_date").collect()}
    assert got.keys() == active.keys()
    for hour, estimates in got.items():
        for first, estimate in zip((hour, hour - 23, 0), estimates):
            exact = len(set().union(*(phones for h, phones in active.items() if first <= h <= hour)))
            assert abs(estimate - exact) <= 0.05 * exact
    start = datetime(1970, 1, 1, tzinfo=timezone.utc)
    exact = len(active[1] | active[5])
    assert abs(reach.phones_between(spark, path, start + timedelta(hours=1), start + timedelta(hours=23)) - exact) <= 0.05 * exact
    assert reach.phones_between(spark, path, start + timedelta(hours=90), start + timedelta(hours=99)) == 0


def ticket(bought, serial, service, appointment, created="2020/1/1", brand="B"):
    """A service ticket, made up for these tests."""
    fields = ["x"] * 25
    for position, value in {0: bought, 6: appointment, 11: serial, 13: brand, 19: created, 24: service}.items():
        fields[position] = value
    return ",".join(fields)


def test_repair_rates_leave_out_ages_not_reached(spark):
    lines = lines_df(spark, ["header"] + [
        ticket("2017/1/1", "1", "维修", "2018/1/1"),  # 365 days: repaired in the second year
        ticket("2017/1/1", "1", "维修", "2019/1/1"),
        ticket("2017/5/1", "2", "维修", "2017/4/1"),  # before the purchase
        ticket("2017/5/1", "3", "安装", "2017/5/2"),
        ticket("2017/5/1", "4", "维修", "NULL", created=""),
        ticket("2019/5/1", "5", "维修", "2019/6/1"),
        ticket("2017/5/1", "", "维修", "2017/6/1"), ticket("2017/2/30", "6", "维修", "2017/6/1"),
        ticket("2018/5/1", "7", "安装", "", created="", brand="C"),
    ])
    got = {tuple(r) for r in repairs.repair_rate_by_age(lines).collect()}
    assert got == {("B", 2017, 1, 4, 1, 0.25), ("B", 2017, 2, 4, 2, 0.5), ("C", 2018, 1, 1, 0, 0.0)}
    assert repairs.repair_rate_by_age(lines.limit(0)).count() == 0
