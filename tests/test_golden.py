"""Golden cases on small invented inputs for each domain's operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import lines_df
from linesmith.operators import members as m
from linesmith.operators import pairs as p
from linesmith.operators import repairs as r
from linesmith.operators import traffic as t
from linesmith.operators import words as w


def _flow_line(width, phone, down, up):
    fields = ["1700000000000", phone] + ["x"] * (width - 5) + [str(down), str(up), "200"]
    return "\t".join(fields)


FLOW = [
    _flow_line(6, "13300000001", 10, 100),
    _flow_line(7, "13300000001", 20, 200),
    _flow_line(6, "14400000002", 1, 2),
    _flow_line(6, "16600000003", 0, 0),
    _flow_line(6, "18800000004", 3000000000, 1),
    _flow_line(6, "15913300005", 5, 5),
    _flow_line(6, "15913300005", 5, 5),
]


def test_traffic_sums(spark):
    records = t.flow_records(lines_df(spark, FLOW))
    totals = {row.phone: (row.up, row.down, row.total) for row in t.traffic_per_phone(records).collect()}
    assert totals["13300000001"] == (300, 30, 330)
    ordered = [(row.phone, row.total) for row in t.traffic_total(records).orderBy("position").collect()]
    assert ordered == [("13300000001", 330), ("14400000002", 3), ("15913300005", 20), ("16600000003", 0), ("18800000004", 3000000001)]


def test_prefix_buckets_and_routes(spark):
    lines = lines_df(spark, FLOW)
    buckets = t.prefix_buckets(lines).groupBy("bucket").count().orderBy("bucket").collect()
    assert [row["count"] for row in buckets] == [2, 1, 1, 1, 2]
    routes = {row.route: row["count"] for row in t.route_containing(lines).groupBy("route").count().collect()}
    assert routes == {"match": 4, "other": 3}


def test_flow_outcomes_cover_every_line(spark):
    lines = lines_df(spark, FLOW + ["", "a\tb\tc", "1\t2\tx\t-\t5\t1", "1\t\t3\t4\t12.5\t1", "1\tp\t3\t4\t5\t1\t"])
    counts = {row.outcome: row.n for row in t.parse_outcome_counts(lines).collect()}
    assert counts == {"blank": 1, "short": 1, "bad_number": 2, "accepted": 8}


MEMBERS = [
    ("1", "男", "6", "1", "2"),
    ("2", "男", "6", "2", "1"),
    ("3", "女", "6", "3", "3"),
    ("4", "男", "5", "0", "4"),
    ("5", "女", "5", "5", "0"),
    ("6", "女", "4", "9", "10"),
    ("7", "男", "4", "2", "2"),
    ("8", "男", "4", "bad", "1"),
    ("9", "", "4", "0", "1"),
]


def _member_lines(spark):
    header = ",".join(f"COL{i}" for i in range(50)).encode("ascii")
    rows = [("members/a.csv", 0, bytearray(header))]
    for i, (mid, gender, tier, prev, last) in enumerate(MEMBERS, start=1):
        fields = [mid, "x", "x", gender, tier] + ["x"] * 43 + [prev, last]
        rows.append(("members/a.csv", i, bytearray(",".join(fields).encode("gbk"))))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, raw binary")


def test_member_segment_shares(spark):
    lines = _member_lines(spark)
    share = {(row.gender, row.tier): (row.n, row.total) for row in m.segment_share(lines).collect()}
    assert len(share) == 7 and share[("男", "6")] == (2, 9) and share[("男", "4")] == (2, 9)
    known = m.known_gender_share(lines).collect()
    assert {row.total for row in known} == {8}
    assert abs(sum(row.share for row in known) - 1.125) < 1e-12
    buckets = m.known_gender_share(lines).groupBy("bucket").count().orderBy("bucket").collect()
    assert [row["count"] for row in buckets] == [1, 1, 1, 1, 3]
    running = {(row.gender, row.tier): row.running_n for row in m.segment_running_share(lines).filter("bucket = 4").collect()}
    assert running == {("", "4"): 1, ("女", "4"): 2, ("男", "4"): 4}


def test_member_trends(spark):
    counts = {row.trend: (row.n, row.share) for row in m.trend_share(_member_lines(spark)).collect()}
    assert counts == {m.GROWTH: (4, 0.5), m.DECLINE: (2, 0.25), m.FLAT: (2, 0.25)}


def test_gbk_replacement_per_byte(spark):
    # Made-up bytes for the test: a valid character, then bytes that start no GBK character.
    raw = [bytearray(b"\xc4\xd0\xff"), bytearray(b"\xc4\xff"), bytearray(b"\x80a"), bytearray(b"\xaa\xa1")]
    df = spark.createDataFrame([("m.csv", i + 1, b) for i, b in enumerate(raw)], "file_name string, line_no bigint, raw binary")
    got = [row.line for row in m.decoded_member_lines(df).orderBy("line_no").collect()]
    assert got == ["男�", "��", "�a", "��"]


def _ticket(purchase, appointment, brand, reason, service, width=25):
    fields = ["x"] * 25
    fields[0], fields[6], fields[13], fields[23], fields[24] = purchase, appointment, brand, reason, service
    return ",".join(fields[:width]) if width < 25 else ",".join(fields)


TICKETS = [
    ",".join(f"H{i}" for i in range(25)),
    _ticket("2016/1/10", "2016/7/10", "A", "leak", "维修"),
    _ticket("2015/12/31", "2016/1/1", "A", "leak", "维修"),
    _ticket("2016/2/1", "2016/3/1", "B", "noise", "维修"),
    _ticket("2016/3/8", "2016/3/5", "C", "noise", "维修"),
    _ticket("2016/3/9", "2016/3/5", "C", "", "维修"),
    _ticket("2016/1/1", "2016/1/11", "", "power", "维修"),
    _ticket("bad", "2016/1/1", "B", "leak", "维修"),
    _ticket("2016/1/1", "2016/1/2", "A", "leak", "安装"),
    _ticket("2016/1/1", "2016/1/2", "A", "leak", ""),
]


def test_repair_reports(spark):
    lines = lines_df(spark, TICKETS, "service/t.csv")
    intervals = r.repair_intervals(lines)
    assert sorted(row.days for row in intervals.collect()) == [-4, -3, 1, 29, 182]
    calendar = {row.brand: row.mean_days for row in r.brand_mean_days(intervals).collect()}
    assert calendar == {"A": 91, "B": 29, "C": -3}
    minutes = {row.brand: row.mean_days for row in r.brand_mean_month_as_minute(lines).collect()}
    assert minutes == {"A": 167, "B": 0, "C": -3}
    d365 = {row.brand: row.mean_days for row in r.brand_mean_365_30(lines).collect()}
    assert d365 == {"": 10, "A": 92, "B": 30, "C": -3}
    faults = {row.reason: row.n for row in r.fault_counts(lines).collect()}
    assert faults == {"leak": 3, "noise": 2, "power": 1}
    outcomes = {row.outcome: row.n for row in r.reject_counts(lines).collect()}
    assert outcomes == {"header": 1, "short": 1, "not_repair": 1, "accepted": 7}
    routes = {row.route: row["count"] for row in r.width_routing(lines).groupBy("route").count().collect()}
    assert routes == {"wide": 9, "narrow": 1}


def test_ranking_tie_modes(spark):
    means = spark.createDataFrame([("q", 9), ("p", 9), ("r", 7), ("s", 5)], "brand string, mean_days bigint")
    from linesmith.operators.ordering import collapse_ties, top_k, with_position

    keep = with_position(means, [F.col("mean_days").desc(), F.col("brand").asc()]).orderBy("position")
    assert [row.brand for row in keep.collect()] == ["p", "q", "r", "s"]
    collapsed = with_position(collapse_ties(means, "mean_days", "brand"), [F.col("mean_days").desc()]).orderBy("position")
    assert [row.brand for row in collapsed.collect()] == ["p", "r", "s"]
    counts = means.withColumnRenamed("brand", "reason").withColumnRenamed("mean_days", "n")
    assert [row.reason for row in top_k(counts, [F.col("n").desc(), F.col("reason").asc()], 2).orderBy("position").collect()] == ["p", "q"]
    two = top_k(collapse_ties(counts, "n", "reason"), [F.col("n").desc()], 2).orderBy("position")
    assert [row.reason for row in two.collect()] == ["p", "r"]


TEXT = ["hello java", "hello, spark: hello.", "", "Hello  java ", "...", "hello", "java"]


def test_word_counts_and_frequency_order(spark):
    lines = lines_df(spark, TEXT)
    counts = {row.word: row.n for row in w.word_counts(lines).collect()}
    assert counts == {"": 4, "hello": 4, "java": 3, "Hello": 1, "spark": 1}
    raw = {row.word: row.n for row in w.word_counts(lines, strip_punctuation=False).collect()}
    assert raw == {"java": 3, "": 2, "hello": 2, "...": 1, "Hello": 1, "hello,": 1, "hello.": 1, "spark:": 1}
    order = [row.word for row in w.words_by_frequency(lines).orderBy("position").collect()]
    assert order == ["...", "Hello", "hello,", "hello.", "spark:", "", "hello", "java"]


def test_offsets_and_routes(spark):
    lines = lines_df(spark, TEXT)
    offsets = [row.offset for row in w.line_offsets(lines, chunk_lines=2).orderBy("line_no").collect()]
    assert offsets == [0, 11, 32, 33, 46, 50, 56]
    routed = w.offset_routes(lines).orderBy("line_no").collect()
    assert sum(row.route == "match" for row in routed) == 3
    assert routed[-1].text == "java==56"
    exact = {row.route: row["count"] for row in w.exact_routes(lines).groupBy("route").count().collect()}
    assert exact == {"hello": 1, "java": 1}


def test_secondary_sort(spark):
    lines = lines_df(spark, ["b\t1", "a\t2", "a\t10", "a\t10", "b\t-5", "c\tx", "d", "e\t 3", "f\t7\textra"])
    got = [(row.word, row.num) for row in p.secondary_sort(lines).orderBy("position").collect()]
    assert got == [("a", 10), ("a", 10), ("a", 2), ("b", 1), ("b", -5), ("f", 7)]
    top = {row.word: (row.top_num, row.pairs) for row in p.top_per_word(lines).collect()}
    assert top == {"a": (10, 3), "b": (1, 2), "f": (7, 1)}


def test_on_error_fail_stops_at_the_first_bad_line(spark):
    import pytest

    good = lines_df(spark, FLOW)
    assert t.flow_records(good, on_error="fail").count() == len(FLOW)
    with pytest.raises(Exception, match="unusable traffic line"):
        t.flow_records(lines_df(spark, FLOW + ["short\tline"]), on_error="fail").collect()
    with pytest.raises(Exception, match="unusable repair line"):
        r.repair_intervals(lines_df(spark, TICKETS, "service/t.csv"), on_error="fail").collect()
    with pytest.raises(ValueError):
        t.flow_records(good, on_error="ignore")
