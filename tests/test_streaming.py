"""Streaming and merge jobs resume after a stop without losing or doubling files."""

from __future__ import annotations

import os
import tempfile

from linesmith.streaming import (
    merge_member_exports,
    merge_traffic_files,
    ticket_reject_stream,
    traffic_totals_stream,
    word_count_stream,
)


def _scratch(name):
    return tempfile.mkdtemp(prefix=f"run-{name}-", dir="/tmp")


def _write(root, name, text, stamp):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(text if isinstance(text, bytes) else text.encode("utf-8"))
    os.utime(path, (stamp, stamp))


def _flow(phone, down, up, ts="1772935000000"):
    """A made-up traffic log line for the tests."""
    return "\t".join([ts, phone, "m", "ip", str(down), str(up), str(down), str(up), "200"]) + "\n"


def test_traffic_stream_resumes_from_checkpoint(spark):
    src, ckpt, log = _scratch("src"), _scratch("ckpt"), _scratch("log")
    _write(src, "a.log", _flow("133", 1, 2) + _flow("144", 10, 20), 1_700_000_001)
    first = {r.phone: r.total for r in traffic_totals_stream(spark, src, ckpt, log).collect()}
    assert first == {"133": 3, "144": 30}
    _write(src, "b.log", _flow("133", 100, 200) + "\n" + "short\tline\n", 1_700_000_002)
    second = {r.phone: (r.up, r.down, r.total) for r in traffic_totals_stream(spark, src, ckpt, log).collect()}
    assert second == {"133": (202, 101, 303), "144": (20, 10, 30)}
    again = {r.phone: r.total for r in traffic_totals_stream(spark, src, ckpt, log).collect()}
    assert again == {"133": 303, "144": 30}


def test_word_and_ticket_streams_resume(spark):
    src, ckpt, log = _scratch("src"), _scratch("ckpt"), _scratch("log")
    _write(src, "t1.txt", "hello, java\n\n", 1_700_000_001)
    word_count_stream(spark, src, ckpt, log)
    _write(src, "t2.txt", "hello\n", 1_700_000_002)
    assert {r.word: r.n for r in word_count_stream(spark, src, ckpt, log).collect()} == {"hello": 2, "": 2, "java": 1}

    header = ",".join(f"h{i}" for i in range(25)) + "\n"
    repair = ",".join(["2016/1/1"] + ["x"] * 23 + ["维修"]) + "\n"
    install = ",".join(["2016/1/1"] + ["x"] * 23 + ["安装"]) + "\n"
    src, ckpt, log = _scratch("src"), _scratch("ckpt"), _scratch("log")
    _write(src, "a.csv", header + repair + "a,b\n", 1_700_000_001)
    ticket_reject_stream(spark, src, ckpt, log)
    _write(src, "b.csv", header + install + repair, 1_700_000_002)
    got = {r.outcome: r.n for r in ticket_reject_stream(spark, src, ckpt, log).collect()}
    assert got == {"header": 2, "short": 1, "not_repair": 1, "accepted": 2}


def test_traffic_merge_skips_merged_files_and_resumes(spark):
    src, ckpt, table = _scratch("src"), _scratch("ckpt"), _scratch("table")
    _write(src, "a.log", _flow("133", 1, 2) + _flow("133", 1, 2), 1_700_000_001)
    merge_traffic_files(spark, src, ckpt, table)
    _write(src, "b.log", _flow("133", 5, 5) + _flow("", 1, 1), 1_700_000_002)
    _write(src, "c.log", _flow("", 1, 1), 1_700_000_003)
    got = {r.phone: (r.total, r.files) for r in merge_traffic_files(spark, src, ckpt, table, files_per_batch=2).collect()}
    assert got == {"133": (16, 2), "": (4, 2)}
    again = {r.phone: (r.total, r.files) for r in merge_traffic_files(spark, src, ckpt, table).collect()}
    assert again == got


def test_member_upsert_later_export_wins(spark):
    src, ckpt, table = _scratch("src"), _scratch("ckpt"), _scratch("table")
    header = ",".join(f"C{i}" for i in range(50)) + "\n"

    def member(mid, gender, tier, prev, last):
        return ",".join([mid, "x", "x", gender, tier] + ["x"] * 43 + [prev, last]) + "\n"

    _write(src, "e1.csv", (header + member("1", "男", "6", "1", "2") + member("2", "女", "5", "3", "3")).encode("gbk"), 1_700_000_001)
    merge_member_exports(spark, src, ckpt, table, relative_to=src)
    _write(src, "e2.csv", (header + member("1", "男", "4", "7", "x")).encode("gbk"), 1_700_000_002)
    got = {r.member_id: (r.tier, r.prev_flights, r.last_flights, r.file_name, r.line_no) for r in merge_member_exports(spark, src, ckpt, table, relative_to=src).collect()}
    assert got == {"1": ("4", 7, None, "e2.csv", 1), "2": ("5", 3, 3, "e1.csv", 2)}


def test_hourly_stream_drops_late_lines_and_resumes(spark):
    from linesmith.streaming import hourly_traffic_stream

    hour = 3_600_000
    base = 1_772_928_000_000  # 2026-03-08 00:00 UTC
    src, ckpt, log = _scratch("src"), _scratch("ckpt"), _scratch("log")
    _write(src, "a.log", _flow("133", 1, 1, str(base + 10 * hour)) + _flow("144", 1, 1, str(base + 5)), 1_700_000_001)
    hourly_traffic_stream(spark, src, ckpt, log)
    # Latest earlier time is base + 10h; the limit is 72h, so base + 10h - 72h - 1 ms is dropped.
    late_ok = str(base + 10 * hour - 72 * hour)
    too_late = str(base + 10 * hour - 72 * hour - 1)
    _write(src, "b.log", _flow("133", 2, 2, late_ok) + _flow("133", 5, 5, too_late) + _flow("144", 3, 3, str(base + 7)), 1_700_000_002)
    got = {(r.phone, r.hour.replace(tzinfo=None)): (r.lines, r.total) for r in hourly_traffic_stream(spark, src, ckpt, log).collect()}
    import datetime

    def at(ms):
        return datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=ms - ms % hour)

    assert got == {
        ("133", at(base + 10 * hour)): (1, 2),
        ("144", at(base)): (2, 8),
        ("133", at(int(late_ok))): (1, 4),
    }


def test_hourly_stream_counts_lines_timed_zero(spark):
    from linesmith.streaming import hourly_traffic_stream

    src, ckpt, log = _scratch("src"), _scratch("ckpt"), _scratch("log")
    _write(src, "a.log", _flow("133", 1, 1, "0") + _flow("133", 2, 2, "5"), 1_700_000_001)
    assert [(r.lines, r.total) for r in hourly_traffic_stream(spark, src, ckpt, log).collect()] == [(2, 6)]


def test_merges_fold_deltas_into_periodic_snapshots(spark):
    src, ckpt, table = _scratch("src"), _scratch("ckpt"), _scratch("table")
    expected = {}
    for i in range(5):
        phone = "133" if i % 2 else "188"
        _write(src, f"f{i}.log", _flow(phone, i, 10 * i) + _flow("144", 1, 1), 1_700_000_000 + i)
        expected[phone] = expected.get(phone, 0) + 11 * i
    expected["144"] = 10
    got = {r.phone: (r.total, r.files) for r in merge_traffic_files(spark, src, ckpt, table, compact_every=2).collect()}
    assert got == {p: (t, 5 if p == "144" else (2 if p == "133" else 3)) for p, t in expected.items()}
    versions = sorted(int(d.split("=")[1]) for d in os.listdir(table) if d.startswith("version="))
    assert versions == [0, 2, 4]
    _write(src, "f5.log", _flow("144", 0, 0), 1_700_000_010)
    again = {r.phone: (r.total, r.files) for r in merge_traffic_files(spark, src, ckpt, table, compact_every=2).collect()}
    assert again["144"] == (10, 6) and again["133"] == got["133"]


def test_ticket_stream_counts_one_header_per_file_across_splits(spark):
    header = ",".join(f"h{i}" for i in range(25)) + "\n"
    repair = ",".join(["2016/1/1"] + ["x" * 20] * 23 + ["维修"]) + "\n"
    src, ckpt, log = _scratch("src"), _scratch("ckpt"), _scratch("log")
    _write(src, "big.csv", header + repair * 400, 1_700_000_001)
    _write(src, "small.csv", header + "a,b\n", 1_700_000_002)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = {r.outcome: r.n for r in ticket_reject_stream(spark, src, ckpt, log).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == {"header": 2, "short": 1, "not_repair": 0, "accepted": 400}


def test_files_older_than_those_seen_are_not_lost(spark):
    new, old = 1_772_000_000, 1_772_000_000 - 8 * 86_400
    for job in (traffic_totals_stream, merge_traffic_files):
        src, ckpt, out = _scratch("src"), _scratch("ckpt"), _scratch("out")
        _write(src, "a.log", _flow("133", 1, 2), new)
        assert job(spark, src, ckpt, out).count() == 1
        _write(src, "b.log", _flow("144", 10, 20), old)
        assert {r.phone for r in job(spark, src, ckpt, out).collect()} == {"133", "144"}


def _batches(checkpoint):
    return len([name for name in os.listdir(os.path.join(checkpoint, "offsets")) if name.isdigit()])


def test_hourly_stream_judges_lateness_by_file_inside_a_batch(spark):
    from linesmith.streaming import hourly_traffic_stream

    hour, base = 3_600_000, 1_772_928_000_000
    src = _scratch("src")
    # Only the fourth file's first line is more than 72 hours before the latest time of the files before it.
    times = [[0, 100], [28], [200], [127, 128], [150, 300]]
    for i, hours in enumerate(times):
        _write(src, f"{9 - i}.log", "".join(_flow("133", 1, 2, str(base + h * hour)) for h in hours), 1_700_000_000 + i)
    rows = []
    for max_files in (None, 1, 2):
        ckpt = _scratch("ckpt")
        got = hourly_traffic_stream(spark, src, ckpt, _scratch("log"), max_files=max_files).collect()
        rows.append(sorted((r.hour, r.lines, r.up, r.down, r.total, r.final) for r in got))
        assert _batches(ckpt) == {None: 1, 1: 5, 2: 3}[max_files]
    assert rows[0] == rows[1] == rows[2]
    seconds = [int((row[0] - rows[0][0][0]).total_seconds()) // 3600 for row in rows[0]]
    assert seconds == [0, 28, 100, 128, 150, 200, 300]
    assert [row[-1] for row in rows[0]] == [True] * 6 + [False]


def test_hourly_stream_keeps_only_hours_that_can_change(spark):
    from linesmith.streaming import hourly_traffic_stream

    hour, base = 3_600_000, 1_772_928_000_000
    src, log = _scratch("src"), _scratch("log")
    big = (1 << 63) - 1
    for i in range(6):
        _write(src, f"{i}.log", _flow("133", big if i < 2 else 1, 1, str(base + max(0, i - 1) * 100 * hour)), 1_700_000_000 + i)
    got = sorted(hourly_traffic_stream(spark, src, _scratch("ckpt"), log, max_files=1).collect(), key=lambda r: r.hour)
    assert [(r.lines, r.up, r.down, r.total) for r in got] == [(2, 2, None, None)] + [(1, 1, 1, 2)] * 4
    assert spark.read.parquet(os.path.join(log, "hours")).filter("not final").count() == 2


def test_merges_take_a_backlog_in_one_batch(spark):
    src, ckpt, table = _scratch("src"), _scratch("ckpt"), _scratch("table")
    for i in range(5):
        _write(src, f"f{i}.log", _flow("133", i, 1), 1_700_000_000 + i)
    merge_traffic_files(spark, src, ckpt, table, files_per_batch=None)
    assert _batches(ckpt) == 1
    _write(src, "f5.log", _flow("133", 5, 1), 1_700_000_005)
    got = merge_traffic_files(spark, src, ckpt, table, files_per_batch=None).collect()
    assert [(r.phone, r.up, r.down, r.total, r.files) for r in got] == [("133", 6, 15, 21, 6)]
