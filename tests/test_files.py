"""Sources and sinks on real files: read back exactly what was written."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from linesmith.plans import inputs
from linesmith.sinks import delimited, write_lines, write_ordered_lines, write_routed
from linesmith.sources import file_inventory, file_names, read_binary_lines, read_text_lines


def _scratch():
    return tempfile.mkdtemp(prefix="run-test-", dir="/tmp")


def _write(root, name, data: bytes):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(data)


def _read_parts(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8", newline="") as handle:
            out += handle.read().split("\n")[:-1]
    return out


def test_text_lines_keep_carriage_returns_and_positions(spark):
    root = _scratch()
    _write(root, "text/a/one.txt", "hello java\r\n\r\nCafé ,x\n".encode("utf-8"))
    _write(root, "text/b/two.txt", b"no final newline")
    got = sorted((r.file_name, r.line_no, r.line) for r in read_text_lines(spark, root).collect())
    assert got == [
        ("text/a/one.txt", 0, "hello java\r"),
        ("text/a/one.txt", 1, "\r"),
        ("text/a/one.txt", 2, "Café ,x"),
        ("text/b/two.txt", 0, "no final newline"),
    ]


def test_binary_lines_keep_gbk_bytes(spark):
    root = _scratch()
    # Made-up export for the test; the second line is deliberately not valid GBK.
    data = "男,女\n".encode("gbk") + b"\xc4\xff\n"
    _write(root, "members/e.csv", data)
    got = sorted((r.line_no, bytes(r.raw)) for r in read_binary_lines(spark, root).collect())
    assert got == [(0, "男,女".encode("gbk")), (1, b"\xc4\xff")]


def test_inventory_and_names_list_without_reading(spark):
    root = _scratch()
    _write(root, "text/a/one.txt", b"a\nbb\n")
    _write(root, "text/b/zero.txt", b"\n")
    _write(root, "pairs/p.txt", b"x\t1\n")
    inv = sorted((r.path, r.name, r.length) for r in file_inventory(spark, root).collect())
    assert inv == [("pairs/p.txt", "p.txt", 4), ("text/a/one.txt", "one.txt", 5), ("text/b/zero.txt", "zero.txt", 1)]
    ranked, count = inputs.input_file_names(spark, os.path.join(root, "text"), relative_to=root)
    assert [(r.position, r.name) for r in ranked.orderBy("position").collect()] == [(1, "one.txt"), (2, "zero.txt")]
    assert count.collect()[0].files == 2
    assert sorted(r.file_name for r in file_names(spark, root).collect()) == [r[0] for r in inv]


def test_word_count_over_files_refuses_existing_output(spark):
    from linesmith.plans.words import run_word_count_files

    root = _scratch()
    _write(root, "t/a.txt", b"hello, java\nhello\n")
    out = os.path.join(_scratch(), "counts")
    run_word_count_files(spark, os.path.join(root, "t"), out)
    assert sorted(_read_parts(out)) == sorted(["hello\t2", "\t1", "java\t1"])
    with pytest.raises(Exception):
        run_word_count_files(spark, os.path.join(root, "t"), out)


def test_ordered_and_routed_outputs(spark):
    df = spark.createDataFrame([(i % 3, f"v{i:03d}") for i in range(200)], "bucket int, v string")
    out = os.path.join(_scratch(), "ordered")
    write_ordered_lines(df.repartition(7), F.col("v"), ["v"], out)
    assert _read_parts(out) == sorted(f"v{i:03d}" for i in range(200))
    routed = os.path.join(_scratch(), "routed")
    write_routed(df.repartition(5), "bucket", F.col("v"), routed, order=["v"])
    for b in range(3):
        assert _read_parts(os.path.join(routed, f"bucket={b}")) == sorted(f"v{i:03d}" for i in range(200) if i % 3 == b)


def test_delimited_keeps_columns_when_null(spark):
    df = spark.createDataFrame([("a", None, 3)], "x string, y string, z int")
    out = os.path.join(_scratch(), "tsv")
    write_lines(df, delimited("x", "y", "z"), out)
    assert _read_parts(out) == ["a\t\t3"]


def test_report_jobs_write_their_formats(spark, medium):
    from linesmith.plans import members, pairs, repairs, traffic, words

    base = _scratch()
    result = traffic.run_traffic_per_phone_report(spark, medium, os.path.join(base, "phone"))
    lines = _read_parts(os.path.join(base, "phone"))
    assert sorted(lines) == sorted(f"{r.phone}\ttraffic={r.total}" for r in result.collect())
    traffic.run_traffic_per_phone_report(spark, medium, os.path.join(base, "phone"))
    assert len(_read_parts(os.path.join(base, "phone"))) == len(lines)

    ordered = traffic.run_traffic_total_report(spark, medium, os.path.join(base, "total"))
    assert _read_parts(os.path.join(base, "total")) == [
        f"{r.phone}\t{r.total}" for r in ordered.orderBy("position").collect()
    ]

    buckets = traffic.run_phone_prefix_buckets(spark, medium, os.path.join(base, "buckets"))
    for b in range(5):
        written = _read_parts(os.path.join(base, "buckets", f"bucket={b}"))
        assert written == [r.phone for r in buckets.filter(F.col("bucket") == b).orderBy("position").collect()]

    routes = traffic.run_route_lines_containing_133(spark, medium, os.path.join(base, "routes"))
    total = sum(len(_read_parts(os.path.join(base, "routes", f"route={r}"))) for r in ("match", "other"))
    assert total == spark.read.parquet(os.path.join(medium, "flow_lines.parquet")).count() == routes.count()

    ranking = repairs.run_brand_repair_ranking(spark, medium, os.path.join(base, "ranking"))
    assert _read_parts(os.path.join(base, "ranking")) == [
        f"{r.brand}{r.mean_days}" for r in ranking.orderBy("position").collect()
    ]
    _, counters = repairs.run_brand_repair_days_365_30(spark, medium, os.path.join(base, "d365"))
    rejects = {r.outcome: r.n for r in repairs.ticket_reject_counts(spark, medium).collect()}
    assert counters == {"header": rejects["header"], "short": rejects["short"], "not_repair": rejects["not_repair"]}

    share = members.run_member_trend_share_report(spark, medium, os.path.join(base, "trend"))
    expected = {f"{r.trend}\t人数：{r.n}占比:{r.share}" for r in share.collect()}
    assert set(_read_parts(os.path.join(base, "trend"))) == expected

    seg = members.run_member_segment_share_report(spark, medium, os.path.join(base, "segments"))
    assert sum(len(_read_parts(p)) for p in glob.glob(os.path.join(base, "segments", "bucket=*"))) == seg.count()

    sorted_pairs = pairs.run_secondary_sort_pairs(spark, medium, os.path.join(base, "pairs"))
    assert _read_parts(os.path.join(base, "pairs")) == [
        f"{r.word} {r.num}" for r in sorted_pairs.orderBy("position").collect()
    ]

    stored = words.run_words_by_frequency_report(spark, medium, os.path.join(base, "wcounts"), os.path.join(base, "wfreq"))
    freq = _read_parts(os.path.join(base, "wfreq"))
    assert len(freq) == stored.count()
    counts = [int(line.rsplit("\t", 1)[1]) for line in freq]
    assert counts == sorted(counts)

    distinct, read = words.run_distinct_lines_report(spark, medium, os.path.join(base, "distinct"))
    assert read == spark.read.parquet(os.path.join(medium, "text_lines.parquet")).count()
    assert _read_parts(os.path.join(base, "distinct")) == [r.line for r in distinct.orderBy("position").collect()]


def test_clean_tables_split_every_data_line(spark, medium):
    from linesmith.plans import members, repairs, traffic

    base = _scratch()
    flow = traffic.run_flow_records_clean(spark, medium, os.path.join(base, "fr"), os.path.join(base, "fq"))
    quarantined = spark.read.parquet(os.path.join(base, "fq"))
    assert flow.count() + quarantined.count() == spark.read.parquet(os.path.join(medium, "flow_lines.parquet")).count()
    assert set(r.reason for r in quarantined.select("reason").distinct().collect()) <= {"blank", "short", "bad_number"}
    tickets = repairs.run_ticket_records_clean(spark, medium, os.path.join(base, "tr"), os.path.join(base, "tq"))
    data = spark.read.parquet(os.path.join(medium, "ticket_lines.parquet")).filter("line_no <> 0").count()
    assert tickets.count() + spark.read.parquet(os.path.join(base, "tq")).count() == data
    mem = members.run_member_records_clean(spark, medium, os.path.join(base, "mr"), os.path.join(base, "mq"))
    data = spark.read.parquet(os.path.join(medium, "member_lines.parquet")).filter("line_no <> 0").count()
    assert mem.count() + spark.read.parquet(os.path.join(base, "mq")).count() == data


def test_text_lines_keep_positions_across_splits(spark):
    root = _scratch()
    lines = [f"line {i} " + "x" * (i % 37) + ("\r" if i % 5 == 0 else "") for i in range(3000)]
    _write(root, "big/a.txt", ("\n".join(lines) + "\n").encode("utf-8"))
    _write(root, "big/b.txt", "short\nfile".encode("utf-8"))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_text_lines(spark, root)
        got = sorted((r.file_name, r.line_no, r.line) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = sorted([("big/a.txt", i, line) for i, line in enumerate(lines)] + [("big/b.txt", 0, "short"), ("big/b.txt", 1, "file")])
    assert got == expected


def test_binary_lines_across_splits(spark):
    root = _scratch()
    # Made-up GBK export for the test, with some lines deliberately holding invalid bytes.
    lines = [f"{i},男,{i % 7}".encode("gbk") + (b"\xff\x80" if i % 11 == 0 else b"") for i in range(2000)]
    _write(root, "members/e.csv", b"\n".join(lines) + b"\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = sorted((r.line_no, bytes(r.raw)) for r in read_binary_lines(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == list(enumerate(lines))
