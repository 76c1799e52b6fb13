"""Member jobs on the real GBK exports, compared with line-by-line Python decoding."""

from __future__ import annotations

import os

import pandas as pd
import pytest

import brute_members as b
from linesmith.plans import members as plans

DATASETS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def case(request, data_root):
    tables = os.path.join(data_root, request.param)
    return tables, pd.read_parquet(os.path.join(tables, "member_lines.parquet"))


def test_segment_shares(spark, case):
    tables, members = case
    counts, total, known = b.segments(members)
    got = {(r.gender, r.tier): (r.n, r.total, r.share, r.bucket) for r in plans.member_segment_share_report(spark, tables).collect()}
    assert got == {k: (n, total, n / total, b.bucket(*k)) for k, n in counts.items()}
    got_known = {(r.gender, r.tier): (r.n, r.total, r.share) for r in plans.member_known_gender_share_report(spark, tables).collect()}
    assert got_known == {k: (n, known, n / known if known else None) for k, n in counts.items()}


def test_running_share(spark, case):
    tables, members = case
    counts, _, known = b.segments(members)
    expected = {}
    for key, n in counts.items():
        bk = b.bucket(*key)
        enc = (key[0].encode("utf-8"), key[1].encode("utf-8"))
        running = sum(
            m for k, m in counts.items() if b.bucket(*k) == bk and (k[0].encode("utf-8"), k[1].encode("utf-8")) <= enc
        )
        expected[key] = (bk, n, running, running / known)
    got = {(r.gender, r.tier): (r.bucket, r.n, r.running_n, r.share) for r in plans.member_segment_running_share(spark, tables).collect()}
    assert got == expected


def test_trends(spark, case):
    tables, members = case
    rows = b.trends(members)
    labels = {(r.file_name, r.line_no): (r.member_id, r.prev_flights, r.last_flights, r.trend) for r in plans.member_trend_labels(spark, tables).collect()}
    assert labels == {(x[0], x[1]): (x[2], x[5], x[6], x[7]) for x in rows}
    by_trend = {}
    for x in rows:
        by_trend[x[7]] = by_trend.get(x[7], 0) + 1
    share = {r.trend: (r.n, r.share) for r in plans.member_trend_share_report(spark, tables).collect()}
    assert share == {k: (n, n / len(rows)) for k, n in by_trend.items()}
    seg = {}
    for x in rows:
        seg[(x[3], x[4], x[7])] = seg.get((x[3], x[4], x[7]), 0) + 1
    seg_total = {}
    for (g, t, _), n in seg.items():
        seg_total[(g, t)] = seg_total.get((g, t), 0) + n
    got = {(r.gender, r.tier, r.trend): (r.n, r.share) for r in plans.member_trend_by_segment(spark, tables).collect()}
    assert got == {k: (n, n / seg_total[k[:2]]) for k, n in seg.items()}


def test_records_duplicates_and_transcode(spark, case):
    tables, members = case
    got = {
        (r.file_name, r.line_no): (r.member_id, r.gender, r.tier, r.work_city, r.age, r.prev_flights, r.last_flights)
        for r in plans.member_records_clean(spark, tables).collect()
    }
    assert got == b.records(members)
    dups = {r.member_id: (r.lines, r.versions, r.files) for r in plans.member_duplicate_records(spark, tables).collect()}
    assert dups == b.duplicates(members)
    lines = [r.line for r in plans.member_file_transcode(spark, tables).orderBy("position").collect()]
    assert lines == b.transcoded(members)


def test_tier_flight_summary(spark, case):
    tables, members = case
    tiers = {}
    for tier, prev, last in b.current_members(members).values():
        tiers.setdefault(tier, []).append((prev, last))
    expected = {}
    for tier, rows in tiers.items():
        prevs = [p for p, _ in rows if p is not None]
        lasts = [q for _, q in rows if q is not None]
        both = [(p, q) for p, q in rows if p is not None and q is not None]
        expected[tier] = (
            len(rows),
            round(sum(prevs) / len(prevs), 9) if prevs else None,
            round(sum(lasts) / len(lasts), 9) if lasts else None,
            round(sum(1 for p, q in both if q > p) / len(both), 9) if both else None,
        )
    got = {
        r.tier: (r.members, None if r.mean_prev_flights is None else round(r.mean_prev_flights, 9),
                 None if r.mean_last_flights is None else round(r.mean_last_flights, 9),
                 None if r.growth_share is None else round(r.growth_share, 9))
        for r in plans.member_tier_flight_summary(spark, tables).collect()
    }
    assert got == expected
