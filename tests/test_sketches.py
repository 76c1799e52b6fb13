"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from linesmith.operators.sketches import frequent_words
from linesmith.plans import repairs, traffic, words
from conftest import lines_df

DATASETS = ["sf0.001", "sf0.01"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_frequent_words_thresholds_and_error(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    got = {r.word: r.n_est for r in words.approx_top_words(spark, tables).collect()}
    exact = {r.word: r.n for r in words.word_document_frequency(spark, tables).collect()}
    total = sum(exact.values())
    for word, n in exact.items():
        if n >= 0.001 * total:
            assert word in got
        if n < 0.0009 * total:
            assert word not in got
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.01 * exact[word]


def test_misra_gries_bound_with_small_capacity(spark):
    # Invented skewed text: a few frequent words and a long tail.
    lines = [" ".join(["alpha"] * 30 + ["beta"] * 10 + [f"w{i}_{j}" for j in range(20)]) for i in range(40)]
    df = lines_df(spark, lines).repartition(4)
    got = {r.word: r.n_est for r in frequent_words(df, min_share=0.0, capacity=64).collect()}
    counts = Counter(t for line in lines for t in line.split(" "))
    total = sum(counts.values())
    for word, est in got.items():
        assert counts[word] - total / 65 <= est <= counts[word]
    assert got["alpha"] >= counts["alpha"] - total / 65


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_phones_and_quantiles(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    exact = {r.bucket: (r.lines, r.phones) for r in traffic.traffic_by_prefix_bucket(spark, tables).collect()}
    approx = {r.bucket: (r.lines, r.phones_est) for r in traffic.approx_distinct_phones_per_bucket(spark, tables).collect()}
    assert set(exact) == set(approx)
    for key, (lines, phones) in exact.items():
        assert approx[key][0] == lines
        assert abs(approx[key][1] - phones) <= 0.05 * phones
    totals = [r.total for r in traffic.traffic_total_report(spark, tables).collect()]
    q = traffic.approx_phone_traffic_quantiles(spark, tables).collect()[0]
    assert q.phones == len(totals)
    for value, frac in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        assert value in totals
        assert abs(sum(1 for x in totals if x <= value) / len(totals) - frac) <= 0.01 + 1 / len(totals)


@pytest.mark.parametrize("dataset", DATASETS)
def test_repair_day_quantiles(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    days = {}
    for r in repairs.repair_intervals(spark, tables).collect():
        days.setdefault(r.brand, []).append(r.days)
    got = repairs.approx_repair_days_quantiles(spark, tables).collect()
    assert {r.brand for r in got} == set(days)
    for r in got:
        values = days[r.brand]
        assert r.tickets == len(values)
        for value, frac in ((r.p50, 0.5), (r.p90, 0.9)):
            assert value in values
            assert abs(sum(1 for x in values if x <= value) / len(values) - frac) <= 0.01 + 1 / len(values)
