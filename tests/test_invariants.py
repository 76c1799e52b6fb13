"""Invariants: results do not depend on partitioning, routes and outcomes account for every line, shares add up."""

from __future__ import annotations

import os

import pytest

from linesmith.operators import members as m
from linesmith.operators import pairs as p
from linesmith.operators import repairs as r
from linesmith.operators import traffic as t
from linesmith.operators import words as w
from linesmith.sources import read_line_table


def _rows(df):
    return sorted(tuple(str(v) for v in row) for row in df.collect())


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


CASES = {
    "flow_lines": [
        lambda lines: t.traffic_per_phone(t.flow_records(lines)),
        lambda lines: t.traffic_total(t.flow_records(lines)),
        lambda lines: t.prefix_buckets(lines),
        lambda lines: t.late_lines_by_file(lines),
    ],
    "ticket_lines": [
        lambda lines: r.brand_ranking(r.repair_intervals(lines)),
        lambda lines: r.top_faults_per_brand(lines),
        lambda lines: r.brand_mean_365_30(lines),
    ],
    "text_lines": [
        lambda lines: w.line_offsets(lines, chunk_lines=7),
        lambda lines: w.sorted_lines(lines),
        lambda lines: w.top_words_per_file(lines),
    ],
    "pair_lines": [lambda lines: p.secondary_sort(lines)],
    "member_lines": [lambda lines: m.segment_running_share(lines), lambda lines: m.latest_members(m.member_candidates(lines))],
}


@pytest.mark.parametrize("table", sorted(CASES))
def test_results_do_not_depend_on_partitioning(spark, tables, table):
    lines = read_line_table(spark, tables, table)
    for job in CASES[table]:
        one = _rows(job(lines.coalesce(1)))
        many = _rows(job(lines.repartition(7)))
        assert one == many


def test_routes_and_outcomes_account_for_every_line(spark, tables):
    flow = read_line_table(spark, tables, "flow_lines")
    total = flow.count()
    assert sum(row.n for row in t.parse_outcome_counts(flow).collect()) == total
    assert t.route_containing(flow).count() == total
    assert t.flow_records(flow).count() + t.flow_quarantine(flow).count() == total
    tickets = read_line_table(spark, tables, "ticket_lines")
    assert sum(row.n for row in r.reject_counts(tickets).collect()) == tickets.count()
    assert r.width_routing(tickets).count() == tickets.count()


def test_shares_add_up(spark, tables):
    lines = read_line_table(spark, tables, "member_lines")
    assert abs(sum(row.share for row in m.segment_share(lines).collect()) - 1) < 1e-9
    assert abs(sum(row.share for row in m.trend_share(lines).collect()) - 1) < 1e-9
    per_segment = {}
    for row in m.trend_by_segment(lines).collect():
        per_segment[(row.gender, row.tier)] = per_segment.get((row.gender, row.tier), 0) + row.share
    assert all(abs(v - 1) < 1e-9 for v in per_segment.values())
