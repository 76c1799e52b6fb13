"""Physical plans: pruned scans, partial aggregation, no Python in the hot path, top-k without a full sort."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from linesmith.plans import members, repairs, traffic, words


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        traffic.traffic_per_phone_report,
        traffic.traffic_by_prefix_bucket,
        traffic.hourly_traffic_per_phone,
        repairs.brand_repair_days_report,
        repairs.fault_counts_report,
        words.word_count_report,
    ],
)
def test_aggregations_are_partial_and_jvm_only(spark, small, job):
    plan = _formatted(job(spark, small))
    assert "Partial" in plan or plan.count("HashAggregate") >= 2
    assert "Python" not in plan and "ArrowEval" not in plan


def test_flow_scan_reads_only_the_line(spark, small):
    plan = _formatted(traffic.traffic_per_phone_report(spark, small))
    assert "ReadSchema: struct<line:string>" in plan


def test_header_filter_reaches_the_scan(spark, small):
    plan = _formatted(repairs.fault_counts_report(spark, small))
    assert "PushedFilters: [IsNotNull(line_no), Not(EqualTo(line_no,0))]" in plan


def test_top_k_is_take_ordered(spark, small):
    plan = _formatted(traffic.top_phones_by_traffic(spark, small))
    assert "TakeOrderedAndProject" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, small):
    plan = _formatted(repairs.top_faults_per_brand(spark, small))
    assert plan.count("WindowGroupLimit") >= 2


def test_gbk_decoded_once_per_line(spark, small):
    plan = _formatted(members.member_segment_share_report(spark, small))
    assert plan.count("ArrowEvalPython (") == 1


def test_positions_window_only_over_partition_sizes(spark, small):
    plan = _formatted(words.sorted_lines(spark, small))
    assert plan.count("Window (") == 1
    # The only window runs over one row per partition: the partition sizes.
    assert re.search(r"Window \(\d+\)\s+\+- Sort \(\d+\)\s+\+- Exchange \(\d+\)\s+\+- HashAggregate", plan)
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize(
    "job", [traffic.flow_records_clean, repairs.repair_intervals, repairs.ticket_records_clean, members.member_trend_labels]
)
def test_each_line_is_split_once(spark, small, job):
    plan = _formatted(job(spark, small))
    details = plan.split("\n\n")
    filters = [d for d in details if re.match(r"\(\d+\) Filter", d)]
    assert filters
    assert all("split(" not in d for d in filters)
    assert sum(d.count("split(") for d in details if re.match(r"\(\d+\) Project", d)) == 1
