"""Pairs of (job, DuckDB SQL stating its result) compared row for row by the oracle tests."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

from linesmith.plans import inputs, pairs, repairs, traffic, words
from linesmith.sources import LINE_TABLES

CASES = {
    "traffic_per_phone_report": (traffic.traffic_per_phone_report, traffic.TRAFFIC_PER_PHONE_SQL),
    "traffic_total_report": (traffic.traffic_total_report, traffic.TRAFFIC_TOTAL_SQL),
    "flow_parse_rejects": (traffic.flow_parse_rejects, traffic.FLOW_PARSE_REJECTS_SQL),
    "traffic_by_prefix_bucket": (traffic.traffic_by_prefix_bucket, traffic.TRAFFIC_BY_PREFIX_BUCKET_SQL),
    "top_phones_by_traffic": (traffic.top_phones_by_traffic, traffic.TOP_PHONES_BY_TRAFFIC_SQL),
    "hourly_traffic_per_phone": (traffic.hourly_traffic_per_phone, traffic.HOURLY_TRAFFIC_PER_PHONE_SQL),
    "daily_traffic_summary": (traffic.daily_traffic_summary, traffic.DAILY_TRAFFIC_SUMMARY_SQL),
    "flow_duplicate_lines": (traffic.flow_duplicate_lines, traffic.FLOW_DUPLICATE_LINES_SQL),
    "flow_records_clean": (traffic.flow_records_clean, traffic.FLOW_RECORDS_CLEAN_SQL),
    "flow_late_lines_by_file": (traffic.flow_late_lines_by_file, traffic.FLOW_LATE_LINES_BY_FILE_SQL),
    "phone_prefix_buckets": (traffic.phone_prefix_buckets, traffic.PHONE_PREFIX_BUCKETS_SQL),
    "route_lines_containing_133": (traffic.route_lines_containing_133, traffic.ROUTE_LINES_CONTAINING_133_SQL),
    "ticket_reject_counts": (repairs.ticket_reject_counts, repairs.TICKET_REJECT_COUNTS_SQL),
    "fault_counts_report": (repairs.fault_counts_report, repairs.FAULT_COUNTS_SQL),
    "top_fault_reasons": (repairs.top_fault_reasons, repairs.TOP_FAULT_REASONS_SQL),
    "top_fault_reasons_collapsed": (repairs.top_fault_reasons_collapsed, repairs.TOP_FAULT_REASONS_COLLAPSED_SQL),
    "brand_repair_days_report": (repairs.brand_repair_days_report, repairs.BRAND_REPAIR_DAYS_SQL),
    "brand_repair_ranking": (repairs.brand_repair_ranking, repairs.BRAND_REPAIR_RANKING_SQL),
    "brand_repair_ranking_collapsed": (repairs.brand_repair_ranking_collapsed, repairs.BRAND_REPAIR_RANKING_COLLAPSED_SQL),
    "brand_repair_days_365_30": (repairs.brand_repair_days_365_30, repairs.BRAND_REPAIR_DAYS_365_30_SQL),
    "brand_repair_days_month_as_minute": (
        repairs.brand_repair_days_month_as_minute,
        repairs.BRAND_REPAIR_DAYS_MONTH_AS_MINUTE_SQL,
    ),
    "repair_intervals": (repairs.repair_intervals, repairs.REPAIR_INTERVALS_SQL),
    "repair_counts_by_brand_reason": (repairs.repair_counts_by_brand_reason, repairs.REPAIR_COUNTS_BY_BRAND_REASON_SQL),
    "top_faults_per_brand": (repairs.top_faults_per_brand, repairs.TOP_FAULTS_PER_BRAND_SQL),
    "repair_days_by_brand_reason": (repairs.repair_days_by_brand_reason, repairs.REPAIR_DAYS_BY_BRAND_REASON_SQL),
    "monthly_repairs_by_brand": (repairs.monthly_repairs_by_brand, repairs.MONTHLY_REPAIRS_BY_BRAND_SQL),
    "service_type_counts": (repairs.service_type_counts, repairs.SERVICE_TYPE_COUNTS_SQL),
    "ticket_duplicate_numbers": (repairs.ticket_duplicate_numbers, repairs.TICKET_DUPLICATE_NUMBERS_SQL),
    "ticket_width_routing": (repairs.ticket_width_routing, repairs.TICKET_WIDTH_ROUTING_SQL),
    "ticket_records_clean": (repairs.ticket_records_clean, repairs.TICKET_RECORDS_CLEAN_SQL),
    "word_count_report": (words.word_count_report, words.WORD_COUNT_SQL),
    "word_count_raw_report": (words.word_count_raw_report, words.WORD_COUNT_RAW_SQL),
    "words_by_frequency_report": (words.words_by_frequency_report, words.WORDS_BY_FREQUENCY_SQL),
    "distinct_lines_report": (words.distinct_lines_report, words.DISTINCT_LINES_SQL),
    "route_hello_java_lines": (words.route_hello_java_lines, words.ROUTE_HELLO_JAVA_LINES_SQL),
    "route_hello_lines_with_offsets": (words.route_hello_lines_with_offsets, words.ROUTE_HELLO_LINES_WITH_OFFSETS_SQL),
    "tokenize_lines": (words.tokenize_lines, words.TOKENIZE_LINES_SQL),
    "line_offsets": (words.line_offsets, words.LINE_OFFSETS_SQL),
    "sorted_lines": (words.sorted_lines, words.SORTED_LINES_SQL),
    "word_document_frequency": (words.word_document_frequency, words.WORD_DOCUMENT_FREQUENCY_SQL),
    "top_words_per_file": (words.top_words_per_file, words.TOP_WORDS_PER_FILE_SQL),
    "secondary_sort_pairs": (pairs.secondary_sort_pairs, pairs.SECONDARY_SORT_PAIRS_SQL),
    "secondary_sort_pairs_int": (pairs.secondary_sort_pairs_int, pairs.SECONDARY_SORT_PAIRS_INT_SQL),
    "pair_top_per_word": (pairs.pair_top_per_word, pairs.PAIR_TOP_PER_WORD_SQL),
    "record_counts": (inputs.record_counts, inputs.RECORD_COUNTS_SQL),
    "traffic_by_network": (traffic.traffic_by_network, traffic.TRAFFIC_BY_NETWORK_SQL),
    "flow_status_counts": (traffic.flow_status_counts, traffic.FLOW_STATUS_COUNTS_SQL),
    "repairs_by_province": (repairs.repairs_by_province, repairs.REPAIRS_BY_PROVINCE_SQL),
    "ticket_engineer_workload": (repairs.ticket_engineer_workload, repairs.TICKET_ENGINEER_WORKLOAD_SQL),
    "flow_sessions_per_phone": (traffic.flow_sessions_per_phone, traffic.FLOW_SESSIONS_SQL),
    "gateway_phone_moves": (traffic.gateway_phone_moves, traffic.GATEWAY_MOVES_SQL),
    "related_sites": (traffic.related_sites, traffic.RELATED_SITES_SQL),
    "open_tickets_per_day": (repairs.open_tickets_per_day, repairs.OPEN_TICKETS_SQL),
    "text_search_index": (words.text_search_index, words.TEXT_SEARCH_INDEX_SQL),
    "repair_rate_by_age": (repairs.repair_rate_by_age, repairs.REPAIR_RATE_BY_AGE_SQL),
    "text_line_length_histogram": (words.text_line_length_histogram, words.TEXT_LINE_LENGTH_HISTOGRAM_SQL),
}


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in LINE_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(value):
    """A comparable form: floats rounded, dates and times as 'YYYY-MM-DD HH:MM:SS'."""
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, (list, np.ndarray)):
        return tuple(_normal(v) for v in value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        value = value.item()
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, datetime.date):
        return value.strftime("%Y-%m-%d 00:00:00.000000")
    return value


def as_rows(records, columns) -> list[tuple]:
    rows = []
    for rec in records:
        row = []
        for c in columns:
            row.append(_normal(rec[c]))
        rows.append(tuple(row))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark, tables_dir: str, name: str) -> tuple[list, list]:
    job, sql = CASES[name]
    got_df = job(spark, tables_dir)
    columns = got_df.columns
    got = as_rows([r.asDict() for r in got_df.collect()], columns)
    expected_df = duckdb_result(tables_dir, sql)
    expected_df = expected_df.astype(object).where(expected_df.notna(), None)
    expected = as_rows(expected_df.to_dict("records"), columns)
    return got, expected
