"""Shared DuckDB SQL fragments for the statements that give each job's expected result.

``split_sql`` splits on every separator and drops trailing empty fields; the
``*_FIELDS`` CTEs parse each line table the way the jobs do.  DuckDB lists are
1-based, so field ``i`` is ``f[i + 1]``.
"""

from __future__ import annotations


def split_sql(expr: str, sep_regex: str, sep_char: str) -> str:
    """DuckDB expression: fields of ``expr`` with trailing empty fields dropped."""
    stripped = f"regexp_replace({expr}, '{sep_regex}+$', '')"
    return (
        f"CASE WHEN {expr} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({stripped}, {sep_char}) END"
    )


def int_sql(expr: str, kind: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {kind}) END"


def calendar_sql(expr: str) -> str:
    pattern = "^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})([^0-9]|$)"
    parts = [f"regexp_extract({expr}, '{pattern}', {i})" for i in (1, 2, 3)]
    return (
        f"CASE WHEN regexp_matches({expr}, '{pattern}') THEN "
        f"TRY_CAST(TRY_STRPTIME({parts[0]} || '-' || {parts[1]} || '-' || {parts[2]}, '%Y-%m-%d') AS DATE) END"
    )


FLOW_FIELDS = f"""
flow_split AS (
  SELECT file_name, line_no, line, {split_sql('line', chr(92) + 't', 'chr(9)')} AS f FROM flow_lines
),
flow_parsed AS (
  SELECT file_name, line_no, line, len(f) AS n, f[2] AS phone,
         CASE WHEN len(f) >= 3 THEN {int_sql('f[len(f) - 2]')} END AS down,
         CASE WHEN len(f) >= 2 THEN {int_sql('f[len(f) - 1]')} END AS up,
         CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS event_ms
  FROM flow_split
),
flow_records AS (
  SELECT file_name, line_no, phone, event_ms, down, up, up + down AS total
  FROM flow_parsed WHERE n >= 5 AND down IS NOT NULL AND up IS NOT NULL
)"""

TICKET_FIELDS = f"""
ticket_split AS (
  SELECT file_name, line_no, line, {split_sql('line', ',', "','")} AS f FROM ticket_lines
),
ticket_parsed AS (
  SELECT file_name, line_no, line, len(f) AS n, f[1] AS purchase_date, f[2] AS ticket_no,
         f[7] AS appointment_date, f[14] AS brand, f[24] AS reason, f[25] AS service_type
  FROM ticket_split
),
repairs AS (
  SELECT * FROM ticket_parsed WHERE line_no <> 0 AND n >= 25 AND service_type = '维修'
),
intervals AS (
  SELECT file_name, line_no, brand, reason,
         date_diff('day', {calendar_sql('purchase_date')}, {calendar_sql('appointment_date')}) AS days
  FROM repairs
  WHERE brand <> '' AND {calendar_sql('purchase_date')} IS NOT NULL AND {calendar_sql('appointment_date')} IS NOT NULL
)"""

TEXT_TOKENS = f"""
text_tokens AS (
  SELECT file_name, line_no,
         unnest({split_sql("translate(line, ',.:', '   ')", ' ', "' '")}) AS token
  FROM text_lines
),
raw_tokens AS (
  SELECT file_name, line_no, unnest({split_sql('line', ' ', "' '")}) AS token FROM text_lines
)"""

PAIR_FIELDS = f"""
pair_split AS (
  SELECT file_name, line_no, {split_sql('line', chr(92) + 't', 'chr(9)')} AS f FROM pair_lines
)"""
