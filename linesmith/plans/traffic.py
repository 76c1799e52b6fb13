"""Jobs over the mobile traffic log (``flow_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.operators import reach, sessions
from linesmith.operators import traffic as t
from linesmith.session import checkpoint
from linesmith.sinks import delimited, write_lines, write_ordered_lines, write_routed, write_table
from linesmith.sources import read_line_table, read_text_lines
from linesmith.plans.sql import FLOW_FIELDS


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.flow_records(read_line_table(spark, tables_dir, "flow_lines"))


def traffic_per_phone_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload, download and total bytes per phone."""
    return t.traffic_per_phone(_records(spark, tables_dir)).select("phone", "up", "down", "total")


def run_traffic_per_phone_report(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write ``phone<TAB>traffic=total`` lines, replacing ``out``."""
    result = traffic_per_phone_report(spark, tables_dir)
    write_lines(result, F.concat(F.col("phone"), F.lit("\ttraffic="), F.col("total").cast("string")), out, "overwrite")
    return result


def run_traffic_per_phone_files(spark: SparkSession, input_path: str, out: str) -> DataFrame:
    """Read the log files below ``input_path`` as tab-separated lines and write the per-phone report."""
    result = t.traffic_per_phone(t.flow_records(read_text_lines(spark, input_path)))
    write_lines(result, F.concat(F.col("phone"), F.lit("\ttraffic="), F.col("total").cast("string")), out, "overwrite")
    return result


def traffic_total_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total traffic per phone with the phone's rank in byte order."""
    return t.traffic_total(_records(spark, tables_dir))


def run_traffic_total_report(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write ``phone<TAB>total`` lines in phone order, replacing ``out``."""
    result = traffic_total_report(spark, tables_dir)
    write_ordered_lines(result, delimited("phone", "total"), ["position"], out, "overwrite")
    return result


def phone_prefix_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone of every line with its bucket and rank inside the bucket."""
    return t.prefix_buckets(read_line_table(spark, tables_dir, "flow_lines"))


def run_phone_prefix_buckets(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write each bucket to ``bucket=<b>/``, phones only, one per line, in order."""
    result = phone_prefix_buckets(spark, tables_dir)
    write_routed(result, "bucket", F.col("phone"), out, order=["position"])
    return result


def route_lines_containing_133(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log line routed by whether it contains ``133``, ranked inside its route."""
    return t.route_containing(read_line_table(spark, tables_dir, "flow_lines"), "133")


def run_route_lines_containing_133(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write ``route=match/`` and ``route=other/`` as sorted lines; together they hold every line."""
    result = route_lines_containing_133(spark, tables_dir)
    write_routed(result, "route", F.col("line"), out, order=["position"])
    return result


def flow_records_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of the usable log lines."""
    return _records(spark, tables_dir).select(
        "file_name", "line_no", "phone", "event_time", "down", "up", "total"
    )


def run_flow_records_clean(spark: SparkSession, tables_dir: str, records_out: str, quarantine_out: str) -> DataFrame:
    """Write the typed records and, separately, the skipped lines with their reason."""
    lines = read_line_table(spark, tables_dir, "flow_lines")
    result = flow_records_clean(spark, tables_dir)
    write_table(result, records_out)
    write_table(t.flow_quarantine(lines), quarantine_out)
    return result


def flow_parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per parse outcome; the four counts sum to the line count."""
    return t.parse_outcome_counts(read_line_table(spark, tables_dir, "flow_lines"))


def traffic_by_prefix_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable lines, distinct phones and traffic per prefix bucket."""
    return t.traffic_by_bucket(_records(spark, tables_dir))


def top_phones_by_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten phones with the most traffic."""
    return t.top_phones(_records(spark, tables_dir), 10)


def hourly_traffic_per_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per phone per UTC hour of each line's own event time."""
    return t.hourly_traffic(_records(spark, tables_dir)).select("phone", "hour", "lines", "up", "down", "total")


def daily_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, distinct phones and traffic per UTC day."""
    return t.daily_summary(_records(spark, tables_dir)).select("day", "lines", "phones", "up", "down", "total")


def flow_late_lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: timed lines, lines before the file's hour, earliest time."""
    return t.late_lines_by_file(read_line_table(spark, tables_dir, "flow_lines"))


def flow_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that occur more than once, with occurrences and files."""
    return t.duplicate_lines(read_line_table(spark, tables_dir, "flow_lines"))


def approx_distinct_phones_per_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable lines and estimated distinct phones per prefix bucket."""
    return t.approx_distinct_phones(_records(spark, tables_dir)).select("bucket", "lines", "phones_est")


def approx_phone_traffic_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones and approximate 50th, 90th and 99th percentiles of per-phone traffic."""
    return t.approx_traffic_quantiles(_records(spark, tables_dir))


def traffic_by_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable lines, distinct phones and traffic per network type."""
    return t.traffic_by_network(read_line_table(spark, tables_dir, "flow_lines"))


def flow_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable lines and traffic per response status."""
    return t.status_counts(read_line_table(spark, tables_dir, "flow_lines"))


def flow_sessions_per_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of each phone, split where it is silent for 30 minutes, with lines and traffic."""
    return sessions.phone_sessions(read_line_table(spark, tables_dir, "flow_lines"))


def run_flow_sessions_per_phone(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write the sessions as a table, replacing ``out``."""
    result = flow_sessions_per_phone(spark, tables_dir)
    write_table(result, out)
    return result


def gateway_phone_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often phones move from one gateway to another, and how many phones do."""
    return sessions.gateway_moves(read_line_table(spark, tables_dir, "flow_lines"))


def related_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sites whose visitors overlap most with those of each site."""
    return sessions.related_sites(read_line_table(spark, tables_dir, "flow_lines"), 10)


def hourly_phone_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct phones of each hour, of the last 24 hours and so far, from one stored summary per hour."""
    summaries = reach.hourly_summaries(read_line_table(spark, tables_dir, "flow_lines"))
    return reach.phone_reach(checkpoint(summaries, "hours"))


def run_hourly_phone_summaries(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Add the hourly summaries to the table ``out``, where ``reach.phones_between`` answers any range of hours."""
    reach.add_summaries(read_line_table(spark, tables_dir, "flow_lines"), out)


# DuckDB SQL that states each job's result over the ``flow_lines`` table.

TRAFFIC_PER_PHONE_SQL = f"""WITH {FLOW_FIELDS}
SELECT phone, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down, CAST(sum(total) AS BIGINT) AS total
FROM flow_records GROUP BY phone"""

TRAFFIC_TOTAL_SQL = f"""WITH {FLOW_FIELDS}
SELECT phone, CAST(sum(total) AS BIGINT) AS total, row_number() OVER (ORDER BY phone) AS position
FROM flow_records GROUP BY phone"""

FLOW_PARSE_REJECTS_SQL = f"""WITH {FLOW_FIELDS},
outcomes AS (
  SELECT CASE WHEN line = '' THEN 'blank' WHEN n < 5 THEN 'short'
              WHEN down IS NULL OR up IS NULL THEN 'bad_number' ELSE 'accepted' END AS outcome
  FROM flow_parsed
),
names(outcome) AS (VALUES ('blank'), ('short'), ('bad_number'), ('accepted'))
SELECT names.outcome, count(outcomes.outcome) AS n
FROM names LEFT JOIN outcomes ON names.outcome = outcomes.outcome GROUP BY names.outcome"""

_BUCKET = """CASE substr(phone, 1, 3) WHEN '133' THEN 0 WHEN '144' THEN 1 WHEN '166' THEN 2
  WHEN '188' THEN 3 ELSE 4 END"""

TRAFFIC_BY_PREFIX_BUCKET_SQL = f"""WITH {FLOW_FIELDS}
SELECT CAST({_BUCKET} AS INTEGER) AS bucket, count(*) AS lines, count(DISTINCT phone) AS phones,
       CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down, CAST(sum(total) AS BIGINT) AS total
FROM flow_records GROUP BY 1"""

TOP_PHONES_BY_TRAFFIC_SQL = f"""WITH {FLOW_FIELDS},
totals AS (SELECT phone, CAST(sum(total) AS BIGINT) AS total FROM flow_records GROUP BY phone)
SELECT row_number() OVER (ORDER BY total DESC, phone) AS position, phone, total
FROM totals ORDER BY total DESC, phone LIMIT 10"""

HOURLY_TRAFFIC_PER_PHONE_SQL = f"""WITH {FLOW_FIELDS}
SELECT phone, make_timestamp((event_ms - event_ms % 3600000) * 1000) AS hour, count(*) AS lines,
       CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down, CAST(sum(total) AS BIGINT) AS total
FROM flow_records WHERE event_ms IS NOT NULL GROUP BY 1, 2"""

DAILY_TRAFFIC_SUMMARY_SQL = f"""WITH {FLOW_FIELDS}
SELECT CAST(make_timestamp(event_ms * 1000) AS DATE) AS day, count(*) AS lines, count(DISTINCT phone) AS phones,
       CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down, CAST(sum(total) AS BIGINT) AS total
FROM flow_records WHERE event_ms IS NOT NULL GROUP BY 1"""

FLOW_DUPLICATE_LINES_SQL = """SELECT line, count(*) AS occurrences, count(DISTINCT file_name) AS files
FROM flow_lines GROUP BY line HAVING count(*) >= 2"""

FLOW_RECORDS_CLEAN_SQL = f"""WITH {FLOW_FIELDS}
SELECT file_name, line_no, phone,
       CASE WHEN event_ms IS NOT NULL THEN make_timestamp(event_ms * 1000) END AS event_time,
       down, up, total
FROM flow_records"""

FLOW_LATE_LINES_BY_FILE_SQL = f"""WITH {FLOW_FIELDS},
files AS (
  SELECT file_name,
         make_timestamp(epoch_us(CAST(regexp_extract(file_name, '^mobileflow/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/([0-9]{{2}})/', 1) AS TIMESTAMP))
           + CAST(regexp_extract(file_name, '^mobileflow/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/([0-9]{{2}})/', 2) AS BIGINT) * 3600000000) AS file_hour,
         CASE WHEN n >= 5 AND event_ms IS NOT NULL THEN make_timestamp(event_ms * 1000) END AS t
  FROM flow_parsed
)
SELECT file_name, file_hour, count(t) AS timed_lines, count(CASE WHEN t < file_hour THEN 1 END) AS late_lines,
       min(t) AS earliest
FROM files GROUP BY file_name, file_hour"""

PHONE_PREFIX_BUCKETS_SQL = f"""WITH {FLOW_FIELDS}
SELECT CAST({_BUCKET} AS INTEGER) AS bucket, phone,
       row_number() OVER (PARTITION BY {_BUCKET} ORDER BY phone) AS position
FROM flow_parsed WHERE n >= 2"""

ROUTE_LINES_CONTAINING_133_SQL = """SELECT CASE WHEN contains(line, '133') THEN 'match' ELSE 'other' END AS route, line,
       row_number() OVER (PARTITION BY contains(line, '133') ORDER BY line) AS position
FROM flow_lines"""

TRAFFIC_BY_NETWORK_SQL = f"""WITH {FLOW_FIELDS},
nets AS (
  SELECT s.f[3] AS mac_network, p.phone, p.up, p.down
  FROM flow_parsed p JOIN flow_split s USING (file_name, line_no)
  WHERE p.n >= 5 AND p.down IS NOT NULL AND p.up IS NOT NULL
)
SELECT CASE WHEN strpos(mac_network, ':') > 0 THEN substr(mac_network, strpos(mac_network, ':') + 1) ELSE '' END AS network,
       count(*) AS lines, count(DISTINCT phone) AS phones, CAST(sum(up) AS BIGINT) AS up,
       CAST(sum(down) AS BIGINT) AS down, CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM nets GROUP BY 1"""

FLOW_STATUS_COUNTS_SQL = f"""WITH {FLOW_FIELDS}
SELECT s.f[len(s.f)] AS status, count(*) AS lines, CAST(sum(p.up) + sum(p.down) AS BIGINT) AS total
FROM flow_parsed p JOIN flow_split s USING (file_name, line_no)
WHERE p.n >= 5 AND p.down IS NOT NULL AND p.up IS NOT NULL GROUP BY 1"""

FLOW_SESSIONS_SQL = f"""WITH {FLOW_FIELDS},
timed AS (
  SELECT *, lag(event_ms) OVER (PARTITION BY phone ORDER BY event_ms) AS before FROM flow_records WHERE event_ms IS NOT NULL
),
numbered AS (
  SELECT *, sum(CASE WHEN event_ms - before < 1800000 THEN 0 ELSE 1 END) OVER (PARTITION BY phone ORDER BY event_ms) AS session
  FROM timed
)
SELECT phone, make_timestamp(min(event_ms) * 1000) AS session_start, make_timestamp(max(event_ms) * 1000) AS session_end,
       count(*) AS lines, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down, CAST(sum(total) AS BIGINT) AS total
FROM numbered GROUP BY phone, session"""

GATEWAY_MOVES_SQL = f"""WITH {FLOW_FIELDS},
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY line ORDER BY file_name, line_no) AS copy FROM flow_parsed
),
ordered AS (
  SELECT phone, split_part(split_part(file_name, '/', -1), '-', 1) AS to_gateway,
         lag(split_part(split_part(file_name, '/', -1), '-', 1))
           OVER (PARTITION BY phone ORDER BY event_ms, file_name, line_no) AS from_gateway
  FROM firsts WHERE copy = 1 AND n >= 5 AND event_ms IS NOT NULL AND phone <> ''
)
SELECT from_gateway, to_gateway, count(*) AS moves, count(DISTINCT phone) AS phones
FROM ordered WHERE from_gateway <> to_gateway GROUP BY from_gateway, to_gateway"""

RELATED_SITES_SQL = f"""WITH {FLOW_FIELDS},
visits AS (
  SELECT DISTINCT f[2] AS phone, split_part(f[5], '/', 1) AS site FROM flow_split
  WHERE len(f) >= 10 AND contains(f[5], '.') AND f[2] <> '' AND split_part(f[5], '/', 1) <> ''
),
phones AS (SELECT site, count(*) AS n FROM visits GROUP BY site),
pairs AS (
  SELECT a.site, b.site AS related_site, count(*) AS shared
  FROM visits a JOIN visits b ON a.phone = b.phone AND a.site <> b.site GROUP BY 1, 2
),
scored AS (
  SELECT pairs.*, shared / (a.n + b.n - shared) AS overlap
  FROM pairs JOIN phones a ON a.site = pairs.site JOIN phones b ON b.site = related_site
)
SELECT site, CAST(row_number() OVER (PARTITION BY site ORDER BY overlap DESC, related_site) AS INTEGER) AS rank,
       related_site, shared, overlap
FROM scored QUALIFY rank <= 10"""
