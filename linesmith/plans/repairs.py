"""Jobs over the appliance service tickets (``ticket_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linesmith.operators import repairs as r
from linesmith.sinks import delimited, write_lines, write_ordered_lines, write_routed, write_table
from linesmith.sources import read_line_table, read_text_lines
from linesmith.plans.sql import TICKET_FIELDS, calendar_sql


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, "ticket_lines")


def _intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.repair_intervals(_lines(spark, tables_dir))


def brand_repair_days_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets and truncated mean calendar days to repair per brand."""
    return r.brand_mean_days(_intervals(spark, tables_dir))


def run_brand_repair_days_report(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write ``brand<TAB>mean_days`` lines, replacing ``out``."""
    result = brand_repair_days_report(spark, tables_dir)
    write_lines(result, delimited("brand", "mean_days"), out, "overwrite")
    return result


def run_brand_repair_days_files(spark: SparkSession, input_path: str, out: str) -> DataFrame:
    """Read ticket files (line 0 of each a header) below ``input_path`` and write ``brand<TAB>mean_days``."""
    result = r.brand_mean_days(r.repair_intervals(read_text_lines(spark, input_path)))
    write_lines(result, delimited("brand", "mean_days"), out, "overwrite")
    return result


def brand_repair_days_month_as_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean interval per brand with dates read as ``Y-01-D 00:M``."""
    return r.brand_mean_month_as_minute(_lines(spark, tables_dir))


def brand_repair_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands by mean days descending, every tied brand kept."""
    return r.brand_ranking(_intervals(spark, tables_dir))


def run_brand_repair_ranking(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write brand followed directly by mean days, in rank order."""
    result = brand_repair_ranking(spark, tables_dir)
    write_ordered_lines(result, delimited("brand", "mean_days", sep=""), ["position"], out)
    return result


def brand_repair_ranking_collapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct mean, naming its smallest brand."""
    return r.brand_ranking_collapsed(_intervals(spark, tables_dir))


def brand_repair_days_365_30(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean interval per brand counting 365 days a year and 30 a month."""
    return r.brand_mean_365_30(_lines(spark, tables_dir))


def run_brand_repair_days_365_30(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, dict]:
    """Write the report and return the counters of header lines, short lines and non-repairs.

    The counters are observed on the same scan that feeds the report, so they
    cost no second pass over the tickets.
    """
    counters = Observation("ticket_counters")
    parsed = r.ticket_fields(_lines(spark, tables_dir)).observe(
        counters,
        F.count_if(F.col("line_no") == 0).alias("header"),
        F.count_if((F.col("line_no") != 0) & (F.col("n") < r.MIN_FIELDS)).alias("short"),
        F.count_if(
            (F.col("line_no") != 0) & (F.col("n") >= r.MIN_FIELDS) & (F.col("service_type") != r.REPAIR)
        ).alias("not_repair"),
    )
    rows = parsed.select("file_name", "line_no", "line")
    result = r.brand_mean_365_30(rows)
    write_lines(result, delimited("brand", "mean_days"), out, "overwrite")
    return result, counters.get


def ticket_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per first failed validation rule."""
    return r.reject_counts(_lines(spark, tables_dir))


def fault_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repairs per fault reason."""
    return r.fault_counts(_lines(spark, tables_dir))


def run_fault_counts_report(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write ``reason<TAB>n`` lines."""
    result = fault_counts_report(spark, tables_dir)
    write_lines(result, delimited("reason", "n"), out, "overwrite")
    return result


def top_fault_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent reasons, ties by reason."""
    return r.top_faults(_lines(spark, tables_dir), 10)


def run_top_fault_reasons(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write reason followed directly by count, in rank order."""
    result = top_fault_reasons(spark, tables_dir)
    write_ordered_lines(result.coalesce(1), delimited("reason", "n", sep=""), ["position"], out)
    return result


def top_fault_reasons_collapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest distinct counts, one reason each."""
    return r.top_faults_collapsed(_lines(spark, tables_dir), 10)


def ticket_width_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line routed wide or narrow by its field count."""
    return r.width_routing(_lines(spark, tables_dir))


def run_ticket_width_routing(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write each route as ``line n_fields`` lines under ``route=<name>/``."""
    result = ticket_width_routing(spark, tables_dir)
    write_routed(result, "route", delimited("line", "n_fields", sep=" "), out)
    return result


def ticket_records_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tickets of the data lines with exactly 25 fields."""
    return r.ticket_records(_lines(spark, tables_dir))


def run_ticket_records_clean(spark: SparkSession, tables_dir: str, records_out: str, quarantine_out: str) -> DataFrame:
    """Write valid tickets and the quarantined lines with their reason."""
    lines = _lines(spark, tables_dir)
    result = r.ticket_records(lines)
    write_table(result, records_out)
    write_table(r.ticket_quarantine(lines), quarantine_out)
    return result


def repair_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from purchase to appointment for each valid repair."""
    return _intervals(spark, tables_dir).select("file_name", "line_no", "brand", "days")


def repair_counts_by_brand_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repairs per brand and reason."""
    return r.repair_counts_by_brand_reason(_lines(spark, tables_dir))


def top_faults_per_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent reasons of each brand."""
    return r.top_faults_per_brand(_lines(spark, tables_dir), 3)


def repair_days_by_brand_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets and truncated mean days per brand and reason."""
    return r.mean_days_by_brand_reason(_intervals(spark, tables_dir))


def monthly_repairs_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repairs per brand per appointment month."""
    return r.monthly_repairs(_lines(spark, tables_dir))


def service_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines per service type as written."""
    return r.service_type_counts(_lines(spark, tables_dir))


def ticket_duplicate_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket numbers on several lines: lines, versions and files."""
    return r.duplicate_ticket_numbers(_lines(spark, tables_dir))


def approx_repair_days_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets and approximate median and 90th percentile of days per brand."""
    return r.approx_days_quantiles(_intervals(spark, tables_dir))


def repairs_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repairs per province with the mean days of the dated ones."""
    return r.repairs_by_province(_lines(spark, tables_dir))


def ticket_engineer_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repairs per engineer and appointment month with the mean days of the dated ones."""
    return r.engineer_workload(_lines(spark, tables_dir))


def open_tickets_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets opened, closed and still open on each calendar day."""
    return r.open_tickets_per_day(_lines(spark, tables_dir))


def repair_rate_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each brand's appliances that were repaired by each age, per purchase year."""
    return r.repair_rate_by_age(_lines(spark, tables_dir))


# DuckDB SQL that states each job's result over the ``ticket_lines`` table.

TICKET_REJECT_COUNTS_SQL = f"""WITH {TICKET_FIELDS},
outcomes AS (
  SELECT CASE WHEN line_no = 0 THEN 'header' WHEN n < 25 THEN 'short'
              WHEN service_type IS DISTINCT FROM '维修' THEN 'not_repair' ELSE 'accepted' END AS outcome
  FROM ticket_parsed
),
names(outcome) AS (VALUES ('header'), ('short'), ('not_repair'), ('accepted'))
SELECT names.outcome, count(outcomes.outcome) AS n
FROM names LEFT JOIN outcomes ON names.outcome = outcomes.outcome GROUP BY names.outcome"""

FAULT_COUNTS_SQL = f"""WITH {TICKET_FIELDS}
SELECT reason, count(*) AS n FROM repairs WHERE reason <> '' GROUP BY reason"""

TOP_FAULT_REASONS_SQL = f"""WITH {TICKET_FIELDS},
counts AS (SELECT reason, count(*) AS n FROM repairs WHERE reason <> '' GROUP BY reason)
SELECT row_number() OVER (ORDER BY n DESC, reason) AS position, reason, n
FROM counts ORDER BY n DESC, reason LIMIT 10"""

TOP_FAULT_REASONS_COLLAPSED_SQL = f"""WITH {TICKET_FIELDS},
counts AS (SELECT reason, count(*) AS n FROM repairs WHERE reason <> '' GROUP BY reason),
collapsed AS (SELECT n, min(reason) AS reason FROM counts GROUP BY n)
SELECT row_number() OVER (ORDER BY n DESC) AS position, reason, n
FROM collapsed ORDER BY n DESC LIMIT 10"""

BRAND_REPAIR_DAYS_SQL = f"""WITH {TICKET_FIELDS}
SELECT brand, count(*) AS tickets, CAST(sum(days) // count(*) AS BIGINT) AS mean_days
FROM intervals GROUP BY brand"""

BRAND_REPAIR_RANKING_SQL = f"""WITH {TICKET_FIELDS},
means AS (SELECT brand, CAST(sum(days) // count(*) AS BIGINT) AS mean_days FROM intervals GROUP BY brand)
SELECT row_number() OVER (ORDER BY mean_days DESC, brand) AS position, brand, mean_days FROM means"""

BRAND_REPAIR_RANKING_COLLAPSED_SQL = f"""WITH {TICKET_FIELDS},
means AS (SELECT brand, CAST(sum(days) // count(*) AS BIGINT) AS mean_days FROM intervals GROUP BY brand),
collapsed AS (SELECT mean_days, min(brand) AS brand FROM means GROUP BY mean_days)
SELECT row_number() OVER (ORDER BY mean_days DESC) AS position, brand, mean_days FROM collapsed"""

_PARTS = "CASE WHEN NOT contains({d}, ' ') THEN string_split(regexp_replace({d}, '/+$', ''), '/') END"
_PART_OK = "(len({p}) = 3 AND list_bool_and(list_transform({p}, lambda x: regexp_full_match(x, '[+-]?[0-9]+'))))"

BRAND_REPAIR_DAYS_365_30_SQL = f"""WITH {TICKET_FIELDS},
parts AS (
  SELECT brand, {_PARTS.format(d='purchase_date')} AS p, {_PARTS.format(d='appointment_date')} AS a FROM repairs
),
valued AS (
  SELECT brand,
         365 * (CAST(a[1] AS BIGINT) - CAST(p[1] AS BIGINT)) + 30 * (CAST(a[2] AS BIGINT) - CAST(p[2] AS BIGINT))
           + (CAST(a[3] AS BIGINT) - CAST(p[3] AS BIGINT)) AS v
  FROM parts WHERE {_PART_OK.format(p='p')} AND {_PART_OK.format(p='a')}
)
SELECT brand, count(*) AS tickets, CAST(sum(v) // count(*) AS BIGINT) AS mean_days FROM valued GROUP BY brand"""

_LENIENT = "'^([0-9]+)/([0-9]+)/([0-9]+)'"
_MINUTES = (
    "((date_diff('day', DATE '1970-01-01', make_date(CAST(regexp_extract({d}, {r}, 1) AS BIGINT), 1, 1))"
    " + CAST(regexp_extract({d}, {r}, 3) AS BIGINT) - 1) * 1440 + CAST(regexp_extract({d}, {r}, 2) AS BIGINT))"
)

BRAND_REPAIR_DAYS_MONTH_AS_MINUTE_SQL = f"""WITH {TICKET_FIELDS},
minutes AS (
  SELECT brand, {_MINUTES.format(d='appointment_date', r=_LENIENT)} - {_MINUTES.format(d='purchase_date', r=_LENIENT)} AS m
  FROM repairs
  WHERE brand <> '' AND regexp_matches(purchase_date, {_LENIENT}) AND regexp_matches(appointment_date, {_LENIENT})
)
SELECT brand, count(*) AS tickets, CAST((sum(m) // count(*)) // 1440 AS BIGINT) AS mean_days
FROM minutes GROUP BY brand"""

REPAIR_INTERVALS_SQL = f"""WITH {TICKET_FIELDS}
SELECT file_name, line_no, brand, CAST(days AS INTEGER) AS days FROM intervals"""

REPAIR_COUNTS_BY_BRAND_REASON_SQL = f"""WITH {TICKET_FIELDS}
SELECT brand, reason, count(*) AS n FROM repairs GROUP BY brand, reason"""

TOP_FAULTS_PER_BRAND_SQL = f"""WITH {TICKET_FIELDS},
counts AS (SELECT brand, reason, count(*) AS n FROM repairs WHERE brand <> '' AND reason <> '' GROUP BY brand, reason),
ranked AS (SELECT brand, CAST(row_number() OVER (PARTITION BY brand ORDER BY n DESC, reason) AS INTEGER) AS rank, reason, n FROM counts)
SELECT * FROM ranked WHERE rank <= 3"""

REPAIR_DAYS_BY_BRAND_REASON_SQL = f"""WITH {TICKET_FIELDS}
SELECT brand, reason, count(*) AS tickets, CAST(sum(days) // count(*) AS BIGINT) AS mean_days
FROM intervals WHERE reason <> '' GROUP BY brand, reason"""

MONTHLY_REPAIRS_BY_BRAND_SQL = f"""WITH {TICKET_FIELDS}
SELECT brand, CAST(date_trunc('month', {calendar_sql('appointment_date')}) AS DATE) AS month, count(*) AS repairs
FROM repairs WHERE brand <> '' AND {calendar_sql('appointment_date')} IS NOT NULL GROUP BY 1, 2"""

SERVICE_TYPE_COUNTS_SQL = f"""WITH {TICKET_FIELDS}
SELECT service_type, count(*) AS n FROM ticket_parsed WHERE line_no <> 0 AND n >= 25 GROUP BY service_type"""

TICKET_DUPLICATE_NUMBERS_SQL = f"""WITH {TICKET_FIELDS}
SELECT ticket_no, count(*) AS lines, count(DISTINCT line) AS versions, count(DISTINCT file_name) AS files
FROM ticket_parsed WHERE line_no <> 0 AND n >= 2 GROUP BY ticket_no HAVING count(*) >= 2"""

TICKET_WIDTH_ROUTING_SQL = f"""WITH {TICKET_FIELDS}
SELECT file_name, line_no, CASE WHEN n > 24 THEN 'wide' ELSE 'narrow' END AS route, line, CAST(n AS INTEGER) AS n_fields
FROM ticket_parsed"""

TICKET_RECORDS_CLEAN_SQL = f"""WITH {TICKET_FIELDS}
SELECT file_name, line_no, ticket_no, {calendar_sql('purchase_date')} AS purchase_date,
       {calendar_sql('appointment_date')} AS appointment_date, brand, reason, service_type
FROM ticket_parsed WHERE line_no <> 0 AND n = 25"""

REPAIRS_BY_PROVINCE_SQL = f"""WITH {TICKET_FIELDS},
prov AS (
  SELECT s.f[3] AS province, date_diff('day', {calendar_sql('r.purchase_date')}, {calendar_sql('r.appointment_date')}) AS days
  FROM repairs r JOIN ticket_split s USING (file_name, line_no)
)
SELECT province, count(*) AS repairs, count(days) AS dated,
       CASE WHEN count(days) > 0 THEN CAST(sum(days) // count(days) AS BIGINT) END AS mean_days
FROM prov GROUP BY province"""

TICKET_ENGINEER_WORKLOAD_SQL = f"""WITH {TICKET_FIELDS},
work AS (
  SELECT s.f[9] AS engineer, {calendar_sql('r.purchase_date')} AS p, {calendar_sql('r.appointment_date')} AS a
  FROM repairs r JOIN ticket_split s USING (file_name, line_no)
)
SELECT engineer, CAST(date_trunc('month', a) AS DATE) AS month, count(*) AS repairs,
       CASE WHEN count(CASE WHEN p IS NOT NULL THEN 1 END) > 0 THEN
         CAST(sum(CASE WHEN p IS NOT NULL THEN date_diff('day', p, a) END)
              // count(CASE WHEN p IS NOT NULL THEN 1 END) AS BIGINT) END AS mean_days
FROM work WHERE a IS NOT NULL GROUP BY 1, 2"""

OPEN_TICKETS_SQL = f"""WITH {TICKET_FIELDS},
tickets AS (
  SELECT {calendar_sql('f[20]')} AS created, {calendar_sql('f[21]')} AS closed, f[21] IN ('', 'NULL') AS still_open
  FROM (SELECT DISTINCT line, f FROM ticket_split WHERE line_no <> 0 AND len(f) >= 25)
),
kept AS (SELECT * FROM tickets WHERE created IS NOT NULL AND (still_open OR closed >= created)),
events AS (
  SELECT created AS day, 1 AS opened, 0 AS closed FROM kept
  UNION ALL SELECT closed, 0, 1 FROM kept WHERE NOT still_open
),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM events),
daily AS (
  SELECT day, CAST(coalesce(sum(opened), 0) AS BIGINT) AS opened, CAST(coalesce(sum(closed), 0) AS BIGINT) AS closed
  FROM days LEFT JOIN events USING (day) GROUP BY day
)
SELECT day, opened, closed, CAST(sum(opened - closed) OVER (ORDER BY day) AS BIGINT) AS still_open FROM daily"""

REPAIR_RATE_BY_AGE_SQL = f"""WITH {TICKET_FIELDS},
tickets AS (
  SELECT f[14] AS brand, f[12] AS serial, {calendar_sql('f[1]')} AS bought, {calendar_sql('f[20]')} AS created,
         CASE WHEN f[25] = '维修' THEN {calendar_sql('f[7]')} END AS repaired
  FROM ticket_split WHERE line_no <> 0 AND len(f) >= 25 AND f[14] <> '' AND f[12] <> ''
),
appliances AS (
  SELECT brand, serial, bought, min(date_diff('day', bought, repaired)) AS days
  FROM tickets WHERE bought IS NOT NULL GROUP BY ALL
)
SELECT brand, CAST(year(bought) AS INTEGER) AS purchase_year, CAST(age AS INTEGER) AS age, count(*) AS appliances,
       count(CASE WHEN days < 365 * age THEN 1 END) AS repaired,
       count(CASE WHEN days < 365 * age THEN 1 END) / count(*) AS share
FROM appliances, range(1, 11) AS ages(age)
WHERE make_date(year(bought), 12, 31) + CAST(365 * age AS INTEGER) <= (SELECT max(created) FROM tickets WHERE bought IS NOT NULL)
GROUP BY brand, year(bought), age"""
