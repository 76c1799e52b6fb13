"""Appliance service tickets: repairs, days to repair, fault reports and validation outcomes.

Ticket lines are comma-separated with no quoting; line 0 of every file is a
header.  A *repair* is a data line with at least 25 fields whose field 24 is
exactly ``维修`` (values are never trimmed).  Brand is field 13, fault reason
field 23, purchase date field 0 and appointment date field 6.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesmith.functions import (
    calendar_date,
    computed_once,
    days_365_30,
    field,
    keep_or_fail,
    minutes_month_as_minute,
    parsed_rows,
    split_fields,
)
from linesmith.operators.ordering import collapse_ties, top_k, top_k_per_group, with_position
from linesmith.session import checkpoint

SEP = ","
MIN_FIELDS = 25
# Service type of a repair ticket.
REPAIR = "维修"
_MINUTES_PER_DAY = 1440

# Validation outcomes, in the order the rules are tried.
OUTCOMES = ("header", "short", "not_repair", "accepted")

_POSITIONS = {
    "purchase_date": 0,
    "ticket_no": 1,
    "appointment_date": 6,
    "brand": 13,
    "reason": 23,
    "service_type": 24,
}


def ticket_fields(lines: DataFrame) -> DataFrame:
    """Every line with ``n`` fields and the named fields as text (NULL when the row is too short)."""
    named = [field(F.col("f"), i).alias(name) for name, i in _POSITIONS.items()]
    return parsed_rows(
        lines, ["file_name", "line_no", "line"], split_fields(F.col("line"), SEP), [F.size("f").alias("n"), *named]
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Ticket lines without the header line of each file."""
    return ticket_fields(lines).filter(F.col("line_no") != 0)


def is_repair() -> Column:
    return (F.col("n") >= MIN_FIELDS) & (F.col("service_type") == REPAIR)


def repairs(lines: DataFrame) -> DataFrame:
    """Data lines that are repair tickets."""
    return data_lines(lines).filter(is_repair())


def outcome() -> Column:
    """The first validation rule a line fails, or ``accepted``."""
    return (
        F.when(F.col("line_no") == 0, F.lit("header"))
        .when(F.col("n") < MIN_FIELDS, F.lit("short"))
        .when(F.coalesce(F.col("service_type") != REPAIR, F.lit(True)), F.lit("not_repair"))
        .otherwise(F.lit("accepted"))
    )


def reject_counts(lines: DataFrame) -> DataFrame:
    """``(outcome, n)`` for all four outcomes, counted in one pass."""
    parsed = ticket_fields(lines).withColumn("outcome", outcome())
    counts = parsed.agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    return counts.unpivot([], list(OUTCOMES), "outcome", "n")


def repair_intervals(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Calendar days from purchase to appointment of repairs with a brand and two real dates.

    ``on_error="fail"`` stops the job at the first repair with an empty brand or a bad date.
    """
    rep = repairs(lines)
    purchase = calendar_date(F.col("purchase_date"))
    appointment = calendar_date(F.col("appointment_date"))
    dated = computed_once(rep, ["file_name", "line_no", "brand", "reason"], [purchase.alias("p"), appointment.alias("a")])
    usable = (F.col("brand") != "") & F.col("p").isNotNull() & F.col("a").isNotNull()
    return keep_or_fail(dated, usable, on_error, "repair").select(
        "file_name", "line_no", "brand", "reason", F.datediff("a", "p").alias("days")
    )


def _div(a: Column, b: Column) -> Column:
    """Integral division truncated toward zero (-7 div 2 is -3)."""
    return F.call_function("div", a.cast("bigint"), b.cast("bigint"))


def brand_mean_days(intervals: DataFrame, group: tuple[str, ...] = ("brand",)) -> DataFrame:
    """``(group..., tickets, mean_days)`` with the mean truncated toward zero."""
    return (
        intervals.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("tickets"), F.sum("days").alias("_sum"))
        .select(*group, "tickets", _div(F.col("_sum"), F.col("tickets")).alias("mean_days"))
    )


def brand_ranking(intervals: DataFrame) -> DataFrame:
    """Brands by mean days descending, ties by brand; every brand kept."""
    means = brand_mean_days(intervals)
    ranked = with_position(means, [F.col("mean_days").desc(), F.col("brand").asc()])
    return ranked.select("position", "brand", "mean_days")


def brand_ranking_collapsed(intervals: DataFrame) -> DataFrame:
    """One row per distinct mean, naming its smallest brand, by mean descending."""
    means = collapse_ties(brand_mean_days(intervals), "mean_days", "brand")
    ranked = with_position(means, [F.col("mean_days").desc()])
    return ranked.select("position", "brand", "mean_days")


def brand_mean_month_as_minute(lines: DataFrame) -> DataFrame:
    """Mean interval per brand with the month read as minutes: (sum div tickets) div 1440."""
    rep = repairs(lines).filter(F.col("brand") != "")
    minutes = minutes_month_as_minute(F.col("appointment_date"), F.col("purchase_date"))
    return (
        rep.select("brand", minutes.alias("minutes"))
        .filter(F.col("minutes").isNotNull())
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("tickets"), F.sum("minutes").alias("_sum"))
        .select(
            "brand",
            "tickets",
            _div(_div(F.col("_sum"), F.col("tickets")), F.lit(_MINUTES_PER_DAY)).alias("mean_days"),
        )
    )


def brand_mean_365_30(lines: DataFrame) -> DataFrame:
    """Mean interval per brand counting 365 days a year and 30 a month; the empty brand is kept."""
    rep = repairs(lines)
    value = days_365_30(F.col("appointment_date"), F.col("purchase_date"))
    return (
        rep.select("brand", value.alias("days"))
        .filter(F.col("days").isNotNull())
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("tickets"), F.sum("days").alias("_sum"))
        .select("brand", "tickets", _div(F.col("_sum"), F.col("tickets")).alias("mean_days"))
    )


def fault_counts(lines: DataFrame) -> DataFrame:
    """Repairs per non-empty fault reason."""
    return repairs(lines).filter(F.col("reason") != "").groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def top_faults(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent reasons, ties by reason."""
    return top_k(fault_counts(lines), [F.col("n").desc(), F.col("reason").asc()], k).select("position", "reason", "n")


def top_faults_collapsed(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest distinct counts, each with its smallest reason."""
    collapsed = collapse_ties(fault_counts(lines), "n", "reason")
    return top_k(collapsed, [F.col("n").desc()], k).select("position", "reason", "n")


def width_routing(lines: DataFrame) -> DataFrame:
    """Every line, header included, routed ``wide`` above 24 fields, else ``narrow``."""
    n = F.size(split_fields(F.col("line"), SEP))
    return lines.select(
        "file_name",
        "line_no",
        F.when(n > 24, F.lit("wide")).otherwise(F.lit("narrow")).alias("route"),
        "line",
        n.cast("int").alias("n_fields"),
    )


def ticket_records(lines: DataFrame) -> DataFrame:
    """Typed tickets of the data lines with exactly 25 fields."""
    return (
        data_lines(lines)
        .filter(F.col("n") == MIN_FIELDS)
        .select(
            "file_name",
            "line_no",
            "ticket_no",
            calendar_date(F.col("purchase_date")).alias("purchase_date"),
            calendar_date(F.col("appointment_date")).alias("appointment_date"),
            "brand",
            "reason",
            "service_type",
        )
    )


def ticket_quarantine(lines: DataFrame) -> DataFrame:
    """Data lines without exactly 25 fields, with ``reason`` ``too_few_fields`` or ``too_many_fields``."""
    return (
        data_lines(lines)
        .filter(F.col("n") != MIN_FIELDS)
        .select(
            "file_name",
            "line_no",
            "line",
            F.when(F.col("n") < MIN_FIELDS, F.lit("too_few_fields")).otherwise(F.lit("too_many_fields")).alias("reason"),
        )
    )


def repair_counts_by_brand_reason(lines: DataFrame) -> DataFrame:
    """Repairs per (brand, reason) as written, empty values included."""
    return repairs(lines).groupBy("brand", "reason").agg(F.count(F.lit(1)).alias("n"))


def top_faults_per_brand(lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent reasons of each brand (both non-empty), ties by reason."""
    counts = (
        repairs(lines)
        .filter((F.col("brand") != "") & (F.col("reason") != ""))
        .groupBy("brand", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = top_k_per_group(counts, ["brand"], [F.col("n").desc(), F.col("reason").asc()], k)
    return ranked.select("brand", "rank", "reason", "n")


def mean_days_by_brand_reason(intervals: DataFrame) -> DataFrame:
    """Truncated mean days per (brand, non-empty reason)."""
    return brand_mean_days(intervals.filter(F.col("reason") != ""), ("brand", "reason"))


def monthly_repairs(lines: DataFrame) -> DataFrame:
    """Repairs per brand and month of a real appointment date."""
    appointment = calendar_date(F.col("appointment_date"))
    return (
        repairs(lines)
        .filter(F.col("brand") != "")
        .select("brand", F.trunc(appointment, "month").alias("month"))
        .filter(F.col("month").isNotNull())
        .groupBy("brand", "month")
        .agg(F.count(F.lit(1)).alias("repairs"))
    )


def service_type_counts(lines: DataFrame) -> DataFrame:
    """Data lines with 25 fields or more per service type as written."""
    return (
        data_lines(lines)
        .filter(F.col("n") >= MIN_FIELDS)
        .groupBy("service_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def duplicate_ticket_numbers(lines: DataFrame) -> DataFrame:
    """Ticket numbers on two data lines or more: lines, distinct line texts, distinct files."""
    return (
        data_lines(lines)
        .filter(F.col("n") >= 2)
        .groupBy("ticket_no")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("line").alias("versions"),
            F.countDistinct("file_name").alias("files"),
        )
        .filter(F.col("lines") >= 2)
    )


def approx_days_quantiles(intervals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Tickets and approximate median and 90th percentile of days per brand."""
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return intervals.groupBy("brand").agg(F.count(F.lit(1)).alias("tickets"), q.alias("q")).select(
        "brand",
        "tickets",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
    )


def repairs_by_province(lines: DataFrame) -> DataFrame:
    """Repairs per province (field 2) and the truncated mean days of those with two real dates."""
    rep = repairs(lines).withColumn("province", field(split_fields(F.col("line"), SEP), 2))
    purchase = calendar_date(F.col("purchase_date"))
    appointment = calendar_date(F.col("appointment_date"))
    days = F.datediff(appointment, purchase)
    return (
        rep.select("province", days.alias("days"))
        .groupBy("province")
        .agg(F.count(F.lit(1)).alias("repairs"), F.count("days").alias("dated"), F.sum("days").alias("_sum"))
        .select("province", "repairs", "dated", F.when(F.col("dated") > 0, _div(F.col("_sum"), F.col("dated"))).alias("mean_days"))
    )


def engineer_workload(lines: DataFrame) -> DataFrame:
    """Repairs per engineer (field 8, as written) and appointment month, with the dated ones' mean days.

    Repairs need a real appointment date; ``mean_days`` is the truncated mean
    over those that also have a real purchase date, NULL if none.
    """
    rep = repairs(lines).withColumn("engineer", field(split_fields(F.col("line"), SEP), 8))
    dates = computed_once(
        rep,
        ["engineer"],
        [calendar_date(F.col("purchase_date")).alias("p"), calendar_date(F.col("appointment_date")).alias("a")],
    ).filter(F.col("a").isNotNull())
    days = F.datediff("a", "p")
    return (
        dates.select("engineer", F.trunc("a", "month").alias("month"), days.alias("days"))
        .groupBy("engineer", "month")
        .agg(F.count(F.lit(1)).alias("repairs"), F.count("days").alias("dated"), F.sum("days").alias("_sum"))
        .select(
            "engineer", "month", "repairs",
            F.when(F.col("dated") > 0, _div(F.col("_sum"), F.col("dated"))).alias("mean_days"),
        )
    )


def open_tickets_per_day(lines: DataFrame) -> DataFrame:
    """Tickets opened, closed and still open on each calendar day, none left out.

    Field 19 is the day a ticket was created and field 20 the day it was closed,
    empty or ``NULL`` while it is open.  Data lines with at least 25 fields count
    whatever their service type, replayed ones once; tickets without a usable
    creation date, or closed before it or on no real date, are skipped.  Days
    are summed before they are put in order, so the running total has one row a day.
    """
    fields = F.col("f")
    parsed = parsed_rows(
        lines.where("line_no != 0"), ["line"], split_fields(F.col("line"), SEP),
        [F.size(fields).alias("n"), field(fields, 19).alias("created"), field(fields, 20).alias("closed")],
    )
    tickets = parsed.where(F.col("n") >= MIN_FIELDS).select(
        F.sha2("line", 256).alias("copy"), calendar_date(F.col("created")).alias("created"),
        calendar_date(F.col("closed")).alias("closed"), F.col("closed").isin("", "NULL").alias("still_open"),
    )
    kept = tickets.where("created is not null and (still_open or closed >= created)").dropDuplicates(["copy"])
    events = F.array(
        F.struct(F.col("created").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.when(~F.col("still_open"), F.col("closed")).alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )
    daily = kept.select(F.inline(events)).where("day is not null").groupBy("day")
    daily = daily.agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    days = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    calendar = days.select(F.explode(F.sequence("first", "last")).alias("day"))
    filled = calendar.join(daily, "day", "left").fillna(0, ["opened", "closed"])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.withColumn("still_open", F.sum(F.col("opened") - F.col("closed")).over(so_far))


def repair_rate_by_age(lines: DataFrame, years: int = 10) -> DataFrame:
    """Share of each brand's appliances that were repaired by each age, per purchase year.

    An appliance is a brand, serial number and purchase date on any ticket; its
    age at a repair counts years of 365 days, and a repair dated before the
    purchase belongs to the first.  Ages that the youngest appliances of a year
    had not reached by the last ticket's creation date (field 19) are left out,
    as their repairs are still to come; without any such date there are no rows.
    """
    fields = F.col("f")
    parsed = parsed_rows(
        lines.where("line_no != 0"), [], split_fields(F.col("line"), SEP),
        [F.size(fields).alias("n"), *[field(fields, i).alias(name) for name, i in
         {"purchase": 0, "appointment": 6, "serial": 11, "brand": 13, "created": 19, "service_type": 24}.items()]],
    ).where((F.col("n") >= MIN_FIELDS) & (F.col("brand") != "") & (F.col("serial") != ""))
    repaired = F.when(F.col("service_type") == REPAIR, calendar_date(F.col("appointment")))
    tickets = computed_once(
        parsed, ["brand", "serial"],
        [calendar_date(F.col("purchase")).alias("bought"), repaired.alias("repaired"), calendar_date(F.col("created")).alias("created")],
    ).where("bought is not null")
    appliances = tickets.groupBy("brand", "serial", "bought").agg(
        F.min(F.datediff("repaired", "bought")).alias("days"), F.max("created").alias("created")
    )
    by_age = [F.count_if(F.col("days") < 365 * age) for age in range(1, years + 1)]
    counts = appliances.groupBy("brand", F.year("bought").alias("purchase_year")).agg(
        F.count(F.lit(1)).alias("appliances"), F.array(*by_age).alias("by_age"), F.max("created").alias("created")
    )
    counts = checkpoint(counts, "ages")
    latest = counts.agg(F.max("created").alias("latest"))
    ages = counts.crossJoin(F.broadcast(latest)).select(
        "brand", "purchase_year", "appliances", "latest", F.posexplode("by_age").alias("position", "repaired")
    )
    age = F.col("position") + 1
    reached = F.date_add(F.make_date("purchase_year", F.lit(12), F.lit(31)), 365 * age) <= F.col("latest")
    return ages.where(reached).select(
        "brand", "purchase_year", age.alias("age"), "appliances", "repaired", (F.col("repaired") / F.col("appliances")).alias("share")
    )
