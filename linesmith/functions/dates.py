"""Date fields of service tickets, read three ways.

* ``calendar_date``: the ticket date as written, ``yyyy/M/d`` at the start of
  the field (a time or other text may follow), checked against the calendar.
* ``minutes_month_as_minute``: what a ``yyyy/mm/dd`` pattern really reads.
  ``mm`` is minutes, so ``Y/M/D`` is the instant ``Y-01-D 00:M``; days beyond
  the end of January roll on into later months.
* ``days_365_30``: a year counted as 365 days and a month as 30, from the three
  ``/``-separated parts with no calendar check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linesmith.functions.fields import split_fields

_CALENDAR_PREFIX = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})(?![0-9])"
_LENIENT_PREFIX = r"^([0-9]+)/([0-9]+)/([0-9]+)"
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
_MINUTES_PER_DAY = 1440


def calendar_date(text: Column) -> Column:
    """The leading ``yyyy/M/d`` of ``text`` as a DATE, NULL when absent or not a real date."""
    prefix = F.regexp_extract(text, _CALENDAR_PREFIX, 0)
    return F.when(prefix != "", F.try_to_date(prefix, "y/M/d"))


def _lenient_instant_minutes(text: Column) -> Column:
    """Minutes since 1970-01-01 of ``Y-01-D 00:M`` for a leading ``Y/M/D``, else NULL."""
    matched = text.rlike(_LENIENT_PREFIX)
    year = F.regexp_extract(text, _LENIENT_PREFIX, 1).try_cast("int")
    minute = F.regexp_extract(text, _LENIENT_PREFIX, 2).try_cast("bigint")
    day = F.regexp_extract(text, _LENIENT_PREFIX, 3).try_cast("bigint")
    january_first = F.try_to_date(F.format_string("%d-01-01", year), "y-MM-dd")
    days = F.datediff(january_first, F.lit("1970-01-01").cast("date")).cast("bigint") + day - 1
    return F.when(matched & january_first.isNotNull(), days * _MINUTES_PER_DAY + minute)


def minutes_month_as_minute(appointment: Column, purchase: Column) -> Column:
    """Appointment minus purchase in minutes when both dates are read as ``Y-01-D 00:M``."""
    return _lenient_instant_minutes(appointment) - _lenient_instant_minutes(purchase)


def _date_parts(text: Column) -> Column:
    """Year, month and day as 64-bit integers, or NULL unless exactly three signed-digit parts."""
    parts = split_fields(text, "/")
    ok = (
        ~text.contains(" ")
        & (F.size(parts) == 3)
        & F.forall(parts, lambda p: p.rlike(_SIGNED_DIGITS) & p.try_cast("bigint").isNotNull())
    )
    return F.when(ok, F.transform(parts, lambda p: p.try_cast("bigint")))


def days_365_30(appointment: Column, purchase: Column) -> Column:
    """``365*dY + 30*dM + dD`` of appointment minus purchase; NULL unless both dates are usable."""
    a = _date_parts(appointment)
    p = _date_parts(purchase)
    return (
        (F.get(a, 0) - F.get(p, 0)) * 365
        + (F.get(a, 1) - F.get(p, 1)) * 30
        + (F.get(a, 2) - F.get(p, 2))
    )
