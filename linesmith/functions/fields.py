"""Positional fields of separator-delimited lines.

Lines are split on every occurrence of a one-character separator with no
quoting.  Trailing empty fields are dropped, as the exporting tools' own
splitter does: ``"a,b,,"`` has two fields, a line made only of separators has
none, and the empty line has a single empty field.  Patterns end in ``\\z``
rather than ``$`` because Java's ``$`` also matches before a final ``\\r``,
and a carriage return is part of a CRLF line.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
_DIGITS = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str) -> Column:
    """Array of fields of ``line`` split on ``sep``, trailing empty fields dropped."""
    line = _col(line)
    stripped = F.rtrim(line, F.lit(sep))
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, re.escape(sep), -1))
    )


def parsed_rows(df: DataFrame, keep: list[str], fields: Column, columns: list[Column]) -> DataFrame:
    """``keep`` columns of ``df`` plus ``columns`` computed from its field array ``f``, once per row.

    ``f`` is computed in a projection and the named columns come out of a
    one-row generator.  A later filter on them then stays above the
    generator; pushed below, it would copy the whole split into the filter
    condition once for every field it tests.
    """
    return computed_once(df.select(*keep, fields.alias("f")), keep, columns)


def computed_once(df: DataFrame, keep: list[str], columns: list[Column]) -> DataFrame:
    """``keep`` columns plus ``columns``, evaluated once per row even under a later filter.

    The columns come out of a one-row generator, which a filter on them
    cannot be pushed below, so the optimizer never copies their expressions
    into the filter condition.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def field(fields: Column | str, i: int) -> Column:
    """Field ``i`` (0-based) or NULL when the row is too short."""
    return F.get(_col(fields), i)


def field_from_end(fields: Column | str, k: int) -> Column:
    """Field ``n - k`` of an ``n``-field row, or NULL when ``n < k``."""
    fields = _col(fields)
    return F.get(fields, F.size(fields) - k)


def int64(text: Column | str) -> Column:
    """An optional sign and ASCII digits that fit in 64 bits, else NULL (no trimming)."""
    text = _col(text)
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("bigint"))


def int32(text: Column | str) -> Column:
    """An optional sign and ASCII digits that fit in 32 bits, else NULL (no trimming)."""
    text = _col(text)
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("int"))


def only_digits(text: Column | str) -> Column:
    """True when ``text`` is one or more ASCII digits and nothing else."""
    return _col(text).rlike(_DIGITS)


def keep_or_fail(df: DataFrame, usable: Column, on_error: str, what: str) -> DataFrame:
    """Rows where ``usable`` holds; with ``on_error="fail"`` the first other row stops the job.

    ``"drop"`` (the default everywhere) skips unusable rows.  ``"fail"`` turns
    one into a task error naming ``what``, checked in the same pass.
    """
    if on_error == "drop":
        return df.filter(usable)
    if on_error == "fail":
        check = F.when(usable, F.lit(True)).otherwise(F.raise_error(F.lit(f"unusable {what} line")))
        return df.filter(check)
    raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")


def wide_sum(value: Column | str) -> Column:
    """The exact sum of 64-bit integers as a decimal, however large it gets on the way.

    High and low bits are summed apart as plain integers, which stays inside
    generated code; a decimal sum of each row would not.
    """
    value = _col(value)
    high = F.try_sum(F.shiftright(value, 24)).cast("decimal(20,0)")
    return high * F.lit(1 << 24).cast("decimal(9,0)") + F.try_sum(value.bitwiseAND(F.lit((1 << 24) - 1).cast("bigint")))


def exact_sum(*values: Column | str) -> Column:
    """The sum of one or more integer columns over all rows, or NULL where it does not fit in 64 bits."""
    total = wide_sum(values[0])
    for value in values[1:]:
        total = total + wide_sum(value)
    return total.try_cast("bigint")
