"""Column expressions shared by all jobs: field splitting, number and date parsing, tokens, buckets."""

from linesmith.functions.fields import (
    computed_once,
    exact_sum,
    field,
    field_from_end,
    int32,
    int64,
    keep_or_fail,
    only_digits,
    parsed_rows,
    split_fields,
    wide_sum,
)
from linesmith.functions.dates import (
    calendar_date,
    minutes_month_as_minute,
    days_365_30,
)
from linesmith.functions.tokens import tokens, PUNCTUATION
from linesmith.functions.buckets import phone_bucket, segment_bucket

__all__ = [
    "computed_once",
    "exact_sum",
    "field",
    "field_from_end",
    "int32",
    "int64",
    "keep_or_fail",
    "only_digits",
    "parsed_rows",
    "split_fields",
    "wide_sum",
    "calendar_date",
    "minutes_month_as_minute",
    "days_365_30",
    "tokens",
    "PUNCTUATION",
    "phone_bucket",
    "segment_bucket",
]
