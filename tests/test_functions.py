"""Golden cases for the column functions on small invented rows."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from linesmith.functions import (
    calendar_date,
    days_365_30,
    int32,
    int64,
    minutes_month_as_minute,
    split_fields,
    tokens,
)
from linesmith.functions.buckets import phone_bucket, segment_bucket


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_split_drops_trailing_empty_fields(spark):
    got = _one(spark, split_fields(F.col("v"), ","), ["a,b,,", "", ",,,", "a,,b", ",a", "a,b,\r"])
    assert got == [["a", "b"], [""], [], ["a", "", "b"], ["", "a"], ["a", "b", "\r"]]


def test_split_on_tab_keeps_carriage_return(spark):
    assert _one(spark, split_fields(F.col("v"), "\t"), ["x\t\t\r", "x\t\t"]) == [["x", "", "\r"], ["x"]]


def test_integers_are_signed_ascii_digits_in_range(spark):
    values = ["12", "+5", "-7", " 12", "12.5", "", "-", "9223372036854775807", "9223372036854775808", "12\r", "٣"]
    assert _one(spark, int64(F.col("v")), values) == [12, 5, -7, None, None, None, None, 9223372036854775807, None, None, None]
    assert _one(spark, int32(F.col("v")), ["2147483647", "2147483648", "7.0", "NA"]) == [2147483647, None, None, None]


def test_calendar_dates(spark):
    values = ["2016/1/10", "2019/3/7 10:22:00", "2019/03/07", "2019-03-07", "2019/2/30", "", "NULL", "2016/2/29", "20161/1/1", "2016/1/123"]
    d = datetime.date
    assert _one(spark, calendar_date(F.col("v")), values) == [
        d(2016, 1, 10), d(2019, 3, 7), d(2019, 3, 7), None, None, None, None, d(2016, 2, 29), None, None,
    ]


def test_month_read_as_minutes(spark):
    df = spark.createDataFrame(
        [("2016/7/10", "2016/1/10"), ("2016/1/1", "2015/12/31"), ("2016/3/1", "2016/2/1"), ("2016/1/40", "2016/1/1"), ("2016-1-1", "2016/1/1")],
        "a string, p string",
    )
    got = [r[0] for r in df.select(minutes_month_as_minute(F.col("a"), F.col("p"))).collect()]
    # Same day of January, minutes 7 and 1; the year before plus 11 minutes; day 40 rolls into February.
    assert got == [6, (365 - 30) * 1440 - 11, 1, 39 * 1440, None]


def test_days_365_30(spark):
    df = spark.createDataFrame(
        [("2016/7/10", "2016/1/10"), ("2016/2/30", "2016/1/1"), ("2016/1/1 10:00", "2016/1/1"), ("2016/1", "2016/1/1"), ("2016/+1/-1", "2016/1/1"), ("2016/1/2/", "2016/1/1")],
        "a string, p string",
    )
    got = [r[0] for r in df.select(days_365_30(F.col("a"), F.col("p"))).collect()]
    assert got == [180, 59, None, None, -2, 1]


def test_tokens(spark):
    got = _one(spark, tokens(F.col("v")), ["hello java", "hello, spark: hello.", "", "Hello  java ", "...", "   ", "a\tb"])
    assert got == [["hello", "java"], ["hello", "", "spark", "", "hello"], [""], ["Hello", "", "java"], [], [], ["a\tb"]]
    raw = _one(spark, tokens(F.col("v"), strip_punctuation=False), ["hello, spark: hello.", "..."])
    assert raw == [["hello,", "spark:", "hello."], ["..."]]


def test_buckets(spark):
    assert _one(spark, phone_bucket(F.col("v")), ["13300000001", "144", "16600000003", "188", "15913300005", "13", "", " 133"]) == [0, 1, 2, 3, 4, 4, 4, 4]
    df = spark.createDataFrame([("男", "6"), ("女", "6"), ("男", "5"), ("女", "5"), ("男", "4"), (" 男", "6"), ("男", "6 ")], "g string, t string")
    assert [r[0] for r in df.select(segment_bucket(F.col("g"), F.col("t"))).collect()] == [0, 1, 2, 3, 4, 4, 4]
