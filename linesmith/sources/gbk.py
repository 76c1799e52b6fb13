"""GBK decoding of the member exports.

Each byte that does not start a valid GBK character becomes one U+FFFD and
decoding resumes at the next byte, so a damaged field never swallows its
neighbour.  Spark's own ``decode(..., 'GBK')`` folds an invalid two-byte pair
into a single replacement and maps the user-defined areas to private-use
code points, so decoding runs in a vectorised Pandas UDF over Arrow batches;
the per-value work is CPython's codec.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Functions of this module run inside Python workers; shipping them by value
# means executors need not have the package installed to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLACEMENT = "�"


def _decode(value):
    if value is None:
        return None
    return bytes(value).decode("gbk", errors="replace")


def _decode_series(raw: pd.Series) -> pd.Series:
    """GBK bytes to text, one U+FFFD per byte that does not start a character.

    A line end is no part of any character, so lines are decoded together.
    Values that hold line ends themselves are decoded one by one.
    """
    known = raw[raw.notna()]
    lines = _decode(b"\n".join(map(bytes, known))).split("\n")
    if len(lines) != len(known):
        return raw.map(_decode)
    return pd.Series(lines, known.index, dtype=object).reindex(raw.index, fill_value=None)


# Marked non-deterministic only so that Catalyst never copies the call into a
# pushed-down filter: every line is decoded exactly once per scan.
decode_gbk = F.pandas_udf(_decode_series, StringType()).asNondeterministic()


def decoded_member_lines(member_lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` with ``line`` decoded from ``raw``."""
    return member_lines.select("file_name", "line_no", decode_gbk(F.col("raw")).alias("line"))


def has_undecodable_bytes(line: Column) -> Column:
    """True when decoding replaced at least one byte."""
    return line.contains(REPLACEMENT)
