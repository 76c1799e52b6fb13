"""Frequent items in one bounded-memory pass: mergeable Misra-Gries summaries.

Each task folds its tokens, one Arrow batch at a time, into a summary of at
most ``capacity`` counters; when a batch pushes it over, the (capacity+1)-th
largest count is subtracted from every counter and non-positive ones are
dropped.  Summaries of different tasks are added by an ordinary aggregation.
Every estimate undercounts by at most N / (capacity + 1) for N tokens, and
memory per task is bounded by ``capacity`` whatever the input size.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.functions import tokens
from linesmith.session import checkpoint

# Functions of this module run inside Python workers; shipping them by value
# means executors need not have the package installed to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Counters per task: error at most N/131,073, under 1% of a word with 0.09% of all tokens.
DEFAULT_CAPACITY = 1 << 17


def _prune(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def misra_gries(items: DataFrame, column: str, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """``(item, count, seen)`` partial summaries, one set of rows per task.

    ``seen`` (on a single marker row per task, item NULL) is the number of
    items the task read, so the exact total comes out of the same pass.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            values = batch[column]
            seen += len(values)
            summary = _prune(summary.add(values.value_counts(), fill_value=0).astype("int64"), capacity)
        out = pd.DataFrame({"item": summary.index.astype(object), "count": summary.values.astype("int64")})
        out["seen"] = 0
        marker = pd.DataFrame({"item": [None], "count": [0], "seen": [seen]})
        yield pd.concat([out, marker], ignore_index=True)

    return items.select(column).mapInPandas(summarise, "item string, count bigint, seen bigint")


def frequent_words(
    lines: DataFrame,
    min_share: float = 0.0009,
    capacity: int = DEFAULT_CAPACITY,
) -> DataFrame:
    """Non-empty words whose estimated count is at least ``min_share`` of all non-empty tokens.

    With the default capacity a word's estimate is within 1% of its count for
    every word above ``min_share``, and no word below ``min_share`` is listed
    because estimates never overcount.  The merged summaries (bounded by
    capacity times tasks) are checkpointed, so the token pass runs once and
    the total comes from the stored summaries.
    """
    words = lines.select(F.explode(tokens(F.col("line"))).alias("word")).filter(F.col("word") != "")
    partial = misra_gries(words, "word", capacity)
    merged = checkpoint(partial.groupBy("item").agg(F.sum("count").alias("n"), F.sum("seen").alias("seen")), "summary")
    total = merged.filter(F.col("item").isNull()).select(F.sum("seen")).scalar()
    return (
        merged.filter(F.col("item").isNotNull() & (F.col("n") >= total * min_share))
        .select(F.col("item").alias("word"), F.col("n").cast("double").alias("n_est"))
    )
