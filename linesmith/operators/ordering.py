"""Ordering operators: global positions, top-k and per-group top-k, collapsed ties.

A 1-based position over a total order is computed without a single-partition
window: the rows are range-partitioned and sorted, each row gets its index
inside its sorted partition, and the sizes of the partitions (one small row per
partition, broadcast) give each partition's starting offset.  Heavy duplicate
keys are split across partitions by a tiebreak column, so one hot value never
lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesmith.session import checkpoint

_PID = "_ls_pid"
_MID = "_ls_mid"
_OFFSET = "_ls_offset"


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    tiebreak: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """``df`` plus ``name``, the 1-based rank of each row in ``order``.

    Rows equal in ``order`` take consecutive positions; ``tiebreak`` columns
    only spread such runs over partitions.
    """
    return with_group_position(df, [], order, tiebreak, name)


def with_group_position(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    tiebreak: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """1-based rank inside each group of ``group`` columns (the whole frame when empty).

    The rows are range-partitioned and sorted on (group, order, tiebreak) and
    checkpointed once, so partition sizes and row indexes come from the same
    data.  One aggregate over the stored rows gives, per (partition, group),
    the row count and the first row id; a running sum of counts over the
    earlier partitions of the same group is the group's offset there.  That
    table has a row per partition and group, so with no group columns it is
    bounded by the partition count and broadcast.
    """
    keys = _cols(group) + _cols(order) + [F.col(c).asc() for c in tiebreak]
    ranked = checkpoint(
        df.orderBy(*keys).withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id()),
        "sorted",
    )
    stats = ranked.groupBy(_PID, *group).agg(
        F.count(F.lit(1)).alias("_ls_size"), F.min(_MID).alias("_ls_first")
    )
    earlier = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        _PID, *[F.col(g).alias(f"_ls_g_{g}") for g in group], "_ls_first",
        F.coalesce(F.sum("_ls_size").over(earlier), F.lit(0)).alias(_OFFSET),
    )
    if not group:
        offsets = F.broadcast(offsets)
    on = [ranked[_PID] == offsets[_PID]] + [ranked[g].eqNullSafe(offsets[f"_ls_g_{g}"]) for g in group]
    joined = ranked.join(offsets, on).drop(offsets[_PID])
    return joined.withColumn(name, F.col(_OFFSET) + F.col(_MID) - F.col("_ls_first") + 1).drop(
        _PID, _MID, _OFFSET, "_ls_first", *[f"_ls_g_{g}" for g in group]
    )


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy(...).limit(k)`` is planned as a take-ordered operator: each task
    keeps its own top ``k`` and only those rows reach the final merge.
    """
    keys = _cols(order)
    best = df.orderBy(*keys).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*keys)).cast("bigint"))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k inside each group, ``order`` being a total order within the group.

    The rank filter lets Spark insert a partial group limit before the shuffle,
    so each map task forwards at most ``k`` rows per group and a hot group never
    brings its whole row set into one task.
    """
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))


def collapse_ties(df: DataFrame, value: str, label: str) -> DataFrame:
    """One row per distinct ``value``, naming the smallest ``label`` (UTF-8 byte order)."""
    return df.groupBy(value).agg(F.min(label).alias(label))


def stretched(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """``df`` sorted by ``order`` over all partitions and stored, for ``with_previous`` and ``with_running_count``.

    Rows of a hot key fill as many partitions as they need, so a rule about
    neighbouring rows must look across partition borders.
    """
    numbered = df.orderBy(*_cols(order)).withColumns(
        {_PID: F.spark_partition_id(), _MID: F.monotonically_increasing_id()}
    )
    return checkpoint(numbered, "stretches")


def _within() -> Window:
    return Window.partitionBy(_PID).orderBy(_MID)


def with_previous(rows: DataFrame, columns: Sequence[str], name: str = "previous") -> DataFrame:
    """``rows`` of ``stretched`` plus ``name``, a struct of ``columns`` of the row before; null for the very first.

    Inside a partition that is a window; the first row of a partition gets the
    last one of the partition before, from a table with a row per partition.
    """
    values = F.struct(*columns)
    last = rows.groupBy(_PID).agg(F.max_by(values, _MID).alias("_ls_last"))
    before = last.select(_PID, F.lag("_ls_last").over(Window.orderBy(_PID)).alias("_ls_before"))
    joined = rows.withColumn(name, F.lag(values).over(_within())).join(F.broadcast(before), _PID)
    return joined.withColumn(name, F.coalesce(name, "_ls_before")).drop("_ls_before")


def with_running_count(rows: DataFrame, counted: Column, name: str) -> DataFrame:
    """``rows`` of ``stretched`` plus ``name``, how many rows up to and with this one are ``counted``."""
    flagged = rows.withColumn("_ls_flag", F.coalesce(counted, F.lit(False)).cast("int"))
    sums = flagged.groupBy(_PID).agg(F.sum("_ls_flag").alias("_ls_sum"))
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(_PID, F.coalesce(F.sum("_ls_sum").over(earlier), F.lit(0)).alias(_OFFSET))
    running = F.sum("_ls_flag").over(_within().rowsBetween(Window.unboundedPreceding, 0))
    joined = flagged.withColumn(name, running).join(F.broadcast(offsets), _PID)
    return joined.withColumn(name, F.col(name) + F.col(_OFFSET)).drop("_ls_flag", _OFFSET)
