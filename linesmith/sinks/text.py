"""Text and table sinks.

Reports are UTF-8 text lines.  ``mode`` is Spark's save mode: ``overwrite``
replaces an existing output folder, ``errorifexists`` refuses to touch one.
Routed outputs put each route in its own ``<column>=<value>/`` folder through
Spark's commit protocol, so a failed task never leaves partial files behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delimited(*cols: Column | str, sep: str = "\t") -> Column:
    """Columns joined by ``sep``; NULL becomes the empty string so no column shifts."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts)


def write_lines(df: DataFrame, text: Column, path: str, mode: str = "overwrite") -> None:
    """One text line per row, in no particular order."""
    df.select(text.alias("value")).write.mode(mode).text(path)


def write_ordered_lines(df: DataFrame, text: Column, order: list[Column | str], path: str, mode: str = "overwrite") -> None:
    """Text lines in ``order``: files ``part-00000``, ``part-00001``, ... follow the order and so do lines inside each."""
    df.orderBy(*order).select(text.alias("value")).write.mode(mode).text(path)


def write_routed(
    df: DataFrame,
    route: str,
    text: Column,
    path: str,
    order: list[str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Each value of ``route`` to its own folder of text lines, optionally ordered inside the route.

    With ``order`` (column names), rows are range-partitioned on (route,
    order...) and sorted in each task, so a large route is written by many
    tasks, each file holding a contiguous, sorted stretch of it.  The sort
    already satisfies the writer's grouping by route, so it is kept.
    """
    order = list(order or [])
    out = df.select(route, text.alias("value"), *order)
    if order:
        keys = [route, *order]
        out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
    out.select(route, "value").write.mode(mode).partitionBy(route).text(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """A Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
