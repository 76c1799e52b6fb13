"""Connected components of a table of links.

Each task first unites the links it has, so a chain inside a task becomes a
star.  Then every node and its neighbours are linked to the least node among
them, until nothing changes.  No task needs
the whole of a component and none reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.session import checkpoint


def _united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of one task as links from each node to the least node that it is connected with there."""
    above: dict = {}

    def top(node):
        while (parent := above.get(node, node)) != node:
            above[node] = above.get(parent, parent)
            node = parent
        return node

    kind = pa.binary()
    for batch in batches:
        kind = batch.schema.field("a").type
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = sorted((top(a), top(b)))
            above[b] = above[a] = a
    nodes = [node for node in above if top(node) != node]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array([top(n) for n in nodes], kind)], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node of its component, for every node of the links ``a``, ``b``.

    Links have no direction; repeated ones, and those from a node to itself, do
    no harm.  Nodes without links do not appear.
    """
    links = links.select("a", "b").where("a != b")
    before = None
    while True:
        both = links.mapInArrow(_united, links.schema)
        both = checkpoint(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))), "both")
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        linked = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = linked.unionByName(least.select("a", F.col("least").alias("b"))).where("a != b").distinct()
        links = checkpoint(links, "links")
        now = links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
