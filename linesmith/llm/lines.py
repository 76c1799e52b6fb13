"""Lines that many documents share, found by hash and returned as bitmaps of the lines to keep.

Every line becomes a 96-bit hash with its document and position.  The hashes are
range-partitioned and sorted by hash, document and position, so equal lines
stream past one after the other and the first occurrence comes first.  A line
that a third of all documents hold simply fills several partitions: only the
lowest and the highest hash of a partition can go on in another one, so a table
of at most one row for each border completes their counts.  Texts never travel
with the lines; a document gets back which of its lines stay, as a bitmap that
is compressed to its runs of ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesmith.session import checkpoint

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SPACE = " \t\n\x0b\x0c\r"
_KEY = ["_ls_high", "_ls_low"]
_DOC = ["_ls_id", "_ls_text"]


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row, also where ``use`` reads it in a lambda."""
    return F.get(F.transform(F.array(value), use), 0)


def _ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def _placed_hashes(docs: DataFrame, least_chars: int) -> DataFrame:
    """A row for each line: its document, position and hash, lines of fewer than ``least_chars`` left out."""
    lines = docs.select(*_DOC, F.posexplode(F.split(_ascii_lower(F.col("_ls_body")), "\n", -1)).alias("line_no", "line"))
    key = F.btrim("line", F.lit(_SPACE))
    return lines.where(F.char_length(key) >= max(least_chars, 1)).select(
        *_DOC, "line_no", F.xxhash64(key).alias(_KEY[0]), F.hash(key).alias(_KEY[1])
    )


def _common_lines(lines: DataFrame, least_docs: int, keep_first: bool) -> DataFrame:
    """Those of ``lines`` that at least ``least_docs`` documents have, without the first of each if that is kept."""
    ranged = lines.repartitionByRange(*_KEY, *_DOC)
    in_doc = Window.partitionBy(*_KEY, *_DOC).orderBy("line_no")
    stretched = checkpoint(
        ranged.withColumn("new_doc", (F.row_number().over(in_doc) == 1).cast("int")).withColumn(
            "stretch", F.spark_partition_id()
        ),
        "line-hashes",
    )
    key = F.struct(*_KEY)
    ends = stretched.groupBy("stretch").agg(F.min(key).alias("low"), F.max(key).alias("high"))
    split = ends.select(F.explode(F.array_distinct(F.array("low", "high"))).alias("key")).groupBy("key").count()
    split = split.where("count > 1").select("key.*")
    whole = stretched.join(F.broadcast(split), _KEY).groupBy(*_KEY)
    whole = whole.agg(F.sum("new_doc").alias("all_docs"), F.min("stretch").alias("first_stretch"))
    here = Window.partitionBy("stretch", *_KEY)
    counted = stretched.withColumn("docs", F.sum("new_doc").over(here))
    if keep_first:
        counted = counted.withColumn("nth", F.row_number().over(here.orderBy(*_DOC, "line_no")))
    counted = counted.join(F.broadcast(whole), _KEY, "left")
    common = counted.where(F.coalesce("all_docs", "docs") >= least_docs)
    if keep_first:
        common = common.where((F.col("nth") > 1) | (F.col("stretch") > F.col("first_stretch")))
    return common


def find_shared_lines(
    docs: DataFrame,
    least_docs: int = 2,
    keep_first: bool = True,
    least_chars: int = 1,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and ``kept_lines``, the bitmap of the lines that stay.

    Lines end at ``\\n``.  They are equal if they are so without ASCII white
    space at both ends and with A-Z lower-cased.  A line of ``least_chars``
    characters or more that at least ``least_docs`` documents have is dropped
    everywhere, or with ``keep_first`` everywhere but at its first occurrence,
    by document id and position (a null id is first).

    ``kept_lines`` has the runs of ones of the bitmap: the first line of each
    (from 0) and their count.  A null or empty text is one empty line, which
    stays.  Rows equal in id and text are one document and get the same bitmap.
    Columns of ``docs`` with the new names are replaced; ``keep`` names those to
    pass on (all if None).
    """
    new = ["n_lines", "n_dropped", "kept_lines"]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new]
    body = F.coalesce("text", F.lit(""))
    rows = docs.select(
        *(F.col(f"`{c}`") for c in kept), F.col("doc_id").alias("_ls_id"), F.xxhash64(body).alias("_ls_text"),
        body.alias("_ls_body"),
    )
    common = _common_lines(checkpoint(_placed_hashes(rows, least_chars), "lines"), least_docs, keep_first)
    dropped = common.groupBy(*_DOC).agg(F.sort_array(F.collect_set("line_no")).alias("_ls_dropped"))
    dropped = dropped.select(F.col("_ls_id").alias("_ls_of"), F.col("_ls_text").alias("_ls_of_text"), "_ls_dropped")
    found = rows.join(
        dropped, F.col("_ls_id").eqNullSafe(F.col("_ls_of")) & (F.col("_ls_text") == F.col("_ls_of_text")), "left"
    )
    n_lines = F.char_length("_ls_body") - F.char_length(F.replace("_ls_body", F.lit("\n"), F.lit(""))) + 1
    gone = F.coalesce("_ls_dropped", F.array().cast("array<int>"))

    def runs(stops: Column) -> Column:
        def run(stop: Column, i: Column) -> Column:
            first = F.coalesce(F.get(stops, i - 1) + 1, F.lit(0))
            return F.struct(first.alias("first"), (stop - first).alias("count"))

        return F.filter(F.transform(stops, run), lambda x: x["count"] > 0)

    return found.select(
        *(F.col(f"`{c}`") for c in kept),
        n_lines.cast("bigint").alias("n_lines"),
        F.size(gone).cast("bigint").alias("n_dropped"),
        _bound(F.concat(gone, F.array(n_lines.cast("int"))), runs).alias("kept_lines"),
    )


def kept_text(text: Column, kept_lines: Column) -> Column:
    """The lines of ``text`` (null: empty) that a bitmap of ``find_shared_lines`` keeps, joined by ``\\n``."""

    def parts(lines: Column) -> Column:
        return F.flatten(F.transform(kept_lines, lambda run: F.slice(lines, run["first"] + 1, run["count"])))

    return F.array_join(_bound(F.split(F.coalesce(text, F.lit("")), "\n", -1), parts), "\n")
