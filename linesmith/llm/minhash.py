"""Near-duplicate documents by SuperMinHash signatures, banding, exact checks and union-find groups.

Documents with equal shingle sets are one class from the start, so exact copies
cost nothing further.  Signatures of the classes are cut into bands; classes
that share a band are compared in blocks of bounded size, and pairs whose
signatures look alike are checked on their full shingle sets.  A first round
checks only the most alike partner of each class, which joins dense groups into
one component.  The second gathers the classes that look alike and are still
apart: their texts meet in blocks, are compared there, and only links leave.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.llm.components import connected_components
from linesmith.llm.textbytes import SPACED, Texts, grams_of, map_texts, mixed, pieces, release_memory, texts_of, words_of
from linesmith.session import checkpoint

#: Bands and slots in each.  Two sets with a similarity of 0.8 share no band once in 20,000 times.
BANDS, ROWS = 25, 5
#: How far an estimated similarity may fall short of the true one: four standard errors.
SLACK = 0.13
#: The first round looks for the most alike class among this many that share a band.
NEAR_BLOCK = 256
#: Later, signatures are compared in blocks of this many and whole texts in smaller ones.
BLOCK, TEXT_BLOCK = 4096, 1024

_ODD = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(texts: Texts, size: int = 5) -> list[np.ndarray]:
    """The distinct hashes of each text's runs of ``size`` words, ascending.

    A text of fewer words has the whole of it as its only shingle, one without
    words has none.
    """
    words = words_of(texts, SPACED)
    hashes = grams_of(words.hashes, size)
    return [
        np.unique(hashes[first : after - size + 1])
        if after - first >= size
        else grams_of(words.hashes[first:after], after - first)
        if after > first
        else hashes[:0]
        for first, after in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())
    ]


def super_minhash(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """A SuperMinHash signature (row of ``slots`` integers) for each set; an empty set has the highest values.

    Every element deals the ranks 0, 1, 2, ... to the slots in an order of its
    own, a shuffle that advances one step at a time, and each slot keeps the
    least rank with its random fraction.  All values of a step exceed those of
    the step before, so a set is done at the first step after which all its
    slots are taken: for large sets, at once.
    """
    count = len(sets)
    elements = np.concatenate([*sets, np.empty(0, np.uint64)])
    owner = np.repeat(np.arange(count), [len(s) for s in sets])
    signature = np.full(count * slots, _EMPTY)
    order = None
    for step in range(slots):
        random = mixed(elements + np.uint64((step + 1) * int(_ODD) % 2**64))
        pick = step + ((random >> np.uint64(32)) % np.uint64(slots - step)).astype(np.int64)
        each = np.arange(len(elements))
        slot = pick if order is None else order[each, pick].astype(np.int64)
        rank = np.uint64(step << 32) | (random & np.uint64(0xFFFFFFFF))
        np.minimum.at(signature, owner * slots + slot, rank)
        open_ = (signature.reshape(count, slots) == _EMPTY).any(axis=1)[owner]
        if not open_.any():
            break
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint8), (int(open_.sum()), 1))
            order[np.arange(len(order)), pick[open_]] = 0
        else:
            order[each, pick] = order[:, step]
            order = order[open_]
        elements, owner = elements[open_], owner[open_]
    return signature.reshape(count, slots)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` slots."""
    bands = signature.reshape(len(signature), -1, rows)
    key = np.tile(np.arange(bands.shape[1], dtype=np.uint64), (len(signature), 1))
    for i in range(rows):
        key = mixed(key * _ODD + bands[:, :, i])
    return key


def _signed(piece: pa.RecordBatch) -> list[pa.Array]:
    sets = shingle_sets(texts_of(piece.column("text")))
    signature = super_minhash(sets, BANDS * ROWS)
    keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
    bands = band_keys(signature, ROWS).view(np.int64)
    short = mixed(signature).astype(np.uint8)
    return [
        pa.array([len(s) for s in sets], pa.int64()),
        pa.array(keys, pa.binary()),
        pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel())),
        pa.array([row.tobytes() for row in short], pa.binary()),
    ]


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal rows."""
    edges = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
    return zip([0, *edges.tolist()], [*edges.tolist(), len(values)])


def _cells(rows: DataFrame, group: str, size: int) -> DataFrame:
    """``rows`` dealt to cells in which every two of the same ``group`` meet; ``members`` says how many a group has.

    A group is cut into blocks of about ``size`` rows, and each two blocks meet
    in a cell of their own, ``low`` and ``high``, so no task gets a whole group.
    ``upper`` tells the two apart.
    """
    blocked = (
        rows.withColumn("blocks", F.ceil(F.col("members") / size).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {
                "low": F.least("block", "other"),
                "high": F.greatest("block", "other"),
                "upper": F.col("block") > F.col("other"),
            }
        )
    )
    return blocked.withColumnRenamed(group, "band").drop("members", "blocks", "block", "other")


def _candidates(table: pa.Table, similarity: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each row of some cells, the earlier rows it may be linked with and how alike their signatures are.

    Rows are numbered in the order of the table, whose cells must lie together.
    Rows of one component, and those whose sizes differ too much, are no candidates.
    """
    keys = np.column_stack([table.column(c).to_numpy().astype(np.int64) for c in ("band", "low", "high")])
    slots = np.frombuffer(b"".join(table.column("slots").to_pylist()), np.uint8).reshape(len(keys), -1)
    size, upper = (table.column(c).to_numpy() for c in ("n_shingles", "upper"))
    group = table.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
    for first, after in _runs(keys):
        across = keys[first, 1] != keys[first, 2]
        for i in range(first + 1, after):
            rest = slice(first, i)
            fits = (group[rest] != group[i]) & (size[rest] >= similarity * size[i]) & (similarity * size[rest] <= size[i])
            if across:
                fits &= upper[rest] != upper[i]
            near = np.flatnonzero(fits) + first
            if len(near):
                like = (slots[near] == slots[i]).mean(axis=1)
                alike = like >= similarity - SLACK
                if alike.any():
                    yield i, near[alike], like[alike]


class _Sets:
    """Which rows of a table are connected so far."""

    def __init__(self, count: int):
        self.top = np.arange(count)

    def root(self, i: int) -> int:
        while self.top[i] != i:
            self.top[i] = i = self.top[self.top[i]]
        return int(i)

    def join(self, i: int, j: int) -> bool:
        """Connect two rows; false if they were connected before."""
        i, j = self.root(i), self.root(j)
        self.top[max(i, j)] = min(i, j)
        return i != j


def _compared(cells: DataFrame, choose: Callable[[pa.Table], Iterator[tuple[int, int, float]]]) -> DataFrame:
    """The pairs of nodes that ``choose`` finds among the rows of each cell: ``a`` below ``b``, and how alike they look."""
    count = 16 + cells.count() // 2_000

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("band", "low", "high", "node")])
        pairs, nodes = np.array(list(choose(table)), float).reshape(-1, 3), table.column("node")
        a, b = (nodes.take(pa.array(pairs[:, i].astype(np.int64))) for i in (0, 1))
        release_memory()
        return pa.table({"a": a, "b": b, "like": pairs[:, 2]})

    cell = F.pmod(F.xxhash64("band", "low", "high"), F.lit(count))
    return cells.withColumn("cell", cell).groupBy("cell").applyInArrow(compare, "a binary, b binary, like double")


def _nearest(members: DataFrame, similarity: float) -> DataFrame:
    """Each class with the most alike of the lesser ones that it meets.

    It meets one block of each of its bands.  The blocks of a large group are
    dealt anew for each band, so that its pairs connect nearly all of it.
    """

    def choose(table: pa.Table) -> Iterator[tuple[int, int, float]]:
        return ((int(near[like.argmax()]), i, like.max()) for i, near, like in _candidates(table, similarity))

    block = F.pmod(F.xxhash64("node", "band"), F.ceil(F.col("members") / NEAR_BLOCK)).cast("int")
    cells = members.withColumns({"low": block, "high": block, "upper": F.lit(False)})
    return _compared(cells, choose).groupBy("b").agg(F.max_by("a", "like").alias("a"))


def _suspects(members: DataFrame, similarity: float) -> DataFrame:
    """Links that connect all classes of different components that look alike, as few as do so in each cell."""

    def choose(table: pa.Table) -> Iterator[tuple[int, int, float]]:
        sets = _Sets(table.num_rows)
        for i, near, like in _candidates(table, similarity):
            yield from ((j, i, x) for j, x in zip(near.tolist(), like) if sets.join(j, i))

    mixed_bands = members.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("greatest"))
    apart = members.join(mixed_bands.where("least != greatest").select("band"), "band")
    return _compared(_cells(apart, "band", BLOCK), choose)


def _still_linked(classes: DataFrame, similarity: float) -> DataFrame:
    """Links between the components of each group of suspects, found on full shingle sets.

    ``classes`` has their texts.  What a cell has connected is not compared
    again, so it returns fewer links than it has classes.
    """
    percent = round(100 * similarity)

    def choose(table: pa.Table) -> Iterator[tuple[int, int, float]]:
        shingles, sets = shingle_sets(texts_of(table.column("text"))), _Sets(table.num_rows)
        for i, near, like in _candidates(table, similarity):
            for j in near[np.argsort(-like)].tolist():
                if sets.root(i) != sets.root(j):
                    common = len(np.intersect1d(shingles[i], shingles[j], assume_unique=True))
                    if 100 * common >= percent * (len(shingles[i]) + len(shingles[j]) - common):
                        sets.join(i, j)
                        yield j, i, 1.0

    return _compared(_cells(classes, "suspects", TEXT_BLOCK), choose)


def _linked(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` whose full shingle sets are at least ``similarity`` alike."""
    percent = round(100 * similarity)

    def same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            sets = zip(*(shingle_sets(texts_of(piece.column(c))) for c in ("text", "other")))
            common = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in sets]
            yield piece.select(["a", "b"]).filter(pa.array([100 * n >= percent * (both - n) for n, both in common]))

    rows = pairs.join(texts.withColumnRenamed("node", "a"), "a").join(
        texts.select(F.col("node").alias("b"), F.col("text").alias("other")), "b"
    )
    return rows.select("a", "b", "text", "other").mapInArrow(same, "a binary, b binary")


def group_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The group of near copies that each row of ``docs`` belongs to.

    Rows whose sets of five-word shingles have at least ``similarity`` (Jaccard,
    in whole percent) are linked, and linked rows form a group.  Returns
    ``doc_id``, ``text_hash`` (of the text, null for a null), ``n_shingles`` and
    ``group``: null for a text without words, which is linked with nothing.
    Every row has a result, also repeated ones and those without an id.

    Links are stored before they are united.  A task that does both would keep
    two Python processes, and their memory, for each core.
    """
    keyed = docs.select("doc_id", "text", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_hash"))
    fields = "n_shingles bigint, node binary, bands array<bigint>, slots binary"
    signed = checkpoint(map_texts(keyed, fields, _signed, keep=["doc_id", "text_hash"]), "signatures")
    classes = checkpoint(signed.where("node is not null").dropDuplicates(["node"]), "classes")
    banded = classes.select("node", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    compared = ["node", "n_shingles", "slots"]
    members = checkpoint(banded.join(sizes, "band").join(classes.select(*compared), "node"), "members")
    chosen = classes.join(members.select("node").distinct(), "node").select("node", F.col("doc_id").alias("known_id"), "text_hash")
    texts = keyed.join(chosen, "text_hash").where(F.col("doc_id").eqNullSafe(F.col("known_id")))
    texts = checkpoint(texts.select("node", "text").dropDuplicates(["node"]), "texts")
    near = _linked(_nearest(members.withColumn("component", F.col("node")), similarity), texts, similarity)
    near = checkpoint(near, "nearest")

    labelled = members.join(connected_components(near), "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    alike = checkpoint(_suspects(labelled, similarity), "alike")
    suspects = connected_components(alike).withColumnRenamed("component", "suspects")
    suspects = suspects.withColumn("suspects", F.xxhash64("suspects"))
    sizes = suspects.groupBy("suspects").agg(F.count(F.lit(1)).alias("members"))
    rows = labelled.select(*compared, "component").dropDuplicates(["node"]).join(suspects, "node").join(sizes, "suspects")
    apart = checkpoint(_still_linked(checkpoint(rows.join(texts, "node"), "suspects"), similarity), "apart")
    groups = connected_components(near.unionByName(apart.select("a", "b")))
    return signed.join(groups, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component", "node").alias("group")
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the least id.

    Texts without words are no copies of each other and all stay, as do their
    repeated rows.
    """
    grouped = checkpoint(group_near_duplicates(docs, similarity), "groups")
    first = grouped.where("group is not null").groupBy("group").agg(F.min(F.struct("doc_id", "text_hash")).alias("row"))
    keyed = docs.withColumn("_ls_hash", F.xxhash64("text"))
    wordless = F.coalesce(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(True))
    row = first.select(F.col("row.doc_id").alias("_ls_id"), F.col("row.text_hash").alias("_ls_hash"))
    repeated = grouped.where("group is not null").groupBy("doc_id", "text_hash").count().where("count > 1")
    row = row.join(
        repeated.select(F.col("doc_id").alias("_ls_again"), F.col("text_hash").alias("_ls_hash2")),
        F.col("_ls_id").eqNullSafe(F.col("_ls_again")) & (F.col("_ls_hash") == F.col("_ls_hash2")),
        "left",
    ).select("_ls_id", "_ls_hash", F.col("_ls_hash2").isNotNull().alias("_ls_repeated"))
    kept = keyed.where(~wordless).join(row, "_ls_hash").where(F.col("doc_id").eqNullSafe(F.col("_ls_id")))
    single = kept.where(~F.col("_ls_repeated")).select(*docs.columns)
    again = kept.where("_ls_repeated").dropDuplicates(["doc_id", "_ls_hash"]).select(*docs.columns)
    return single.unionByName(again).unionByName(docs.where(wordless))
