"""Benchmark passages in documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words and a window is a
set of word shingles.  A document holds the window only if it holds every one
of its shingles, so one shingle, the rarest in the corpus, is the whole prefix
that has to be joined.  Each place where it occurs gives the place where the
window must start; those that fit inside the document are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.llm.textbytes import ALNUM, Words, grams_of, map_texts, pieces, ranges, texts_of, words_of

_SLOTS = 1 << 20
_SLOT_SHIFT = np.uint64(44)


class _Windows(NamedTuple):
    """Distinct windows of ``length`` words; window ``i`` belongs to ``items[bounds[i]:bounds[i + 1]]``."""

    length: int
    words: np.ndarray
    items: np.ndarray
    bounds: np.ndarray


class _Index(NamedTuple):
    """Windows by the shingle that must be joined: ``keys`` ascend, several windows may share one."""

    shingle: int
    keys: np.ndarray
    slots: np.ndarray
    offsets: np.ndarray
    windows: _Windows


def _windows(texts: list[str], window: int) -> list[_Windows]:
    """All windows of some items, those of each length together."""
    words, found = words_of(texts_of(pa.array(texts, pa.string())), ALNUM), {}
    for item, (first, after) in enumerate(zip(words.bounds, words.bounds[1:])):
        length = min(window, after - first)
        for start in range(first, after - length + 1) if length else ():
            found.setdefault(int(length), {}).setdefault(tuple(words.hashes[start : start + length]), {})[item] = True
    return [
        _Windows(
            length,
            np.array(list(windows), np.uint64),
            np.concatenate([np.array(list(items)) for items in windows.values()]),
            np.cumsum([0, *map(len, windows.values())]),
        )
        for length, windows in sorted(found.items())
    ]


def _shingles(windows: _Windows, size: int) -> np.ndarray:
    """Hash of each shingle (column) of each window (row)."""
    size = min(size, windows.length)
    return np.stack([grams_of(row, size) for row in windows.words])


def _places(words: Words, size: int, keys: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where shingles of ``size`` words that are among ``keys`` start, and which keys they are."""
    hashes = grams_of(words.hashes, size)
    at = np.flatnonzero(slots[(hashes >> _SLOT_SHIFT).astype(np.int64)])
    key = np.minimum(np.searchsorted(keys, hashes[at]), len(keys) - 1)
    same = keys[key] == hashes[at]
    return at[same], key[same]


def _slots(keys: np.ndarray) -> np.ndarray:
    slots = np.zeros(_SLOTS, bool)
    slots[(keys >> _SLOT_SHIFT).astype(np.int64)] = True
    return slots


def _corpus_counts(docs: DataFrame, shingles: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each of some shingles occurs in all documents."""
    tables = {size: (keys, _slots(keys)) for size, keys in shingles.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(keys), np.int64) for size, keys in shingles.items()}
        for piece in pieces(batches, "text"):
            words = words_of(texts_of(piece.column("text")), ALNUM)
            for size, (keys, slots) in tables.items():
                totals[size] += np.bincount(_places(words, size, keys, slots)[1], minlength=len(keys))
        for size, total in totals.items():
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(some), size)), pa.array(some), pa.array(total[some])], ["size", "key", "n"]
            )

    counts = {size: np.zeros(len(keys), np.int64) for size, keys in shingles.items()}
    rows = docs.select("text").mapInArrow(count, "size bigint, key bigint, n bigint")
    for row in rows.groupBy("size", "key").agg(F.sum("n").alias("n")).collect():
        counts[row["size"]][row["key"]] = row["n"]
    return counts


def _index(docs: DataFrame, texts: list[str], window: int, shingle: int) -> list[_Index]:
    """An index for each window length, each window under the shingle that is rarest in ``docs``."""
    groups = [(w, min(shingle, w.length), _shingles(w, shingle)) for w in _windows(texts, window)]
    keys = {size: np.unique(np.concatenate([s.ravel() for _, k, s in groups if k == size])) for _, size, _ in groups}
    counts = _corpus_counts(docs, keys) if groups else {}
    out = []
    for windows, size, shingles in groups:
        rarity = counts[size][np.searchsorted(keys[size], shingles)]
        offsets = np.argmin(rarity, axis=1)
        chosen = shingles[np.arange(len(shingles)), offsets]
        order = np.argsort(chosen, kind="stable")
        starts = np.cumsum([0, *np.diff(windows.bounds)[order]])
        windows = _Windows(
            windows.length,
            windows.words[order],
            windows.items[ranges(windows.bounds[:-1][order], np.diff(windows.bounds)[order])],
            starts,
        )
        out.append(_Index(size, chosen[order], _slots(chosen), offsets[order], windows))
    return out


def _occurrences(words: Words, index: _Index) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every occurrence of an indexed window, and the window."""
    distinct = np.unique(index.keys)
    at, key = _places(words, index.shingle, distinct, index.slots)
    first = np.searchsorted(index.keys, distinct[key], "left")
    many = np.searchsorted(index.keys, distinct[key], "right") - first
    window = ranges(first, many)
    start = np.repeat(at, many) - index.offsets[window]
    text = np.searchsorted(words.bounds, np.repeat(at, many), "right") - 1
    fits = (start >= words.bounds[text]) & (start + index.windows.length <= words.bounds[text + 1])
    start, window = start[fits], window[fits]
    same = np.ones(len(start), bool)
    for i in range(index.windows.length):
        same &= words.hashes[start + i] == index.windows.words[window, i]
    return start[same], window[same]


def _lists(rows: np.ndarray, count: int, values: pa.Array) -> pa.Array:
    """A list for each of ``count`` rows of the ``values`` whose ascending ``rows`` name it."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(count + 1)), pa.int32()), values)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shingle: int = 5, block_bytes: int = 32 << 20, keep=None
) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (runs of words inside benchmark windows) and ``items`` that occur.

    Words are runs of ASCII letters and digits and non-ASCII characters, with
    A-Z lower-cased.  A benchmark item of fewer words than ``window``, but not
    none, is one window.  ``hits`` are word positions, end exclusive; ``items``
    are distinct ids as sorted strings.  Null and empty texts have no words; an
    item without an id marks words but is not listed.  Columns of ``docs`` that
    have one of the three names are replaced; ``keep`` names those to pass on.

    The benchmark is sent to the documents in blocks of at most ``block_bytes``
    of text, one after the other over the same rows, so documents never move
    and a benchmark of any size is matched whole.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // (block_bytes // 2)
    fields = "n_words bigint, hits array<struct<first: bigint, after: bigint>>, items array<string>"
    out = docs.withColumns(
        {"hits": F.lit(None).cast("array<struct<first: bigint, after: bigint>>"), "items": F.array().cast("array<string>")}
    )
    passed = list(docs.columns if keep is None else keep)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        index = _index(docs, [r["text"] for r in rows], window, shingle)
        last = block == blocks - 1
        out = map_texts(out, fields, _matcher(index, [r["id"] for r in rows]), passed if last else docs.columns, ["hits", "items"])
    return out


def _matcher(index: list[_Index], ids: list[str | None]):
    """Adds what one block of the benchmark hits to what earlier blocks have hit."""

    def match(piece: pa.RecordBatch) -> list[pa.Array]:
        words = words_of(texts_of(piece.column("text")), ALNUM)
        edges = np.zeros(len(words.start) + 1, np.int64)
        known = piece.column("hits")
        if len(known.flatten()):
            runs, row = known.flatten(), known.value_parent_indices().to_numpy()
            np.add.at(edges, runs.field("first").to_numpy() + words.bounds[row], 1)
            np.add.at(edges, runs.field("after").to_numpy() + words.bounds[row], -1)
        found = [np.empty((0, 2), np.int64)]
        for part in index:
            start, window = _occurrences(words, part)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + part.windows.length, -1)
            many = np.diff(part.windows.bounds)[window]
            item = part.windows.items[ranges(part.windows.bounds[window], many)]
            text = np.searchsorted(words.bounds, np.repeat(start, many), "right") - 1
            found.append(np.unique(np.stack([text, item], axis=1), axis=0))
        hit = np.cumsum(edges)[:-1] > 0
        before, after = np.concatenate([[False], hit[:-1]]), np.concatenate([hit[1:], [False]])
        inner = words.bounds[(words.bounds > 0) & (words.bounds < len(hit))]
        before[inner] = after[inner - 1] = False
        first, last = np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after)
        row = np.searchsorted(words.bounds, first, "right") - 1
        runs = pa.StructArray.from_arrays(
            [pa.array(first - words.bounds[row]), pa.array(last + 1 - words.bounds[row])], ["first", "after"]
        )
        names = [set(x or ()) for x in piece.column("items").to_pylist()]
        for text, item in np.concatenate(found):
            if ids[item] is not None:
                names[text].add(ids[item])
        return [
            pa.array(np.diff(words.bounds)),
            _lists(row, piece.num_rows, runs),
            pa.array([sorted(x) for x in names], pa.list_(pa.string())),
        ]

    return match
