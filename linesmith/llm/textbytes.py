"""Whole texts as NumPy arrays over their UTF-8 bytes: pieces, words, hashes and word n-grams.

Arrow hands a column of texts to Python as one byte buffer with offsets.  The
functions here find and hash every word of many texts at once on that buffer,
so a task spends a few nanoseconds a byte and holds only one bounded piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Texts are worked on in pieces of about this many bytes; a longer text is a piece of its own.
PIECE_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15
_BASE = 0xD1342543DE82EF95
_WRAP = (1 << 64) - 1

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that end at ASCII white space: all but 0x20 and 0x09 to 0x0D.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words of ASCII digits and letters and of all other characters, once lower-cased.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[0x30:0x3A] = ALNUM[0x41:0x5B] = ALNUM[0x61:0x7B] = ALNUM[0x80:] = True


class Texts(NamedTuple):
    """Texts laid end to end: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def count(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words of some texts in order; those of text ``i`` are ``bounds[i]`` to ``bounds[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The bytes and offsets of a string column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return Texts(np.empty(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def release_memory() -> None:
    """Give memory that was freed back to the system.

    Both NumPy's and Arrow's allocators keep much of it otherwise, also while
    a Python process of Spark waits for its next task.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def pieces(batches: Iterable[pa.RecordBatch], column: str, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Every row of ``batches``, in slices whose texts take about ``size`` bytes."""
    for batch in batches:
        offsets, row = texts_of(batch.column(column)).offsets, 0
        while row < batch.num_rows:
            after = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
            after = min(max(after, row + 1), batch.num_rows)
            yield batch.slice(row, after - row)
            row = after
    release_memory()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on all of theirs."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@cache
def _byte_codes(lower: bool) -> np.ndarray:
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD)) | np.uint64(1)
    return codes[LOWER] if lower else codes


@cache
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _upto(size: int, base: int) -> np.ndarray:
    return _powers(1 << max(20, int(size).bit_length()), base)


class RollingHash:
    """64-bit polynomial hashes of any stretches of a byte array, each in constant time."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_codes(lower)[data] * _upto(len(data), _BASE)[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        back = _upto(len(self._sums), pow(_BASE, -1, 1 << 64))
        return mixed((self._sums[end] - self._sums[start]) * back[start] + (end - start).astype(np.uint64))


def words_of(texts: Texts, inside: np.ndarray, lower: bool = True) -> Words:
    """Maximal runs of the bytes that ``inside`` (a table of 256 flags) allows, none across two texts."""
    data, offsets = texts
    if len(data) == 0:
        none = np.empty(0, np.int64)
        return Words(none, none, np.zeros(len(offsets), np.int64), none.astype(np.uint64))
    held = inside[data]
    opens, closes = held.copy(), held.copy()
    opens[1:] &= ~held[:-1]
    closes[:-1] &= ~held[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[inner] = held[inner]
    closes[inner - 1] = held[inner - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(start, end, np.searchsorted(start, offsets), RollingHash(data, lower).of(start, end))


def grams_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each word on; the last ``n - 1`` words start none."""
    count = max(0, len(hashes) - n + 1)
    total = np.full(count, n, np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + hashes[i : i + count]
    return mixed(total)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for ``counts[i]`` values, all laid end to end."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two of ``bounds``; an empty stretch sums to 0."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def map_texts(
    docs: DataFrame,
    fields: str,
    compute: Callable[[pa.RecordBatch], Sequence[pa.Array]],
    keep: Sequence[str] | None = None,
    read: Sequence[str] = (),
) -> DataFrame:
    """``docs`` with the columns that ``fields`` declares, computed from pieces of whole rows.

    ``compute`` gets a slice of rows and returns an array for each new column.
    A column of ``docs`` that has the name of a new one is replaced.  ``keep``
    lists the columns to pass on (all if None), so that texts need not be
    copied back where nobody reads them; ``read`` names more that ``compute``
    needs.  No row moves between tasks.
    """
    added = StructType.fromDDL(fields)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            new = compute(piece)
            yield pa.RecordBatch.from_arrays([piece.column(c) for c in kept] + list(new), kept + added.names)

    rows = docs.select(*(F.col(f"`{c}`") for c in dict.fromkeys([*kept, "text", *read])))
    return rows.mapInArrow(run, StructType([docs.schema[c] for c in kept] + added.fields))
