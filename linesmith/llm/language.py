"""Language of texts by bit-sliced Bloom filters over their n-grams.

Each language has a Bloom filter of its usual n-grams.  The filters lie side by
side, one bit a language, so looking up an n-gram once returns every language
that has it.  Each language's share of a text's n-grams, less the share that
its filter passes by chance, decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.llm.textbytes import LOWER, Texts, map_texts, mixed, pieces, texts_of

_PAD = 3
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
#: Letters and bytes of non-ASCII characters stay; all others become spaces.
_FOLD = np.where(_LETTER | (np.arange(256) >= 128), LOWER, 32).astype(np.uint8)

UNKNOWN = "und"


def four_grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All runs of four bytes, as integers, and the bounds of each text's own.

    Texts stand between spaces, so even one letter has n-grams.
    """
    padded = np.full(len(texts.data) + _PAD * (texts.count + 1), 32, np.uint8)
    shift = _PAD * np.repeat(np.arange(1, texts.count + 1), np.diff(texts.offsets))
    padded[np.arange(len(texts.data)) + shift] = _FOLD[texts.data]
    wide = padded.astype(np.uint32)
    grams = (wide[:-3] << 24) | (wide[1:-2] << 16) | (wide[2:-1] << 8) | wide[3:]
    return grams, texts.offsets + _PAD * np.arange(texts.count + 1)


class LanguageFilters(NamedTuple):
    """Bit ``i % 8`` of ``planes[i // 8]`` is the filter of ``languages[i]``; ``chance`` its false-positive rate."""

    languages: list[str]
    planes: np.ndarray
    hashes: int
    chance: np.ndarray

    def _slots(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        return _slots(grams, self.planes.shape[1], self.hashes)

    def shares(self, texts: Texts) -> np.ndarray:
        """Each text's (row) share of n-grams in each language (column), corrected for chance."""
        grams, bounds = four_grams(texts)
        real = grams != 0x20202020
        text = np.repeat(np.arange(texts.count), np.diff(bounds))[real[: bounds[-1]]]
        grams = grams[: bounds[-1]][real[: bounds[-1]]]
        masks = np.full((len(self.planes), len(grams)), 255, np.uint8)
        for slots in self._slots(grams):
            masks &= self.planes[:, slots]
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
        found = [
            np.bincount((text << 8) | mask, minlength=texts.count << 8).reshape(-1, 256) @ bits for mask in masks
        ]
        total = np.bincount(text, minlength=texts.count)
        share = np.hstack(found)[:, : len(self.languages)] / np.maximum(total, 1)[:, None]
        return np.clip((share - self.chance) / (1 - self.chance), 0, 1)


def _slots(grams: np.ndarray, size: int, hashes: int) -> Iterator[np.ndarray]:
    """The places of each n-gram in a filter of ``size`` slots, a power of two."""
    code = mixed(grams.astype(np.uint64) + np.uint64(1))
    for i in range(hashes):
        yield ((code >> np.uint64(21 * i)) & np.uint64(size - 1)).astype(np.int64)


def _counts(rows: DataFrame, languages: list[str]) -> DataFrame:
    """How often each n-gram occurs in the texts of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            grams, bounds = four_grams(texts_of(piece.column("text")))
            code = np.array([languages.index(x) for x in piece.column("lang").to_pylist()], np.uint64)
            keys = (np.repeat(code, np.diff(bounds)) << np.uint64(32)) | grams[: bounds[-1]]
            keys, many = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array((keys >> np.uint64(32)).astype(np.int64)),
                    pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                    pa.array(many),
                ],
                ["language", "gram", "n"],
            )

    found = rows.mapInArrow(count, "language bigint, gram bigint, n bigint").where(F.col("gram") != 0x20202020)
    return found.groupBy("language", "gram").agg(F.sum("n").alias("n"))


def fit_filters(rows: DataFrame, rate: float = 1e-5, rivals: float = 0.1, hashes: int = 3) -> LanguageFilters:
    """Filters of the usual n-grams of each ``lang`` among ``rows``.

    An n-gram is usual in a language if it makes up at least ``rate`` of the
    language's n-grams and ``rivals`` of its rate in the language where it is
    most frequent.  So a filter has at most ``1 / rate`` entries, whatever the
    size of the corpus.
    """
    languages = [r["lang"] for r in rows.select("lang").distinct().orderBy("lang").collect()]
    counts = _counts(rows, languages).cache()
    totals = {r["language"]: r["n"] for r in counts.groupBy("language").agg(F.sum("n").alias("n")).collect()}
    total = F.element_at(F.create_map(*(F.lit(x) for pair in totals.items() for x in pair)), F.col("language"))
    usual = counts.withColumn("rate", F.col("n") / total).where(F.col("rate") >= rate) if totals else counts
    found = usual.toPandas()
    counts.unpersist()
    size = 1 << max(16, int(16 * max(found["language"].value_counts(), default=1)).bit_length())
    planes = np.zeros(((len(languages) + 7) // 8, size), np.uint8)
    if len(found):
        found = found[found["rate"] >= rivals * found.groupby("gram")["rate"].transform("max")]
    for language, grams in found.groupby("language")["gram"]:
        for slots in _slots(grams.to_numpy(), size, hashes):
            planes[language // 8, slots] |= np.uint8(1 << language % 8)
    fill = [((planes[i // 8] >> i % 8) & 1).mean() for i in range(len(languages))]
    return LanguageFilters(languages, planes, hashes, np.array(fill) ** hashes)


def identify_languages(docs: DataFrame, learns: Column, max_rows: int = 40_000, keep=None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1: the language's part of all languages' shares).

    Filters are learned from rows for which ``learns`` holds and whose ``text``
    and ``lang`` are known, at most about ``max_rows`` of them, chosen by a hash
    of the text.  Predictions see whole texts and nothing else.  A null text,
    one without a letter, and any text when nothing could be learned, is
    ``und`` with score 0.  Texts that no filter knows get the first language
    with score 0.  Columns of ``docs`` named like the new ones are replaced.
    """
    known = docs.where(learns & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    share = min(1.0, max_rows / max(known.count(), 1))
    filters = fit_filters(known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1))

    def predict(piece: pa.RecordBatch) -> list[pa.Array]:
        texts = texts_of(piece.column("text"))
        letters = np.concatenate([[0], np.cumsum(_LETTER[texts.data])])
        written = letters[texts.offsets[1:]] > letters[texts.offsets[:-1]]
        for i in np.flatnonzero(~written & (np.diff(texts.offsets) > 0)):
            written[i] = any(map(str.isalpha, piece.column("text")[i].as_py()))
        if not filters.languages:
            written[:] = False
            return [pa.array([UNKNOWN] * texts.count), pa.array(np.zeros(texts.count))]
        shares = filters.shares(texts)
        best = shares.argmax(axis=1)
        score = shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-12)
        names = np.where(written, np.array(filters.languages, object)[best], UNKNOWN)
        return [pa.array(names, pa.string()), pa.array(np.where(written, score, 0.0))]

    return map_texts(docs, "lang_pred string, score double", predict, keep)
