"""Phrases whose words occur together more often than apart, per language.

Every run of words gets a Rabin-Karp fingerprint from prefix polynomials over
the hashes of its words.  Tasks send fingerprints with a count and a pointer to
one occurrence; equal ones meet by a shuffle.  Phrases of one more word are only
counted where both their shorter parts turned out frequent, which a bit table of
fixed size tells: once full it lets more through, but never loses a phrase.  Text
is read again for frequent phrases only, at their pointers, and must give the
same fingerprint there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from linesmith.llm.textbytes import LOWER, Texts, Words, mixed, pieces, release_memory, texts_of, words_of
from linesmith.operators.ordering import top_k_per_group
from linesmith.session import checkpoint

#: Bits of the table that marks frequent fingerprints, as a power of two: 16 MB.
TABLE_BITS = 27
#: Tasks add up this many fingerprints before they send them.
HELD = 1 << 21
#: Python gets few whole texts at once.
_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}

#: Bytes that end a phrase, and those inside words.
STOPS = np.zeros(256, dtype=bool)
STOPS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
INSIDE = ~STOPS
INSIDE[[0x20, 0x09]] = False

_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Where ranges of fingerprints begin that are added up by themselves.
_RANGES = np.arange(32, dtype=np.uint64) << np.uint64(59)
_FOUND = "key bigint, proof int, n bigint, doc bigint, at int"


class Phrases:
    """Words of some texts, and the fingerprints of all runs of them that no stop interrupts."""

    def __init__(self, texts: Texts, langs: np.ndarray):
        self.words: Words = words_of(texts, INSIDE)
        start, end = self.words.start, self.words.end
        self.text = self.words.text
        stops = np.concatenate([[0], np.cumsum(STOPS[texts.data])])
        #: How many stops or text borders lie before each word.
        self._part = stops[start] + self.text
        self._lang = langs[self.text]
        self._sums, self._back = [], []
        for base in _BASES:
            powers = np.full(len(start) + 1, base, np.uint64)
            powers[0] = 1
            powers = np.cumprod(powers, dtype=np.uint64)
            back = np.full(len(start) + 1, pow(base, -1, 1 << 64), np.uint64)
            back[0] = 1
            self._back.append(np.cumprod(back, dtype=np.uint64))
            self._sums.append(np.concatenate([[np.uint64(0)], np.cumsum(self.words.hashes * powers[:-1], dtype=np.uint64)]))

    def starts(self, size: int) -> np.ndarray:
        """Words that a phrase of ``size`` words starts at."""
        last = len(self._part) - size + 1
        return np.flatnonzero(self._part[: max(last, 0)] == self._part[size - 1 :]) if last > 0 else np.empty(0, np.int64)

    def fingerprints(self, first: np.ndarray, size: int, which: int = 0) -> np.ndarray:
        """Those of the phrases of ``size`` words from each word of ``first`` on, by one of two polynomials."""
        sums, back = self._sums[which], self._back[which]
        return mixed((sums[first + size] - sums[first]) * back[first] + self._lang[first] * _ODD + np.uint64(size))


def _lang_codes(column: pa.Array) -> np.ndarray:
    """A hash for each row's language."""
    langs = column.dictionary_encode()
    texts = texts_of(langs.dictionary)
    codes = [hash_of(texts.data[a:b]) for a, b in zip(texts.offsets[:-1], texts.offsets[1:])]
    return np.array(codes, np.uint64)[langs.indices.to_numpy()]


def hash_of(data: np.ndarray) -> int:
    """A 64-bit hash of a few bytes."""
    return reduce(lambda done, byte: (done * _BASES[0] + int(byte) + 1) % (1 << 64), data, len(data))


def _counted(piece: pa.RecordBatch, size: int, frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Fingerprints of ``size`` words with counts and pointers; ``frequent`` marks those of one word less.

    Along with single words comes the phrase of none, which every word has; it is at -1.
    """
    texts = texts_of(piece.column("text"))
    phrases = Phrases(texts, _lang_codes(piece.column("lang")))
    first = phrases.starts(size)
    if frequent is not None:
        shorter = [phrases.fingerprints(first + i, size - 1) >> np.uint64(64 - TABLE_BITS) for i in (0, 1)]
        first = first[np.logical_and(*(frequent[slot >> np.uint64(3)] >> (slot & np.uint64(7)) & 1 for slot in shorter))]
    for words in (0, 1) if size == 1 else (size,):
        key, one, n = np.unique(phrases.fingerprints(first, words), return_index=True, return_counts=True)
        word = first[one]
        text = phrases.text[word]
        at = phrases.words.start[word] - texts.offsets[text] if words else np.full(len(word), -1)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(key.view(np.int64)),
                pa.array(phrases.fingerprints(word, words, 1).astype(np.uint32).view(np.int32)),
                pa.array(n),
                piece.column("doc").take(pa.array(text)),
                pa.array(at.astype(np.int32)),
            ],
            ["key", "proof", "n", "doc", "at"],
        )


def _added(rows: list[pa.RecordBatch], ordered: bool = True) -> pa.RecordBatch:
    """``rows`` by fingerprint, equal ones added up; the first keeps its pointer.  ``ordered`` rows are so already."""
    table = pa.Table.from_batches(rows)
    key, proof, n = (table.column(c).to_numpy() for c in ("key", "proof", "n"))
    order = np.arange(len(key)) if ordered else np.argsort(key)
    key, proof = key[order], proof[order]
    first = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (proof[1:] != proof[:-1])))
    kept = table.take(pa.array(order[first])).set_column(2, "n", pa.array(np.add.reduceat(n[order], first)))
    return kept.combine_chunks().to_batches()[0]


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a task sends: counts of ``HELD`` rows at a time added up, one range of fingerprints after another to save memory."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        held += [] if batch is None else [batch]
        if sum(b.num_rows for b in held) > (0 if batch is None else HELD):
            edges = [[*np.searchsorted(b.column("key").to_numpy().view(np.uint64), _RANGES), b.num_rows] for b in held]
            for i in range(len(_RANGES)):
                rows = [b.slice(e[i], e[i + 1] - e[i]) for b, e in zip(held, edges) if e[i] < e[i + 1]]
                if rows:
                    yield _added(rows, ordered=False)
            held = []
            release_memory()


def _summed(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``least`` occurrences or more from batches sorted by fingerprint; an open sum goes on to the next batch."""
    held = None
    for batch in chain(batches, [None]):
        rows = [b for b in (held, batch) if b is not None and b.num_rows]
        if not rows:
            continue
        done = _added(rows)
        if batch is not None:
            held, done = done.slice(done.num_rows - 1), done.slice(0, done.num_rows - 1)
        yield done.filter(pa.array(done.column("n").to_numpy() >= least))


def _marked(frequent: DataFrame) -> np.ndarray:
    """The bit table of some fingerprints, put together by Spark."""
    slot = F.shiftrightunsigned("key", 64 - TABLE_BITS) + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    for part, bits in parts.collect():
        table[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``n`` of all phrases of 1 to ``longest`` words found ``least`` times or more.

    Words are as in ``find_collocations``.  The phrase of size 0 counts all words of the language.
    """
    known = isinstance(docs.schema["doc_id"].dataType, IntegralType)
    ident = F.col("doc_id").cast("bigint") if known else F.xxhash64("doc_id")
    rows = docs.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), "text",
        F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(ident).alias("doc"),
    )
    found, marked = [], None
    for size in range(1, longest + 1):

        def count(batches: Iterator[pa.RecordBatch], size: int = size, marked: np.ndarray | None = marked):
            return _combined(chain.from_iterable(_counted(p, size, marked) for p in pieces(batches, "text")))

        counted = rows.mapInArrow(count, _FOUND).repartition("key").sortWithinPartitions("key", "proof")
        frequent = checkpoint(counted.mapInArrow(lambda batches: _summed(batches, least), _FOUND), "fingerprints", _SETTINGS)
        found.append(frequent.withColumn("size", F.when(F.col("at") < 0, 0).otherwise(size)))
        if size < longest:
            marked = _marked(frequent)
    return _texts_of(reduce(DataFrame.unionByName, found), rows)


def _texts_of(found: DataFrame, rows: DataFrame) -> DataFrame:
    """The phrases that fingerprints point to, read from their documents and compared with the fingerprints."""
    wanted = found.groupBy("doc").agg(F.collect_list(F.struct("key", "proof", "n", "at", "size")).alias("wanted"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            texts = texts_of(piece.column("text"))
            phrases = Phrases(texts, _lang_codes(piece.column("lang")))
            lists = piece.column("wanted")
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            key, proof, n, at, size = (a.to_numpy() for a in lists.flatten().flatten())
            words, last = phrases.words, len(phrases.words.start) - size
            word = np.searchsorted(words.start, texts.offsets[text] + np.maximum(at, 0))
            same = word <= last
            for each in np.unique(size):
                of = np.flatnonzero(same & (size == each))
                prints = [phrases.fingerprints(word[of], each, i) for i in (0, 1)]
                same[of] = (prints[0].view(np.int64) == key[of]) & (prints[1].astype(np.uint32).view(np.int32) == proof[of])
            data = LOWER[texts.data].tobytes()
            spans = [
                b" ".join(data[words.start[w] : words.end[w]] for w in range(one, one + count)).decode()
                for one, count in zip(word[same].tolist(), size[same].tolist())
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("lang").take(pa.array(text[same])), pa.array(spans, pa.string()),
                    pa.array(size[same].astype(np.int32)), pa.array(n[same]),
                ],
                ["lang", "phrase", "size", "n"],
            )

    read_again = rows.join(wanted, "doc").mapInArrow(read, "lang string, phrase string, size int, n bigint")
    return read_again.dropDuplicates(["lang", "phrase"])


def _part(words: str, first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(words, first, count), " ")


def find_collocations(docs: DataFrame, longest: int = 3, least: int = 10, contained: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, by how much their parts belong together.

    A-Z are lower-cased.  Phrases never cross ``. , ; : ! ?`` or a line end;
    words end at blanks and tabs.  A phrase found ``a`` times, ``least`` at
    least, is cut where that gives the lowest score ``a * a / (l * r)``, in
    millionths and rounded down; ``l`` and ``r`` count its two parts.  Phrases
    inside a longer one that occurs at least ``contained`` percent as often are
    left out.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (all words of the language) and ``score``.

    A null ``lang`` is ``und``, a null ``text`` is empty.  Every row of ``docs``
    counts, repeated ones and those without an id too.  Phrases of equal score
    and count are ranked by their bytes.
    """
    counts = checkpoint(count_phrases(docs, longest, least), "phrases", _SETTINGS)
    several = counts.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), "size", F.split("phrase", " ").alias("words"))
    cuts = several.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "cut", _part("words", 1, F.col("cut")).alias("left"),
        _part("words", F.col("cut") + 1, F.col("size")).alias("right"),
    )
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    exact = {c: f"cast({c} as decimal(15, 0))" for c in "alr"}
    score = F.expr(f"{exact['a']} * {exact['a']} * cast(1000000 as decimal(7, 0)) div ({exact['l']} * {exact['r']})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    inner = several.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    inner = inner.groupBy("lang", _part("words", F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    alone = scored.join(inner, ["lang", "phrase"], "left").where(100 * F.coalesce("longer", F.lit(0)) < contained * F.col("a"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = top_k_per_group(alone.select("lang", "phrase", "a", "best.l", "best.r", "best.score"), ["lang"], order, top)
    words = counts.where("size = 0").select("lang", "n")
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")
