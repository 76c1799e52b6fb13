"""How far the sources of each language differ from one another in their words.

Texts are cut at white space into chunks, which tasks count by language and
source.  All counts of a chunk meet in one task, which takes the chunk apart into
its terms once for the whole corpus; the terms are then joined by a second
shuffle.  A row holds one chunk or term of one language with the counts of all
sources that have it, so hot sources and words only make numbers larger.

Whether a term has enough documents is told exactly without keeping lists of
them: up to two documents are named by the least and the greatest row number, and
beyond two it no longer matters which they are.

Shares are integers in billionths.  All arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linesmith.llm.textbytes import LOWER, SPACED, Texts, mixed, pieces, ranges, texts_of, words_of
from linesmith.session import checkpoint

#: Shares are counted in parts of this, three decimal digits at a time.
UNIT = 1_000_000_000
#: A term that this many documents of a language have is kept.
LEAST_DOCS = 3
#: The terms of a language are compared in blocks of about this many counts.
CELLS = 1 << 22
#: Tasks add up the counts of this many chunks before they send them.
MERGED = 1 << 20

#: Bytes of terms: A-Z, a-z and every character beyond ASCII.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[0x41:0x5B] = LETTERS[0x61:0x7B] = LETTERS[0x80:] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = "lang string, word string, sources array<bigint>, counts array<bigint>, docs bigint, low bigint, high bigint"
_NAMES = ["lang", "word", "sources", "counts", "docs", "low", "high"]


def _slices(texts: Texts, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The lower-cased bytes from each ``start`` to its ``end`` as strings."""
    size = end - start
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    data = LOWER[texts.data[ranges(start, size)]]
    strings = pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return strings.cast(pa.string())


def _first_of_runs(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before in any of ``columns``; the first row does."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _by_source(group: np.ndarray, groups: int, source: pa.Array, n: np.ndarray | None = None) -> list[pa.Array]:
    """The sources of each group and the sum of ``n`` (else the number of rows) for each of them."""
    source = source.dictionary_encode()
    width = max(len(source.dictionary), 1)
    key = group * width + source.indices.to_numpy()
    if n is None:
        key, sums = np.unique(key, return_counts=True)
    else:
        order = np.argsort(key)
        first = _first_of_runs(key[order])
        sums = np.add.reduceat(n[order], first) if len(first) else n
        key = key[order][first]
    offsets = pa.array(np.searchsorted(key, np.arange(groups + 1) * width).astype(np.int32))
    return [pa.ListArray.from_arrays(offsets, v) for v in (source.dictionary.take(pa.array(key % width)), pa.array(sums))]


def _documents(group: np.ndarray, groups: int, docs: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[pa.Array]:
    """Documents of each group, ``LEAST_DOCS`` at most, with the least and the greatest one if there are fewer."""
    enough = np.zeros(groups, bool)
    enough[group[docs >= LEAST_DOCS]] = True
    least, greatest = np.full(groups, np.iinfo(np.int64).max), np.zeros(groups, np.int64)
    np.minimum.at(least, group, low)
    np.maximum.at(greatest, group, high)
    for row in (low, high):
        enough[group[(row > least[group]) & (row < greatest[group])]] = True
    count = np.where(enough, LEAST_DOCS, 1 + (least < greatest))
    return [pa.array(count), *(pa.array(np.where(enough, 0, row)) for row in (least, greatest))]


def _count_chunks(piece: pa.RecordBatch) -> pa.RecordBatch:
    """The chunks of each language in some texts."""
    texts = texts_of(piece.column("text"))
    words = words_of(texts, SPACED)
    langs = piece.column("lang").dictionary_encode()
    text = words.text
    key = mixed(words.hashes + langs.indices.to_numpy().astype(np.uint64)[text] * _ODD)
    order = np.argsort(key, kind="stable")
    key, text = key[order], text[order]
    first = _first_of_runs(key)
    after = np.append(first[1:], len(key))[: len(first)]
    group = np.repeat(np.arange(len(first)), after - first)
    docs = np.bincount(group[_first_of_runs(key, text)], minlength=len(first))
    row = piece.column("row").to_numpy()
    known = docs < LEAST_DOCS
    word = order[first]
    return pa.RecordBatch.from_arrays(
        [
            piece.column("lang").take(pa.array(text[first])),
            _slices(texts, words.start[word], words.end[word]),
            *_by_source(group, len(word), piece.column("source").take(pa.array(text))),
            *map(pa.array, (np.minimum(docs, LEAST_DOCS), row[text[first]] * known, row[text[after - 1]] * known)),
        ],
        _NAMES,
    )


def _merged(rows: pa.Table) -> pa.Table:
    """``rows`` with those of the same language and word added up."""
    lang, word = (rows.column(c).combine_chunks().dictionary_encode().indices.to_numpy() for c in ("lang", "word"))
    _, known, group = np.unique(word.astype(np.int64) << 32 | lang, return_index=True, return_inverse=True)
    sources, counts = (rows.column(c).combine_chunks() for c in ("sources", "counts"))
    owner = np.repeat(group, sources.value_lengths().to_numpy())
    numbers = (rows.column(c).to_numpy() for c in ("docs", "low", "high"))
    first = rows.select(["lang", "word"]).take(pa.array(known))
    return pa.table(
        [
            *first.columns,
            *_by_source(owner, len(known), sources.flatten(), counts.flatten().to_numpy()),
            *_documents(group, len(known), *numbers),
        ],
        _NAMES,
    )


def _whole_words(batches: Iterator[pa.RecordBatch], rows: int = 50_000) -> Iterator[pa.Table]:
    """Tables of ``rows`` rows or more from batches sorted by ``word``; all rows of a word are in one of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            word = batch.column("word")
            start = pc.index(pc.equal(word, word[-1]), True).as_py()
            if start and sum(b.num_rows for b in held) + start >= rows:
                yield pa.Table.from_batches([*held, batch.slice(0, start)])
                held = []
                batch = batch.slice(start)
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of terms from counts of chunks; each distinct chunk is taken apart once."""
    for rows in _whole_words(batches):
        chunk = rows.column("word").combine_chunks().dictionary_encode()
        texts = texts_of(chunk.dictionary)
        terms = words_of(texts, LETTERS)
        each = np.diff(terms.bounds)[chunk.indices.to_numpy()]
        term = ranges(terms.bounds[:-1][chunk.indices.to_numpy()], each)
        found = rows.take(pa.array(np.repeat(np.arange(rows.num_rows), each)))
        words = _slices(texts, terms.start, terms.end).take(pa.array(term))
        yield from _merged(found.set_column(1, "word", words)).to_batches()


def _join_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of whole terms, those with too few documents left out."""
    for rows in _whole_words(batches):
        terms = _merged(rows)
        yield from terms.filter(pc.greater_equal(terms.column("docs"), LEAST_DOCS)).to_batches()


def count_terms(docs: DataFrame) -> DataFrame:
    """Terms that ``LEAST_DOCS`` documents of their language have, with the sources (hashed) and their counts."""
    rows = docs.select(
        F.coalesce("lang", F.lit("")).alias("lang"), F.xxhash64(F.coalesce("source", F.lit(""))).alias("source"),
        "text", F.monotonically_increasing_id().alias("row"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for piece in pieces(batches, "text", 4 << 20):
            held.append(_count_chunks(piece))
            if sum(b.num_rows for b in held) > MERGED:
                yield from _merged(pa.Table.from_batches(held)).to_batches()
                held = []
        if held:
            yield from _merged(pa.Table.from_batches(held)).to_batches()

    chunks = rows.mapInArrow(run, _COUNTS).repartition("word").sortWithinPartitions("word")
    terms = chunks.mapInArrow(_split_chunks, _COUNTS).repartition("word").sortWithinPartitions("word")
    return terms.mapInArrow(_join_terms, _COUNTS).select("lang", F.col("word").alias("term"), "sources", "counts")


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """One more than the shares of ``counts`` plus one in ``totals``, in parts of ``UNIT``, rounded down."""
    share, rest = np.zeros(np.broadcast_shapes(counts.shape, totals.shape), np.int64), counts + 1
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // totals
        rest = rest % totals
    return share + 1


def _gaps(terms: pa.Table, groups: pa.Table, top_terms: int) -> pa.Table:
    """Gaps between all sources summed over a block of terms, and the ``top_terms`` of each source in it."""
    names, kept = groups.column("source").to_pylist(), groups.column("kept")[0].as_py()
    code = groups.column("key").to_numpy()
    by_code = np.argsort(code)
    terms = terms.sort_by("term")
    sources, counts = (terms.column(c).combine_chunks() for c in ("sources", "counts"))
    source = by_code[np.searchsorted(code[by_code], sources.flatten().to_numpy())]
    n = np.zeros((len(names), terms.num_rows), np.int64)
    n[source, np.repeat(np.arange(terms.num_rows), sources.value_lengths().to_numpy())] = counts.flatten().to_numpy()
    share = _shares(n, np.maximum(groups.column("total").to_numpy() + kept, 1)[:, None])
    total = groups.column("total_lang").to_numpy()[:1]
    whole = _shares(n.sum(axis=0), np.maximum(total + kept, 1))
    found = []
    for i, name in enumerate(names):
        value = ((share[i] - share) ** 2 // share).sum(axis=1)
        found += [(name, "pair", other, int(v)) for other, v in zip(names, value) if other != name]
        over = np.flatnonzero((n[i] > 0) & (share[i] > whole))
        value = (share[i, over] - whole[over]) ** 2 // whole[over]
        best = np.argsort(-value, kind="stable")[:top_terms]
        items = terms.column("term").take(pa.array(over[best])).to_pylist()
        found += [(name, "term", item, int(v)) for item, v in zip(items, value[best])]
    columns = list(zip(*found)) or [(), (), (), ()]
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64()]
    lang = pa.array([groups.column("lang")[0].as_py()] * len(found), pa.string())
    return pa.table([lang, *map(pa.array, columns, kinds)], ["lang", "source", "part", "item", "value"])


def compare_sources(docs: DataFrame, top_terms: int = 200) -> DataFrame:
    """How the sources of each language differ: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A document's terms are its longest runs of letters, A-Z lower-cased; each
    language keeps those in at least ``LEAST_DOCS`` of its documents.  With
    counts smoothed by one, every kept term has a share ``p`` in each source and
    ``q`` in what it is compared with, and their gap is ``(p - q)**2 / q``,
    rounded down.  Part ``pair`` compares a source with each other one of its
    language, gaps summed over all kept terms; part ``term`` lists the
    ``top_terms`` terms that are most over-represented against the language.
    Items of equal value are ranked by their bytes.

    A null ``text``, ``lang`` or ``source`` is an empty one.  Each row of
    ``docs`` is a document, repeated ones too.  Sources without terms are
    compared like all others.  An empty table has no result.  The memory of a
    task grows with the square of the number of sources that one language has,
    as the result does.
    """
    terms = checkpoint(count_terms(docs), "term-counts")
    group = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]
    groups = docs.select(*group).distinct().withColumn("key", F.xxhash64("source"))
    totals = terms.select("lang", F.inline(F.arrays_zip(F.col("sources").alias("key"), F.col("counts").alias("n"))))
    totals = totals.groupBy("lang", "key").agg(F.sum("n").alias("total"))
    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
    groups = groups.join(totals, ["lang", "key"], "left").join(kept, "lang", "left").fillna(0, ["total", "kept"])
    of_lang = Window.partitionBy("lang")
    blocks = F.ceil(F.col("kept") * F.count(F.lit(1)).over(of_lang) / CELLS)
    groups = checkpoint(
        groups.withColumns({"total_lang": F.sum("total").over(of_lang), "blocks": F.greatest(blocks, F.lit(1))}), "sources"
    )
    blocks = groups.select("lang", "blocks").distinct()
    left = terms.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks"))).drop("blocks")
    right = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    found = left.groupBy("lang", "block").cogroup(right.groupBy("lang", "block")).applyInArrow(
        lambda terms, groups: _gaps(terms, groups, top_terms), "lang string, source string, part string, item string, value bigint"
    )
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = summed.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
