"""Text probabilities by deleted interpolation of word n-grams.

A word's probability after the two words before it mixes the maximum-likelihood
estimates of all context lengths, down to a uniform one.  How much a longer
context counts depends on how often it was seen: contexts are put into
frequency buckets, and each bucket's weight is learned by
expectation-maximisation on counts that were held out of the estimates.

N-grams meet once for the whole corpus: each piece of text sends its distinct
ones with partial counts to the tasks that own them, and gets the corpus counts
back in the same order.  No n-gram is left out, however rare.  Keys have as many
bits as the corpus needs, and a piece's texts travel compressed, as these two
make up most of what is stored on the way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from linesmith.llm.textbytes import LOWER, PIECE_BYTES, SPACED, Texts, mixed, pieces, ranges, release_memory, texts_of, words_of
from linesmith.session import checkpoint

#: Longest n-gram in words.
ORDER = 3
#: Frequency buckets of contexts: 0 for those never seen, then one for each power of two.
BUCKETS = 66
_PIECE = 8 << 20
#: What was shuffled leaves the disks once its result is stored, and Python gets few whole texts at once.
_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
}
#: Tokens whose probabilities are worked out at once.
_SLICE = 1 << 17
#: Bytes of text whose n-grams one task counts, on average.
_OWNED = 8 << 20
_START, _END, _ODD = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F), np.uint64(0x9E3779B97F4A7C15)


def _compressed(data: np.ndarray) -> bytes:
    """Bytes after their number."""
    return data.size.to_bytes(8, "little") + pa.Codec("zstd", compression_level=3).compress(data.tobytes(), asbytes=True)


def _restored(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(memoryview(data)[8:], size, "zstd"), np.uint8)


def _packed(values: np.ndarray) -> bytes:
    """Integers as compressed planes of equal-weight bytes, as many as the largest needs."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + _compressed(planes.T)


def _unpacked(data: bytes) -> np.ndarray:
    planes = _restored(data[1:]).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, : data[0]] = planes.T
    return out.view("<u8").ravel()


def _joined(parts: list[bytes]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *map(_unpacked, parts)])


def key_bits(size: int) -> int:
    """Bits of the keys of n-grams in ``size`` bytes of text.

    Fewer than one n-gram in a million shares its key with another one, and
    words, of which there are far fewer, practically never do.
    """
    return min(64, max(48, size.bit_length() + 20))


def _hashed(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and the tokens of each text, found in some texts at a time to save memory."""
    data, offsets = texts
    edges = np.searchsorted(offsets, np.arange(0, len(data), PIECE_BYTES))
    edges = np.unique([0, *edges, texts.count])
    found = [words_of(Texts(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]), SPACED) for a, b in zip(edges, edges[1:])]
    return np.concatenate([w.hashes for w in found]), np.concatenate([np.diff(w.bounds) + 1 for w in found])


def _each_length(hashes: np.ndarray, sizes: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The rows of ``word_grams``, one at a time to save memory."""
    first = np.cumsum(sizes + ORDER - 1) - sizes
    line = np.full(int(sizes.sum()) + (ORDER - 1) * len(sizes), _START)
    line[ranges(first, sizes - 1)] = hashes
    line[first + sizes - 1] = _END
    at = ranges(first, sizes)
    key = np.zeros(len(at), np.uint64)
    for back in range(ORDER):
        key = mixed(key * _ODD + line[at - back])
        yield key >> np.uint64(64 - bits) & ~np.uint64(3) | np.uint64(back + 1)


def word_grams(hashes: np.ndarray, sizes: np.ndarray, bits: int = 64) -> np.ndarray:
    """Keys of the n-grams that end at each word of each text and at the text's end; one row for each length.

    ``sizes`` has the tokens of each text: its words and its end.  Before a text
    there are only starts.  Keys have ``bits`` bits, the two lowest are the length.
    """
    return np.stack(list(_each_length(hashes, sizes, bits)))


def ranked(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of some keys of ``bits`` bits, ascending, and the place of each key among them.

    Sorting values is several times as fast as sorting indices.  The highest
    bits of each key are therefore sorted together with its index.
    """
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    order = keys << np.uint64(64 - bits)
    order &= ~low
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order &= low
    order = order.view(np.int64)
    line = keys[order]
    if (line[1:] < line[:-1]).any():  # keys that differ in their lowest bits only
        again = np.argsort(line, kind="stable")
        order, line = order[again], line[again]
    new = np.ones(len(keys), bool)
    new[1:] = line[1:] != line[:-1]
    line, places = line[new], np.empty(len(keys), np.int32)
    places[order] = np.cumsum(new, dtype=np.int32) - 1
    return line, places


def _merged(parts: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The keys of all lengths in ascending order, and which of them each length has."""
    keys = np.concatenate(parts)
    keys.sort()
    length = (keys & np.uint64(3)).astype(np.uint8)
    return keys, [length == n + 1 for n in range(ORDER)]


def _slices(sizes: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A piece's texts and the counts of their n-grams, some texts at a time to save memory."""
    after = np.cumsum(sizes)
    edges = np.unique([0, *np.searchsorted(after, np.arange(0, len(counts[0]), _SLICE)), len(sizes)])
    for a, b in zip(edges, edges[1:]):
        yield sizes[a:b], counts[:, after[a] - sizes[a] : after[b - 1]]


def estimates(counts: np.ndarray, sizes: np.ndarray, tokens: int, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Share of each n-gram after its context, and the context's frequency bucket, from the counts of n-grams.

    A context was seen as often as the shorter n-gram that it is; the starts
    before a text were seen once for each of ``texts``.
    """
    contexts = np.empty_like(counts)
    contexts[0] = tokens
    contexts[1:, 1:] = counts[:-1, :-1]
    contexts[1:, np.cumsum(sizes) - sizes] = texts
    known = np.maximum(contexts, 1)
    return counts / known, np.where(contexts > 0, np.log2(known).astype(int) + 1, 0)


def chances(share: np.ndarray, bucket: np.ndarray, weights: np.ndarray, words: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each length, what its own estimate and what the shorter ones add to each token's probability.

    Below single words all ``words`` known ones and the event of any other are equally likely.
    """
    own, lower = [], []
    chance = np.full(share.shape[1], 1 / (words + 1))
    for n in range(ORDER):
        weight = weights[n][bucket[n]]
        own.append(weight * share[n])
        lower.append((1 - weight) * chance)
        chance = own[n] + lower[n]
    return own, lower


def expected_uses(share: np.ndarray, bucket: np.ndarray, weights: np.ndarray, words: int) -> np.ndarray:
    """For each length and bucket, how many tokens got as far down as it and how many of them it explains."""
    own, lower = chances(share, bucket, weights, words)
    out, reach = np.zeros((2, ORDER, BUCKETS)), np.ones(share.shape[1])
    for n in range(ORDER - 1, -1, -1):
        taken = reach * own[n] / (own[n] + lower[n])
        out[0, n] = np.bincount(bucket[n], reach, BUCKETS)
        out[1, n] = np.bincount(bucket[n], taken, BUCKETS)
        reach = reach - taken
    return out


def fit_weights(seen: DataFrame, tokens: int, texts: int, words: int, rounds: int = 20) -> np.ndarray:
    """Weight of each length's estimate for each frequency bucket, learned on all held-out tokens.

    A bucket without held-out tokens keeps the weight it starts with; contexts
    that were never seen have none.
    """
    weights = np.full((ORDER, BUCKETS), 0.5)
    weights[:, 0] = 0

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, ORDER, BUCKETS))
        for batch in batches:
            for sizes, counts in zip(*(batch.column(c).to_pylist() for c in ("held_sizes", "others"))):
                sizes = _unpacked(sizes).astype(np.int64)
                for part, seen_there in _slices(sizes, _unpacked(counts).reshape(ORDER, -1)):
                    total += expected_uses(*estimates(seen_there, part, tokens, texts), weights, words)
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    held = seen.where("n_held > 0").select("held_sizes", "others")
    for _ in range(rounds):
        parts = held.mapInArrow(add_up, "sums binary").collect()
        tried, used = sum((np.frombuffer(r["sums"]) for r in parts), np.zeros(weights.size * 2)).reshape(2, ORDER, BUCKETS)
        known = tried > 0
        known[:, 0] = False
        before = weights.copy()
        weights[known] = np.clip(used[known] / tried[known], 1e-6, 1 - 1e-6)
        if (np.abs(weights - before) * tried).sum() <= 1e-3 * tried[-1].sum():
            break
    return weights


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of up to ``_PIECE`` bytes, or as they came where they are larger."""
    held, size = [], 0
    for batch in batches:
        if held and size + batch.nbytes > _PIECE:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
        held.append(batch)
        size += batch.nbytes
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _send_grams(owners: int, bits: int, kind: pa.DataType):
    """Rows for each piece of text: one with its texts, and one for each owner of some of its n-grams."""
    blobs = ("flags", "lengths", "texts", "grams", "learned", "held")
    schema = pa.schema(
        [("piece", pa.int64()), ("owner", pa.int64()), ("doc_id", pa.list_(kind)), *((c, pa.binary()) for c in blobs)]
    )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for number, piece in enumerate(pieces(_gathered(batches), "text", _PIECE), part):
            texts = texts_of(piece.column("text"))
            hashes, sizes = _hashed(texts)
            learns, holds = (piece.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("learns", "holds"))
            holds = holds * learns
            parts, times = [], []
            for keys in _each_length(hashes, sizes, bits):
                own, of = ranked(keys, bits)
                parts.append(own)
                times.append([np.bincount(of[np.repeat(x > 0, sizes)], minlength=len(own)).astype(np.uint32) for x in (learns, holds)])
            del keys, own, of, hashes
            grams, places = _merged(parts)
            learned, held = np.empty((2, len(grams)), np.uint32)
            for place, (all_, kept_back) in zip(places, times):
                learned[place], held[place] = all_, kept_back
            del parts, times, places, place, all_, kept_back
            release_memory()
            rows = [
                {
                    "piece": number,
                    "owner": number % owners,
                    "doc_id": piece.column("doc_id").to_pylist(),
                    "flags": (learns + holds).astype(np.uint8).tobytes(),
                    "lengths": _packed(np.diff(texts.offsets)),
                    "texts": _compressed(LOWER[texts.data]),
                }
            ]
            owner = ((grams >> np.uint64(bits - 32)) * np.uint64(owners)) >> np.uint64(32)
            edges = np.searchsorted(owner, np.arange(owners + 1))
            for i in np.flatnonzero(np.diff(edges)):
                own = slice(edges[i], edges[i + 1])
                rows.append(
                    {
                        "piece": number,
                        "owner": int(i),
                        "grams": _packed(np.diff(grams[own], prepend=np.uint64(0))),
                        "learned": _packed(learned[own]),
                        "held": _packed(held[own]),
                    }
                )
            del grams, learned, held, owner, texts
            out = pa.RecordBatch.from_pylist(rows, schema)
            del rows
            release_memory()
            yield out

    return send


def _count_grams(table: pa.Table, bits: int) -> pa.Table:
    """The rows of one owner with the counts of the whole corpus in place of each piece's.

    The first row also has how many distinct words were learned, and how many without the held-out texts.
    """
    sent = [x if x is None else np.cumsum(_unpacked(x), dtype=np.uint64) for x in table.column("grams").to_pylist()]
    edges = np.cumsum([0, *(0 if x is None else len(x) for x in sent)])
    keys, sent = np.concatenate([np.empty(0, np.uint64), *(x for x in sent if x is not None)]), [x is not None for x in sent]
    grams, of = ranked(keys, bits)
    del keys
    totals = []
    for name in ("learned", "held"):
        counts = _joined([x for x in table.column(name).to_pylist() if x is not None])
        totals.append(np.bincount(of, counts, len(grams)).astype(np.uint64))
        del counts
        back = [_packed(totals[-1][of[a:b]]) if x else None for x, a, b in zip(sent, edges, edges[1:])]
        table = table.set_column(table.column_names.index(name), name, pa.array(back, pa.binary()))
    word = grams & np.uint64(3) == 1
    for name, counts in (("n_words", totals[0]), ("n_others", totals[0] - totals[1])):
        first = np.zeros(table.num_rows, np.int64)
        first[0] = np.count_nonzero(counts[word])
        table = table.append_column(name, pa.array(first))
    del grams, of, totals, counts, word, back
    release_memory()
    return table.drop_columns(["grams"])


def _line_up(table: pa.Table, bits: int) -> pa.Table:
    """One row for a piece: the corpus counts of the n-grams that end at each of its tokens."""
    table = table.sort_by("owner")
    head = next(r for r in table.select(["flags", "lengths", "texts"]).to_pylist() if r["texts"] is not None)
    offsets = np.concatenate([[0], np.cumsum(_unpacked(head["lengths"]).astype(np.int64))])
    hashes, sizes = _hashed(Texts(_restored(head["texts"]), offsets))
    flags = np.frombuffer(head["flags"], np.uint8)
    held = flags == 2
    parts, of = zip(*(ranked(keys, bits) for keys in _each_length(hashes, sizes, bits)))
    del hashes
    _, places = _merged(parts)
    del parts
    learned, kept_back = (_joined([x for x in table.column(c).to_pylist() if x is not None]) for c in ("learned", "held"))
    tokens, tested = len(of[0]), np.repeat(held, sizes)
    counts, others = np.empty((ORDER, tokens), np.uint64), np.empty((ORDER, np.count_nonzero(tested)), np.uint64)
    for n, place in enumerate(places):
        counts[n] = learned[place][of[n]]
        others[n] = counts[n][tested] - kept_back[place][of[n][tested]]
    del learned, kept_back, of, places, place
    release_memory()
    return pa.table(
        {
            "doc_id": table.column("doc_id").filter(table.column("doc_id").is_valid()),
            "sizes": [_packed(sizes)],
            "counts": [_packed(counts.ravel())],
            "n_learned": [int(sizes[flags > 0].sum())],
            "n_held": [int(sizes[held].sum())],
            "held_sizes": [_packed(sizes[held])],
            "others": [_packed(others.ravel())],
            "n_words": [sum(table.column("n_words").to_pylist())],
            "n_others": [sum(table.column("n_others").to_pylist())],
        }
    )


def score_texts(docs: DataFrame, learns: Column, holds: Column, owners: int | None = None) -> DataFrame:
    """The log10 probability of every whole text of ``docs``, by itself and under a plain word model.

    Words end at ASCII white space, with A-Z lower-cased; the end of a text is a
    token too.  Rows for which ``learns`` holds are learned from; those of them
    for which ``holds`` holds are held out to learn the weights.  Returns for
    each row ``doc_id``, ``n_tokens``, ``n_known`` (tokens that were learned),
    ``train_tokens``, ``base_score`` (add-one word frequencies) and ``score``.
    In both scores, all words that were not learned are one event.
    Null and empty texts are an end alone.  Nothing needs to be learned: every
    word is then unknown.
    """
    kind = docs.schema["doc_id"].dataType
    rows = docs.select("doc_id", "text", F.coalesce(learns, F.lit(False)).alias("learns"), F.coalesce(holds, F.lit(False)).alias("holds"))
    texts, held_texts, size = rows.agg(
        F.count_if("learns"), F.count_if(F.col("learns") & F.col("holds")), F.sum(F.octet_length("text"))
    ).first()
    owners, bits = owners or max(16, (size or 0) // _OWNED), key_bits(size or 0)
    ids = f"doc_id array<{kind.simpleString()}>"
    head = f"piece bigint, owner bigint, {ids}, flags binary, lengths binary, texts binary"
    sent = rows.mapInArrow(_send_grams(owners, bits, to_arrow_type(kind)), f"{head}, grams binary, learned binary, held binary")
    counted = sent.groupBy("owner").applyInArrow(
        lambda table: _count_grams(table, bits), f"{head}, learned binary, held binary, n_words bigint, n_others bigint"
    )
    counted = checkpoint(counted, "counted", _SETTINGS)
    lined_up = counted.groupBy("piece").applyInArrow(
        lambda table: _line_up(table, bits),
        f"{ids}, sizes binary, counts binary, n_learned bigint, n_held bigint, held_sizes binary, others binary, n_words bigint, n_others bigint",
    )
    seen = checkpoint(lined_up, "seen", _SETTINGS)
    totals = seen.agg(*(F.sum(c) for c in ("n_learned", "n_held", "n_words", "n_others"))).first()
    tokens, held_tokens, words, other_words = (x or 0 for x in totals)
    weights = fit_weights(seen, tokens - held_tokens, texts - held_texts, other_words)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sizes, counts = (_unpacked(batch.column(c)[row].as_py()) for c in ("sizes", "counts"))
                ids, done = batch.column("doc_id")[row].values, 0
                for part, seen_there in _slices(sizes.astype(np.int64), counts.reshape(ORDER, -1)):
                    own, lower = chances(*estimates(seen_there, part, tokens, texts), weights, words)
                    first = np.cumsum(part) - part
                    base = np.log10((seen_there[0] + 1.0) / (tokens + words + 1))
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": ids.slice(done, len(part)),
                            "n_tokens": part,
                            "n_known": np.add.reduceat((seen_there[0] > 0).astype(np.int64), first),
                            "train_tokens": np.full(len(part), tokens),
                            "base_score": np.add.reduceat(base, first),
                            "score": np.add.reduceat(np.log10(own[-1] + lower[-1]), first),
                        }
                    )
                    done += len(part)

    return seen.select("doc_id", "sizes", "counts").mapInArrow(
        score,
        f"doc_id {kind.simpleString()}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )
