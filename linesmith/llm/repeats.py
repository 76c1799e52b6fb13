"""Long passages that occur more than once in a corpus, found by sorting suffixes.

Sorting every suffix of a large corpus would copy each byte hundreds of times.
Equal strings pick equal anchors, though: the least hash among the short runs
inside them.  So the starts that share an anchor form one stretch, stretches are
counted by their hashes first, and only those whose anchor also occurs in other
surroundings are sent, once each, to the task that owns the anchor.  There the
suffixes are grouped by eight bytes at a time: each step sorts the groups that
are left by their next bytes and drops suffixes that are alone.  Past a shallow
depth, groups whose next bytes all agree are not sorted again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.llm.textbytes import RollingHash, Texts, pieces, ranges, texts_of
from linesmith.session import checkpoint

#: Bytes of the runs whose least hash is the anchor.
ANCHOR = 64
#: Bytes after which groups are sorted only where their members differ.
SHALLOW = 16
_GROUP_BYTES = 4 << 20
_HIGH = np.uint64(0xFFFFFFFF << 32)


class Stretches(NamedTuple):
    """Runs of starts that share an anchor: the first start, how many, and hashes of the anchor and the whole run."""

    first: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    code: np.ndarray


def stretches(texts: Texts, width: int) -> Stretches:
    """All starts of ``width`` bytes inside each text, by their anchors."""
    size = np.diff(texts.offsets)
    starts = ranges(texts.offsets[:-1], np.maximum(size - width + 1, 0))
    if not len(starts):
        none = np.empty(0, np.int64)
        return Stretches(none, none, none.astype(np.uint64), none.astype(np.uint64))
    rolling, span = RollingHash(texts.data), width - ANCHOR + 1
    place = np.arange(len(texts.data) - ANCHOR + 1)
    hashes = rolling.of(place, place + ANCHOR)
    ranked = np.full(-(-len(place) // span) * span, np.uint64(2**64 - 1))
    ranked[: len(place)] = (hashes & _HIGH) | place.astype(np.uint64)
    blocks = ranked.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[starts], ahead[starts + span - 1]) & ~_HIGH).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)])
    first, count = starts[new], np.diff(np.append(new, len(starts)))
    code = rolling.of(first, first + count + width - 1) ^ (anchor[new] - first).astype(np.uint64)
    return Stretches(first, count, hashes[anchor[new]], code)


def repeated_starts(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Whether the ``width`` bytes at each of ``starts`` are also at another one of them."""
    out = np.zeros(len(starts), bool)
    words = np.ndarray(max(len(data) - 7, 0), ">u8", np.ascontiguousarray(data), strides=(1,))
    item, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in [*range(0, width - 7, 8), *([width - 8] if width % 8 else [])]:
        if not len(item):
            return out
        word = words[starts[item] + depth].astype(np.uint64)
        edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        if depth >= SHALLOW:
            splits = np.minimum.reduceat(word, edges) != np.maximum.reduceat(word, edges)
            if not splits.any():
                continue
            moves = np.flatnonzero(np.repeat(splits, np.diff(np.append(edges, len(item)))))
        else:
            moves = np.arange(len(item))
        order = moves[np.lexsort((word[moves], group[moves]))]
        item[moves], word[moves] = item[order], word[order]
        new = np.r_[True, (group[1:] != group[:-1]) | (word[1:] != word[:-1])]
        group = np.cumsum(new)
        alone = new & np.append(new[1:], True)
        item, group = item[~alone], group[~alone]
    out[item] = True
    return out


def _rows_by_owner(owner: np.ndarray, owners: int) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(owner, kind="stable")
    edges = np.searchsorted(owner[order], np.arange(owners + 1))
    for i in np.flatnonzero(np.diff(edges)):
        yield int(i), order[edges[i] : edges[i + 1]]


def _numbers(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x is not None), kind)


def _announce(owners: int, width: int):
    """What stretches there are: for each owner, their anchors and hashes, the group of documents and how many."""

    def announce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            texts = texts_of(piece.column("text"))
            found = stretches(texts, width)
            text = np.searchsorted(texts.offsets, found.first, "right") - 1
            group = piece.column("part").to_numpy()[text]
            order = np.lexsort((group, found.code))
            code, group, anchor = found.code[order], group[order], found.anchor[order]
            new = np.flatnonzero(np.r_[True, (code[1:] != code[:-1]) | (group[1:] != group[:-1])][: len(code)])
            many = np.diff(np.append(new, len(code)))
            code, group, anchor = code[new], group[new], anchor[new]
            rows = [
                (i, anchor[at].tobytes(), code[at].tobytes(), group[at].astype("<i4").tobytes(), many[at].astype("<i4").tobytes())
                for i, at in _rows_by_owner((anchor % np.uint64(owners)).astype(np.int64), owners)
            ]
            if rows:
                names = ["owner", "anchors", "codes", "parts", "counts"]
                types = [pa.int64(), *[pa.binary()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return announce


def _answer(table: pa.Table) -> pa.Table:
    """Tells each group which of its stretches are repeated (bit 1) and which to send for sorting (bit 2)."""
    anchor, code = _numbers(table.column("anchors"), "<u8"), _numbers(table.column("codes"), "<u8")
    part, count = _numbers(table.column("parts"), "<i4"), _numbers(table.column("counts"), "<i4")
    order = np.lexsort((part, code, anchor))
    anchor, code, part, count = anchor[order], code[order], part[order], count[order]
    first = np.r_[True, (code[1:] != code[:-1]) | (anchor[1:] != anchor[:-1])]
    of_code = np.cumsum(first) - 1
    repeated = np.bincount(of_code, count)[of_code] > 1
    of_anchor = np.cumsum(np.r_[True, anchor[1:] != anchor[:-1]]) - 1
    varied = np.bincount(of_anchor, first)[of_anchor] > 1
    sends = part == part[np.flatnonzero(first)][of_code]
    flags = repeated.astype(np.uint8) | ((varied & sends).astype(np.uint8) << 1)
    at = np.flatnonzero(flags)
    at = at[np.argsort(part[at], kind="stable")]
    edges = np.flatnonzero(np.r_[True, part[at][1:] != part[at][:-1]][: len(at)])
    parts = [at[a:b] for a, b in zip(edges, np.append(edges[1:], len(at)))]
    return pa.table(
        {
            "part": pa.array([int(part[p[0]]) for p in parts], pa.int64()),
            "codes": pa.array([code[p].tobytes() for p in parts], pa.binary()),
            "flags": pa.array([flags[p].tobytes() for p in parts], pa.binary()),
        }
    )


def _known(table: pa.Table, codes: np.ndarray) -> np.ndarray:
    """Flags of each stretch from what its anchor's owner answered; 0 if it was not named."""
    told, flags = _numbers(table.column("codes"), "<u8"), _numbers(table.column("flags"), "u1")
    if not len(told):
        return np.zeros(len(codes), np.uint8)
    order = np.argsort(told)
    at = np.minimum(np.searchsorted(told, codes, sorter=order), len(told) - 1)
    return np.where(told[order][at] == codes, flags[order][at], 0)


def _documents(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """The documents among the rows of one group, in pieces."""
    return pieces(table.filter(table.column("codes").is_null()).combine_chunks().to_batches(), "text")


def _send(owners: int, width: int):
    """The bytes of stretches that have to be sorted, each once, to the owners of their anchors."""

    def send(table: pa.Table) -> pa.Table:
        rows, sent = [], np.empty(0, np.uint64)
        for piece in _documents(table):
            texts = texts_of(piece.column("text"))
            found = stretches(texts, width)
            wanted = np.flatnonzero((_known(table, found.code) > 1) & ~np.isin(found.code, sent))
            wanted = wanted[np.unique(found.code[wanted], return_index=True)[1]]
            sent = np.append(sent, found.code[wanted])
            for i, at in _rows_by_owner((found.anchor[wanted] % np.uint64(owners)).astype(np.int64), owners):
                at = wanted[at]
                data = texts.data[ranges(found.first[at], found.count[at] + width - 1)]
                rows.append((i, table.column("part")[0].as_py(), found.code[at].tobytes(), found.count[at].astype("<i4").tobytes(), data.tobytes()))
        names = ["owner", "part", "codes", "counts", "data"]
        types = [pa.int64(), pa.int64(), *[pa.binary()] * 3]
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, types)], names)

    return send


def _sort(width: int):
    """Finds the starts of each sent stretch whose bytes occur elsewhere among those of one owner."""

    def sort(table: pa.Table) -> pa.Table:
        counts = [np.frombuffer(x, "<i4").astype(np.int64) for x in table.column("counts").to_pylist()]
        count = np.concatenate(counts)
        size = count + width - 1
        starts = ranges(np.cumsum(size) - size, count)
        repeated = repeated_starts(_numbers(table.column("data"), "u1"), starts, width)
        edges = np.cumsum([0, *(int(c.sum()) for c in counts)])
        hits = [np.packbits(repeated[a:b]).tobytes() for a, b in zip(edges, edges[1:])]
        return table.select(["part", "codes", "counts"]).append_column("hits", pa.array(hits, pa.binary()))

    return sort


def _cut(width: int):
    """The bytes of each document of one group that no repeated start covers."""

    def cut(table: pa.Table) -> pa.Table:
        answers = table.filter(table.column("hits").is_null())
        codes, firsts, counts, hits, base = [np.empty(0, np.uint64)], [np.empty(0, int)], [np.empty(0, int)], [np.empty(0, np.uint8)], 0
        sorted_ = table.filter(table.column("hits").is_valid())
        for code, count, hit in zip(*(sorted_.column(c).to_pylist() for c in ("codes", "counts", "hits"))):
            count = np.frombuffer(count, "<i4").astype(np.int64)
            codes.append(np.frombuffer(code, "<u8"))
            counts.append(count)
            firsts.append(base + np.cumsum(count) - count)
            hits.append(np.unpackbits(np.frombuffer(hit, np.uint8), count=int(count.sum())))
            base += int(count.sum())
        codes, firsts, hits = np.concatenate(codes), np.concatenate(firsts), np.concatenate(hits)
        order = np.argsort(codes)
        out = []
        for piece in _documents(answers):
            texts = texts_of(piece.column("text"))
            found = stretches(texts, width)
            whole = (_known(answers, found.code) & 1).astype(bool)
            starts = [ranges(found.first[whole], found.count[whole])]
            if len(codes):
                at = order[np.minimum(np.searchsorted(codes, found.code, sorter=order), len(codes) - 1)]
                some = ~whole & (codes[at] == found.code)
                own = ranges(found.first[some], found.count[some])
                starts.append(own[hits[ranges(firsts[at[some]], found.count[some])] == 1])
            edges = np.zeros(len(texts.data) + 1, np.int64)
            for s in starts:
                edges[s] += 1
                edges[s + width] -= 1
            out.append(_kept(piece.column("doc_id"), texts, np.cumsum(edges[:-1]) > 0))
        return pa.concat_tables(out) if out else _kept(table.column("doc_id").slice(0, 0), texts_of(pa.array([], pa.string())), np.zeros(0, bool))

    return cut


def _kept(ids: pa.Array, texts: Texts, gone: np.ndarray) -> pa.Table:
    """Sizes, spans and remaining bytes of each text when the bytes in ``gone`` are removed."""
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    inner = texts.offsets[texts.offsets < len(gone)]
    opens[inner] = gone[inner]
    sums = [np.concatenate([[0], np.cumsum(x)]) for x in (gone, opens)]
    removed, spans = (s[texts.offsets[1:]] - s[texts.offsets[:-1]] for s in sums)
    size = np.diff(texts.offsets)
    ends = np.concatenate([[0], np.cumsum(size - removed)])
    rest = texts.data[~gone].tobytes()
    return pa.table(
        {
            "doc_id": ids,
            "n_bytes": size,
            "n_removed": removed,
            "n_spans": spans,
            "kept": pa.array([rest[a:b] for a, b in zip(ends, ends[1:])], pa.binary()),
        }
    )


def remove_repeats(docs: DataFrame, width: int = 200) -> DataFrame:
    """What is left of each text without the strings of ``width`` bytes that also start anywhere else.

    Texts are UTF-8 bytes, a null is empty, and strings never cross texts.
    Every byte covered by a repeated string goes, in all places; repeats are
    judged on the texts as they came.  Returns for each row ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``,
    the remaining bytes.  Repeated rows are copies of each other like any texts.
    ``width`` must be more than ``ANCHOR``.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // _GROUP_BYTES
    owners = 16 + total // (8 * _GROUP_BYTES)
    rows = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("part"))
    announced = rows.select("text", "part").mapInArrow(
        _announce(owners, width), "owner bigint, anchors binary, codes binary, parts binary, counts binary"
    )
    answers = checkpoint(
        announced.groupBy("owner").applyInArrow(_answer, "part bigint, codes binary, flags binary"), "repeats"
    )
    told = rows.unionByName(answers, allowMissingColumns=True)
    sent = told.groupBy("part").applyInArrow(
        _send(owners, width), "owner bigint, part bigint, codes binary, counts binary, data binary"
    )
    sorted_ = checkpoint(
        sent.groupBy("owner").applyInArrow(_sort(width), "part bigint, codes binary, counts binary, hits binary"), "sorted"
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        told.unionByName(sorted_, allowMissingColumns=True)
        .groupBy("part")
        .applyInArrow(_cut(width), f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    )
