"""Token sequences with little padding: a cutting-stock plan over the histogram of document lengths.

Documents are tokenised and cut into full sequences and one remainder each.
The remainders are the orders of a cutting-stock problem: a linear program
mixes patterns (how many pieces of each size class share one sequence), column
generation adds the pattern that a knapsack over the current prices finds, and
the rounded plan is dealt to the pieces by their rank within their class.  Only
the histogram, never a document, reaches the driver.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linesmith.operators.ordering import with_group_position
from linesmith.session import checkpoint

#: Words whose ids a worker remembers at most; those not met for the longest time are forgotten.
REMEMBERED_WORDS = 500_000

PIECES = "start bigint, length bigint, ids binary, doc_tokens bigint"


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@cache
def _encoder(definition: str):
    """A function from words to their ids as little-endian 32-bit bytes, remembering words.

    The tokenizer cuts a word into runs of letters, digits and signs and encodes
    each alone.  Words that its normaliser leaves as they are get cut here by
    the pattern in ``definition``, so a run that many words share is encoded
    once; all others, and those that may hold a special token, go through the
    whole tokenizer.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import regex
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    model, letters = tokenizer.model, _byte_letters()
    split = json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    runs_of = regex.compile(split).findall
    known, older = {}, {}

    def is_plain(word: str) -> bool:
        return word.isprintable() and word.lower() == word and "<|" not in word and is_normalized("NFC", word)

    def runs(word: str) -> list[str]:
        stem = word.rstrip(punctuation)
        if not stem.isalpha():
            return runs_of(word)
        return [stem, word[len(stem) :]] if len(stem) < len(word) else [stem]

    def encoded(run: str) -> bytes:
        key = run.encode()
        ids = known.get(key) or older.get(key)
        if ids is None:
            shown = run if run.isascii() else key.decode("latin-1").translate(letters)
            ids = np.array([token.id for token in model.tokenize(shown)], "<u4").tobytes()
        known[key] = ids
        return ids

    def learn(words: set[bytes]) -> dict[bytes, bytes]:
        nonlocal known, older
        if len(known) > REMEMBERED_WORDS // 2:
            known, older = {}, known
        whole = []
        for key in words:
            if key in known:
                continue
            if key in older:
                known[key] = older[key]
            elif is_plain(word := key.decode()):
                known[key] = b"".join([encoded(run) for run in runs(word)])
            else:
                whole.append(key)
        for key, code in zip(whole, tokenizer.encode_batch([w.decode() for w in whole], add_special_tokens=False)):
            known[key] = np.array(code.ids, "<u4").tobytes()
        return known

    return learn


def _words(text: str) -> list[bytes]:
    """The words of a text, A-Z lower-cased unless it may hold a special token, whose case counts."""
    return text.encode().split() if "<|" in text else text.encode().lower().split()


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096) -> DataFrame:
    """The token ids of every whole text and ``end_id``, cut into pieces of at most ``size`` ids.

    ``tokenizer`` is the path of a byte-level ``tokenizers`` JSON file that
    lower-cases, drops white space and cuts the rest by one pattern first; it is
    read once here and sent along.  Returns ``doc_id``, ``start`` (ids of the document before the
    piece), ``length``, ``ids`` (unsigned little-endian 32-bit) and
    ``doc_tokens``.  A null or empty text is ``end_id`` alone.  Rows that share
    a ``doc_id`` are cut apart from each other; other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from linesmith.llm.textbytes import pieces

        learn = _encoder(definition)
        for piece in pieces(batches, "text"):
            texts = [_words(t or "") for t in piece.column("text").to_pylist()]
            known = learn(set().union(*texts))
            rows: list[tuple[int, int, int, bytes, int]] = []
            for row, words in enumerate(texts):
                ids = b"".join([known[word] for word in words]) + end
                total = len(ids) // 4
                for start in range(0, total, size):
                    part = ids[4 * start : 4 * (start + size)]
                    rows.append((row, start, len(part) // 4, part, total))
            row, *columns = zip(*rows)
            types = (pa.int64(), pa.int64(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(pa.array(row)), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "start", "length", "ids", "doc_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, {PIECES}")


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Counts of each size that fill ``capacity`` at the highest total price (an unbounded knapsack)."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        fits = np.searchsorted(sizes, room, "right")
        if fits:
            gain = prices[:fits] + value[room - sizes[:fits]]
            best = int(np.argmax(gain))
            if gain[best] > value[room] + 1e-12:
                value[room], choice[room] = gain[best], best
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= sizes[choice[room]]
    return counts


def cutting_plan(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 1e-3) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that every size is cut exactly as often as ``demand`` says.

    ``sizes`` ascend.  The linear program starts from patterns of one size and
    is improved by column generation until it is within ``gap`` of its lower
    bound.  Its solution is rounded down; what is left, at most a few pieces
    for each pattern, is filled largest first.
    """
    if not len(sizes):
        return []
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    amounts = inverse @ demand
    while True:
        prices = inverse.sum(axis=0)
        new = _best_pattern(prices, sizes, capacity)
        if prices @ new <= 1 + gap:
            break
        step = inverse @ new
        ratio = np.full(len(step), np.inf)
        np.divide(amounts, step, out=ratio, where=step > 1e-9)
        leaves = int(np.argmin(ratio))
        patterns[:, leaves] = new
        inverse[leaves] /= step[leaves]
        amounts[leaves] = ratio[leaves]
        others = np.arange(len(step)) != leaves
        inverse[others] -= np.outer(step[others], inverse[leaves])
        amounts[others] = np.maximum(amounts[others] - step[others] * amounts[leaves], 0)
    times = np.floor(amounts + 1e-6).astype(int)
    left = demand.astype(int).copy()
    plan = []
    for counts, often in zip(patterns.T.astype(int), times):
        used = counts > 0
        often = int(min(often, (left[used] // counts[used]).min()))
        if often:
            plan.append((counts, often))
            left -= counts * often
    while left.any():
        counts, room = np.zeros(len(sizes), int), capacity
        for i in np.flatnonzero(left)[::-1]:
            counts[i] = min(left[i], room // sizes[i])
            room -= counts[i] * sizes[i]
        used = counts > 0
        often = int((left[used] // counts[used]).min())
        plan.append((counts, often))
        left -= counts * often
    return plan


def pack_pieces(pieces: DataFrame, size: int = 4096, grain: int = 16) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``: where each piece lies, gapless from 0.

    ``pieces`` needs ``length`` (1 to ``size``).  Only lengths are ranked and
    placed; the other columns are joined on in the end, so ids travel once.
    Lengths are rounded up to multiples of ``grain`` for the plan alone, so a
    piece wastes less than ``grain`` tokens.  An empty table gives an empty one.
    """
    numbered = pieces.withColumns(
        {"size_class": F.ceil(F.col("length") / grain).cast("int"), "_ls_piece": F.monotonically_increasing_id()}
    )
    classed = checkpoint(numbered, "pieces")
    lengths = classed.select("_ls_piece", "size_class", "length")
    ranked = checkpoint(with_group_position(lengths, ["size_class"], ["length"], ["_ls_piece"], "class_rank"), "ranked")
    histogram = ranked.groupBy("size_class").count().orderBy("size_class").collect()
    sizes = np.array([r["size_class"] for r in histogram], int)
    plan = cutting_plan(sizes, np.array([r["count"] for r in histogram], float), size // grain)
    slots, first, taken = [], 0, np.zeros(len(sizes), int)
    for counts, often in plan:
        for i in np.flatnonzero(counts):
            slots.append((int(sizes[i]), int(taken[i]), int(taken[i] + counts[i] * often), int(counts[i]), first))
            taken[i] += counts[i] * often
        first += often
    plan_rows = pieces.sparkSession.createDataFrame(
        slots, "plan_class int, from_rank bigint, to_rank bigint, per_sequence bigint, first_sequence bigint"
    )
    rank = F.col("class_rank") - 1
    placed = ranked.join(
        F.broadcast(plan_rows),
        (F.col("size_class") == F.col("plan_class")) & (rank >= F.col("from_rank")) & (rank < F.col("to_rank")),
    ).withColumn(
        "sequence_id", F.col("first_sequence") + F.floor((rank - F.col("from_rank")) / F.col("per_sequence"))
    )
    before = Window.partitionBy("sequence_id").orderBy(F.desc("size_class"), "class_rank").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")
    places = placed.select("_ls_piece", "sequence_id", offset)
    return classed.join(places, "_ls_piece").select(*pieces.columns, "sequence_id", "offset")
