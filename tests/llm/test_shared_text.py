"""Shared lines, source divergence and phrases against brute force, on small invented texts with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linesmith.llm import collocations, divergence, lines, minhash

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ASCII_LOWER = str.maketrans(UPPER, LOWER)
SCHEMA = "doc_id bigint, text string, lang string, source string, score string, n bigint, word string, rank int"


def prose(seed, words):
    pick = random.Random(seed)
    ends = ["", "", "", "", ",", ".", "\n", "  ", "-ähnlich", " Été"]
    return " ".join(pick.choice(["Stone", "river", "of the", "THE", "of", "Cloud", "x1y", "数据"]) + pick.choice(ends) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Nulls in every column, empty and blank texts, repeated rows and ids, lines of many documents and a long text."""
    made = [(i, prose(i, 20 + i) + "\n Shared LINE \t\nshared line\nown " + str(i), ["en", "de", None][i % 3], f"s{i % 4}") for i in range(60)]
    odd = [(None, None, None, None), (None, "", "en", None), (1, " \n\n", "fr", "s1"), (1, "shared line", "en", "s9"), (70, "a\r\nb", "en", "s0")]
    return [*made, *odd, made[5], made[5], odd[0], (71, prose(99, 20_000), "en", "s1"), (72, None, "it", "only")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, "clash", 1, "clash", 1) for row in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def line_key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)


def kept_lines(rows, least, keep_first):
    """Kept text of each distinct document, in order of id and place."""
    distinct = {(i, t or "") for i, t, *_ in rows}
    holders = Counter(k for _, t in distinct for k in {line_key(x) for x in t.split("\n")})
    return {(i, t): "\n".join(x for x in t.split("\n") if not line_key(x) or holders[line_key(x)] < least) for i, t in distinct}


def test_lines_of_many_documents_go_everywhere(docs, rows):
    found = lines.find_shared_lines(docs.withColumn("n_lines", F.lit("clash")), least_docs=10, keep_first=False)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped", "kept_lines"]
    got = found.select("doc_id", "text", lines.kept_text(F.col("text"), F.col("kept_lines")), "n_lines", "n_dropped").collect()
    want = kept_lines(rows, 10, False)
    assert len(got) == len(rows)
    for i, text, kept, count, dropped in got:
        text = text or ""
        assert kept == want[i, text] and count == text.count("\n") + 1
        assert dropped == sum(1 for x in text.split("\n") if line_key(x)) - sum(1 for x in kept.split("\n") if line_key(x))


def test_the_first_occurrence_of_a_line_can_stay(spark):
    table = spark.createDataFrame([(2, "b\na"), (1, "x\nA \na"), (3, "a\nx"), (4, "c")], "doc_id bigint, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = lines.find_shared_lines(table)
    got = {r[0]: r[1] for r in found.select("doc_id", lines.kept_text(F.col("text"), F.col("kept_lines"))).collect()}
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {1: "x\nA ", 2: "b", 3: "", 4: "c"}


def test_a_line_that_fills_many_partitions_is_counted_as_one(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.lit("all\n"), F.col("id").cast("string")).alias("text"))
    drops = [lines.find_shared_lines(table, least, keep).agg(F.sum("n_dropped")).first()[0] for least, keep in ((400, False), (401, False), (2, True))]
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert drops == [400, 0, 399]


def divergence_by_hand(rows, top):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        found = [t.translate(ASCII_LOWER) for t in term.findall(text or "")]
        counts[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    out = set()
    for lang, seen in holders.items():
        kept = [t for t, n in seen.items() if n >= 3]
        sources = [s for of, s in counts if of == lang]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        share, q = {s: shares(counts[lang, s]) for s in sources}, shares(whole)
        for s, p in share.items():
            pairs = [(sum((p[t] - r[t]) ** 2 // r[t] for t in kept), o) for o, r in share.items() if o != s]
            terms = [((p[t] - q[t]) ** 2 // q[t], t) for t in kept if counts[lang, s][t] and p[t] > q[t]]
            for part, values in (("pair", pairs), ("term", terms)):
                ranked = sorted(values, key=lambda x: (-x[0], x[1].encode()))[: None if part == "pair" else top]
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("top", [3, 200])
def test_source_divergence_equals_brute_force(docs, rows, top):
    got = [tuple(r) for r in divergence.compare_sources(docs, top).collect()]
    assert len(got) == len(set(got)) and set(got) == divergence_by_hand(rows, top)


def test_shares_are_exact_beyond_64_bits():
    counts, total = np.array([[0, 10**15 - 7, 3 * 10**14]]), np.array([[2 * 10**15 + 1]])
    assert divergence._shares(counts, total).tolist() == [[1 + 10**9 * (int(c) + 1) // int(total[0, 0]) for c in counts[0]]]


def phrases_by_hand(rows, least, contained):
    found = defaultdict(Counter)
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(ASCII_LOWER)):
            words = re.findall("[^ \t]+", piece)
            found[lang if lang is not None else "und"].update(
                tuple(words[i : i + n]) for n in (0, 1, 2, 3) for i in range(len(words) - max(n, 1) + 1)
            )
    out = set()
    for lang, count in found.items():
        several = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in several.items():
            longer = [b for p, b in several.items() if len(p) > len(phrase) and phrase in (p[:2], p[1:])]
            if all(100 * b < contained * a for b in longer):
                cut = min(((10**6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))))
                scored.append((-cut[0], -a, " ".join(phrase).encode(), count[phrase[: cut[1]]], count[phrase[cut[1] :]]))
        out |= {(lang, i + 1, p.decode(), -a, l, r, count[()], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored))}
    return out


@pytest.mark.parametrize("held", [1 << 21, 50])
def test_phrases_equal_brute_force(docs, rows, held, monkeypatch):
    monkeypatch.setattr(collocations, "HELD", held)
    got = [tuple(r) for r in collocations.find_collocations(docs, least=10).collect()]
    assert len(got) > 20 and set(got) == phrases_by_hand(rows, 10, 50)


def test_counts_are_added_up_and_sent_in_small_parts():
    pick = np.random.default_rng(5)
    made = []
    for _ in range(8):
        key = np.unique(pick.integers(0, 1 << 16, 20_000, np.uint64)) << np.uint64(48)
        columns = [key.view(np.int64), np.zeros(len(key), np.int32), np.full(len(key), 2), np.arange(len(key)), np.zeros(len(key), np.int32)]
        made.append(pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "proof", "n", "doc", "at"]))
    counted = Counter()
    for batch in made:
        for key in batch.column("key").to_pylist():
            counted[key] += 2
    sent = list(collocations._combined(iter(made)))
    rows = [row for batch in sent for row in zip(batch.column("key").to_pylist(), batch.column("n").to_pylist())]
    assert len(rows) == len(counted) and dict(rows) == counted
    assert max(batch.num_rows for batch in sent) < len(rows) / 10


def test_empty_tables_have_no_results(no_docs):
    assert lines.find_shared_lines(no_docs).count() == 0
    assert divergence.compare_sources(no_docs).count() == 0
    assert collocations.find_collocations(no_docs).count() == 0


def test_texts_that_are_alike_but_not_linked_send_few_rows(spark, monkeypatch):
    """Every two of 200 texts share about three quarters of their shingles, too few for a link."""
    sent, compared = [], minhash._compared

    def counted(cells, choose):
        sent.append(compared(cells, choose))
        return sent[-1]

    monkeypatch.setattr(minhash, "_compared", counted)
    base = [f"w{i}" for i in range(300)]
    made = []
    for seed in range(200):
        words, pick = list(base), random.Random(seed)
        for i in pick.sample(range(300), 9):
            words[i] = f"own{seed}x{i}"
        made.append((seed, " ".join(words)))
    texts = spark.createDataFrame(made, "doc_id bigint, text string")
    grouped = minhash.group_near_duplicates(texts, similarity=0.85)
    sets = [{tuple(t.split()[i : i + 5]) for i in range(296)} for _, t in made]
    linked = sum(100 * len(a & b) >= 85 * len(a | b) for i, a in enumerate(sets) for b in sets[:i])
    assert linked == 0 and grouped.select("group").distinct().count() == 200
    nearest, suspects, links = (pairs.count() for pairs in sent)
    assert links == 0 and max(nearest, suspects) < 200 * minhash.BANDS
