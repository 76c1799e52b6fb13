"""Quality rules for texts, run as a cascade that rejects as much as it can as cheaply as it can.

A sample tells what each rule costs and how much it rejects.  Rules then run in
the order of rejection per cost, and a text that fails one is not tested on.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.session import checkpoint

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

_SPACES = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"


def prose_rules() -> dict[str, Column]:
    """What rejects a text that is no prose, on ``text`` and the columns that ``measure`` adds."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "many_symbols": F.col("n_symbols") > 0.3 * words,
        "odd_word_length": ~(F.col("word_chars") / words).between(1.5, 30),
        "repeated_lines": F.col("n_dup_lines") > 0.5 * F.greatest("n_lines", F.lit(1)),
        "capitals": F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 0.5 * chars,
        "no_letters": ~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)),
    }


def measure(docs: DataFrame, window: int = 5) -> DataFrame:
    """``docs`` with the columns of ``MEASURES`` for each whole ``text``; a null text has none of anything.

    Words end at ASCII white space.  ``n_lines`` counts lines with a word,
    ``n_dup_lines`` those equal to an earlier one, ``n_repeat_words`` the words
    inside runs of ``window`` words that the text has twice or more.  Windows
    are compared by 64-bit hashes whose lowest bits give way to the window's
    position: one sort of plain integers then brings equal windows together.
    Columns of ``docs`` named like the new ones are replaced.
    """
    own = [c for c in docs.columns if c not in MEASURES]
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), _SPACES, -1), "")
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n", -1), lambda line: line.rlike(_WORD))
    hashes = F.transform(
        F.sequence(F.lit(0), F.col("n_words").cast("int") - window),
        lambda i: F.xxhash64(*(F.get("_ls_words", i + k) for k in range(window))),
    )
    placed = F.transform("_ls_hashes", lambda h, i: h.bitwiseAND(F.bitwise_not(F.col("_ls_mask"))).bitwiseOR(i.cast("bigint")))

    def same(a: Column, b: Column) -> Column:
        return a.bitwiseXOR(b).between(F.lit(0), F.col("_ls_mask"))

    neighbours = F.zip_with(
        "_ls_sorted",
        F.slice("_ls_sorted", F.lit(2), F.size("_ls_sorted")),
        lambda a, b: F.when(same(a, b), F.array(a.bitwiseAND(F.col("_ls_mask")), b.bitwiseAND(F.col("_ls_mask")))),
    )
    covered = F.zip_with(
        "_ls_at",
        F.slice("_ls_at", F.lit(2), F.size("_ls_at")),
        lambda a, b: F.least(F.coalesce(b - a, F.lit(window)), F.lit(window)),
    )
    none = F.array().cast("array<bigint>")
    steps = [
        {"_ls_words": words, "_ls_lines": lines},
        {
            "n_words": F.size("_ls_words").cast("bigint"),
            "word_chars": F.length(F.array_join("_ls_words", "")).cast("bigint"),
            "n_symbols": F.coalesce(F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")), F.lit(0)).cast("bigint"),
            "n_lines": F.size("_ls_lines").cast("bigint"),
            "n_dup_lines": (F.size("_ls_lines") - F.size(F.array_distinct("_ls_lines"))).cast("bigint"),
        },
        {"_ls_hashes": F.when(F.col("n_words") > window, hashes).otherwise(none)},
        {"_ls_repeats": F.size(F.array_distinct("_ls_hashes")) < F.size("_ls_hashes")},
        {"_ls_mask": F.expr("shiftleft(1L, length(bin(size(_ls_hashes)))) - 1")},
        {"_ls_sorted": F.when(F.col("_ls_repeats"), F.sort_array(placed)).otherwise(none)},
        {"_ls_at": F.sort_array(F.array_distinct(F.flatten(F.filter(neighbours, lambda p: p.isNotNull()))))},
        {"n_repeat_words": F.aggregate(covered, F.lit(0).cast("bigint"), lambda total, x: total + x)},
    ]
    measured = reduce(lambda rows, columns: rows.withColumns(columns), steps, docs.select(*(f"`{c}`" for c in own)))
    return measured.select(*(F.col(f"`{c}`") for c in own), *MEASURES)


def cascade_order(docs: DataFrame, rules: Mapping[str, Column], sample_rows: int = 2000) -> list[str]:
    """Names of ``rules`` by rejections per second on about ``sample_rows`` sampled texts, best first.

    The order changes what a run costs, never which rows it keeps.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = checkpoint(measure(checkpoint(docs.sample(share, seed=1), "rule-texts")), "rule-sample")
    worth = {}
    for name, rejects in rules.items():
        began = time.monotonic()
        rejected = sample.select(F.count_if(rejects)).first()[0]
        worth[name] = rejected / (time.monotonic() - began)
    return sorted(worth, key=lambda name: -worth[name])


def keep_prose(rules: Mapping[str, Column], order: Sequence[str]) -> Column:
    """True for rows that no rule rejects, tested in ``order`` until one does; a rule that is null rejects nothing."""
    verdict = F.when(F.coalesce(rules[order[0]], F.lit(False)), False) if order else F.lit(True)
    for name in order[1:]:
        verdict = verdict.when(F.coalesce(rules[name], F.lit(False)), False)
    return verdict.otherwise(True) if order else verdict
