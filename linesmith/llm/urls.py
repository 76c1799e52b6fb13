"""Allow or block URLs by stated rules and by rules mined from what those decide.

Stated rules fit a host, its subdomains and a path.  URLs they decide are the
labels: FP-growth mines the token combinations that go with blocked ones, and
pruned by support and confidence they judge the URLs that no stated rule fits.
What the stated rules are made of is not mined, as it would repeat them without
their limits, and a mined rule has to hold on several hosts that have both
verdicts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.functions import computed_once
from linesmith.session import checkpoint

ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """A verdict for a host with its subdomains, below a path that begins with ``/``."""

    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null or a URL without ``://``."""
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    rest = F.regexp_extract(url, r"(?s)\A.*?://(.*)\z", 1)
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), capitals, small)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def url_tokens(host: str, path: str) -> Column:
    """What a URL is made of: its domains from the top down to the host, and its path segments without digits."""
    labels = F.split(F.col(host), r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda n: F.concat(F.lit("host:"), F.array_join(F.slice(labels, -n, n), ".")),
    )
    segments = F.filter(F.split(F.col(path), "/"), lambda x: (x != "") & ~x.rlike("[0-9]"))
    return F.array_distinct(F.concat(domains, F.transform(segments, lambda x: F.concat(F.lit("path:"), x))))


def mine_block_rules(labelled: DataFrame, support: float, confidence: float, lift: float = 1.1) -> list[tuple[list[str], float]]:
    """Token combinations that go with blocked URLs, and how surely.

    ``labelled`` has ``tokens`` and ``verdict``.  A combination that holds a
    smaller one which is as sure is left out, and so is one that says hardly
    more than the share of blocked URLs does.  ``support`` bounds how many
    there can be, whatever the number of URLs.
    """
    items = labelled.select(F.array_append("tokens", F.concat(F.lit("="), F.col("verdict"))).alias("items"))
    if items.isEmpty():
        return []
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    telling = F.array_contains("consequent", f"={BLOCK}") & (F.col("lift") >= lift)
    mined = model.associationRules.where(telling).collect()
    kept: list[tuple[list[str], float]] = []
    for row in sorted(mined, key=lambda r: (len(r["antecedent"]), sorted(r["antecedent"]))):
        tokens = set(row["antecedent"])
        if not any(set(known) <= tokens and sure >= row["confidence"] for known, sure in kept):
            kept.append((sorted(tokens), row["confidence"]))
    return kept


def stated_tokens(rules: Sequence[UrlRule]) -> list[str]:
    """The tokens that ``rules`` consist of: their hosts with the domains above, and their path segments."""
    domains = {r.host.split(".", n)[-1] for r in rules for n in range(r.host.count(".") + 1)}
    segments = {x for r in rules for x in r.path.split("/") if x}
    return sorted([f"host:{x}" for x in domains] + [f"path:{x}" for x in segments])


def confirmed_rules(
    labelled: DataFrame, rules: list[tuple[list[str], float]], confidence: float
) -> list[tuple[list[str], float]]:
    """Those of ``rules`` that are as sure on hosts with both verdicts, whichever one of these is left out.

    A host with one verdict alone says nothing about what its URLs are made of.
    """
    if not rules:
        return []
    block = F.col("verdict") == BLOCK
    both = labelled.groupBy("host").agg(F.bool_or(block).alias("some"), F.bool_and(block).alias("all"))
    fits = F.array(*(F.when(F.size(F.array_except(F.array(*map(F.lit, c)), "tokens")) == 0, i) for i, (c, _) in enumerate(rules)))
    each = labelled.select("host", "verdict", F.explode(F.array_compact(fits)).alias("rule"))
    counts = each.groupBy("rule", "host").agg(F.count(F.lit(1)).alias("n"), F.count_if(block).alias("n_blocked"))
    counts = counts.join(both.where("some and not all"), "host")
    above = F.col("n_blocked") - confidence * F.col("n")
    sure = counts.groupBy("rule").agg(F.count(F.lit(1)).alias("hosts"), (F.sum(above) - F.max(above)).alias("least"))
    return [rules[r["rule"]] for r in sure.where("hosts > 1 and least >= -1e-9").orderBy("rule").collect()]


def _blocked(tokens: str, rules: list[tuple[list[str], float]]) -> Column:
    """Whether all tokens of a mined rule are there; rules are looked up by their most telling token."""
    index = defaultdict(list)
    for combination, _ in rules:
        index[max(combination, key=len)].append(combination)
    if not index:
        return F.lit(False)
    entries = F.create_map(
        *(
            column
            for token, combinations in index.items()
            for column in (F.lit(token), F.array(*(F.array(*map(F.lit, c)) for c in combinations)))
        )
    )

    def fires(rule: Column) -> Column:
        return F.size(F.array_except(rule, F.col(tokens))) == 0

    return F.exists(tokens, lambda t: F.coalesce(F.exists(F.try_element_at(entries, t), fires), F.lit(False)))


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule], support: float = 0.01, confidence: float = 0.9
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for each ``url``.

    The stated rule with the longest host and path wins and is returned as
    ``host/path``; where none fits, ``rule`` is null and the mined rules block
    or allow.  With nothing to mine from, such URLs are allowed.  Columns of
    ``pages`` named like the new ones are replaced.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "tokens")]
    host, path = url_parts(F.col("url"))
    rows = computed_once(pages, [f"`{c}`" for c in own], [host.alias("host"), path.alias("path")])
    stated = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path) for r in stated]
    rule = F.coalesce(*(F.when(fit, F.lit(r.host + r.path)) for fit, r in zip(fits, stated)), F.lit(None).cast("string"))
    verdict = F.coalesce(*(F.when(fit, F.lit(r.verdict)) for fit, r in zip(fits, stated)), F.lit(None).cast("string"))
    judged = rows.withColumns({"rule": rule, "verdict": verdict, "tokens": url_tokens("host", "path")})
    telling = F.array_except("tokens", F.array(*map(F.lit, stated_tokens(rules))).cast("array<string>")).alias("tokens")
    labelled = checkpoint(judged.where("verdict is not null").select("host", telling, "verdict"), "labelled-urls")
    found = confirmed_rules(labelled, mine_block_rules(labelled, support, confidence), confidence)
    mined = F.when(_blocked("tokens", found), BLOCK).otherwise(ALLOW)
    return judged.withColumn("verdict", F.coalesce("verdict", mined)).drop("tokens")
