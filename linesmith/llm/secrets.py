"""Credentials in texts, judged by who else has them.

Patterns find candidates and where they stand.  The corpus then says how many
owners and repositories hold the same value: one that many owners have is an
example that was copied around, one that few have looks live.  Everything runs
as DataFrame expressions; values leave a document only as hashes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesmith.session import checkpoint

#: Kind, pattern, the group that holds the value, and the fewest characters of that value.
BASE_KINDS = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Mixed strings that are reported only where few owners have them and no other kind covers them.
OWNED_KIND = (
    "owned",
    r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9a-z_-]*+[A-Z])(?=[0-9A-Z_-]*+[a-z])[A-Za-z0-9_-]{20,}+",
    0,
    20,
)
KINDS = [*BASE_KINDS, OWNED_KIND]

_ROW = "_ls_row"
_FOUND = "_ls_found"


def _matches(order: int, pattern: str, group: int, least: int) -> Column:
    """Every match in ``text``: characters since the last one, length, and the value's hash if it is long enough."""
    hits = F.regexp_extract_all("text", F.lit(pattern), 0)
    values = F.regexp_extract_all("text", F.lit(pattern), group) if group else hits
    parts = F.arrays_zip(
        hits.alias("hit"), values.alias("value"), F.slice(F.split("text", pattern, -1), F.lit(1), F.size(hits)).alias("gap")
    )

    def match(x: Column, i: Column) -> Column:
        return F.struct(
            F.lit(order).alias("kind"),
            i.alias("nth"),
            F.length(x["gap"]).cast("bigint").alias("gap"),
            F.length(x["hit"]).cast("bigint").alias("size"),
            F.when(F.length(x["value"]) >= least, F.sha2(x["value"], 256)).alias("value"),
        )

    none = F.array().cast("array<struct<kind: int, nth: int, gap: bigint, size: bigint, value: string>>")
    return F.when(F.col("text").rlike(pattern), F.transform(parts, match)).otherwise(none)


def find_secrets(
    docs: DataFrame, owner: str = "source", repository: str = "doc_id", few: int = 5, keep: Sequence[str] | None = None
) -> DataFrame:
    """``docs`` with ``secrets``: kind, start, end and number of owners and repositories of each finding.

    Positions are code points, end exclusive; findings are ordered by start,
    then kind.  Kinds of ``BASE_KINDS`` are always reported.  Mixed strings are
    added where no such finding overlaps them and at most ``few`` distinct
    ``owner`` values have them.  Null and empty texts have no findings; a null
    owner counts as one owner.  Repeated rows are kept apart.  A column of
    ``docs`` named ``secrets`` is replaced; ``keep`` names those to pass on.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != "secrets"]
    found = F.concat(*(_matches(i, *kind[1:]) for i, kind in enumerate(KINDS)))
    rows = docs.select(
        *(F.col(f"`{c}`") for c in kept),
        F.col(owner).alias("_ls_owner"),
        F.col(repository).alias("_ls_repository"),
        F.coalesce(found, F.array()).alias(_FOUND),
        F.monotonically_increasing_id().alias(_ROW),
    )
    staged = checkpoint(rows, "secrets")
    matches = staged.select(_ROW, "_ls_owner", "_ls_repository", F.inline(_FOUND))
    so_far = Window.partitionBy(_ROW, "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    spans = matches.withColumn("end", end).where("value is not null").withColumn("start", F.col("end") - F.col("size"))
    holders = spans.groupBy("value", "_ls_owner", "_ls_repository").count().groupBy("value", "_ls_owner").count()
    holders = holders.groupBy("value").agg(
        F.count(F.lit(1)).alias("owners"), F.sum("count").alias("repositories")
    )
    finding = F.struct("start", "kind", "end", "owners", "repositories")
    by_row = spans.join(holders, "value").groupBy(_ROW).agg(F.sort_array(F.collect_list(finding)).alias("all"))
    owned = len(BASE_KINDS)

    def covered(x: Column) -> Column:
        return F.exists("base", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))

    by_row = by_row.withColumn("base", F.filter("all", lambda x: x["kind"] < owned)).select(
        _ROW, F.filter("all", lambda x: (x["kind"] < owned) | ((x["owners"] <= few) & ~covered(x))).alias("kept")
    )
    names = F.array(*(F.lit(kind[0]) for kind in KINDS))
    named = F.transform(
        "kept",
        lambda x: F.struct(
            F.get(names, x["kind"]).alias("kind"), *(x[c].alias(c) for c in ("start", "end", "owners", "repositories"))
        ),
    )
    shape = "array<struct<kind: string, start: bigint, end: bigint, owners: bigint, repositories: bigint>>"
    columns = [F.col(f"`{c}`") for c in kept]
    flagged = staged.where(F.size(_FOUND) > 0).join(by_row.select(_ROW, named.alias("secrets")), _ROW, "left")
    flagged = flagged.select(*columns, F.coalesce("secrets", F.array()).cast(shape).alias("secrets"))
    return flagged.unionByName(staged.where(F.size(_FOUND) == 0).select(*columns, F.array().cast(shape).alias("secrets")))


def redact(text: Column, secrets: Column, few: int = 5, mark: str = "[SECRET]") -> Column:
    """``text`` with every finding that at most ``few`` owners have replaced by ``mark``.

    Overlapping findings get one mark.  Values that more owners have are
    examples and stay.
    """
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at"))

    def after(done: Column, length: Column) -> Column:
        return F.substring(text, (done["at"] + 1).cast("int"), length.cast("int"))

    def step(done: Column, x: Column) -> Column:
        marked = F.concat(done["out"], after(done, x["start"] - done["at"]), F.lit(mark))
        out = F.when(x["start"] < done["at"], done["out"]).otherwise(marked)
        return F.when(x["end"] <= done["at"], done).otherwise(F.struct(out.alias("out"), x["end"].alias("at")))

    def rest(done: Column) -> Column:
        return F.concat(done["out"], after(done, F.lit(2**31 - 1)))

    live = F.filter(secrets, lambda x: x["owners"] <= few)
    return F.when(F.size(live) > 0, F.aggregate(live, start, step, rest)).otherwise(text)
