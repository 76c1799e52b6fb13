"""One job for each corpus operator over a folder of tables: ``name(spark, tables_dir)`` returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.llm import (
    collocations,
    decontaminate,
    divergence,
    interpolation,
    language,
    lines,
    minhash,
    packing,
    quality,
    repeats,
    rules,
    secrets,
    urls,
)
from linesmith.session import checkpoint


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether the checksum of a row's key falls in ``fold``; a null key falls in none."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of ``documents`` lies in sequences of 4096, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), tokenizer, end_id=2)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which words of each document lie in ten-word passages of ``benchmark``, and of which items."""
    found = decontaminate.find_passages(
        _table(spark, tables_dir, "documents").select("doc_id", "text"),
        _table(spark, tables_dir, "benchmark"),
        keep=["doc_id"],
    )
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda total, run: total + run["after"] - run["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document would be labelled as good, learned from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(docs, labels, ~in_fold("doc_id", 5, 0), keep=["doc_id"])
    return scored.select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document's text, learned from two thirds of the documents."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = language.identify_languages(docs, ~in_fold("doc_id", 3, 1), keep=["doc_id"])
    return found.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts by kind, a checksum of the certain ones and all spans."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"), keep=["doc_id"])
    base = [kind[0] for kind in secrets.BASE_KINDS]

    def span(x: Column) -> Column:
        return F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))

    certain, kinds = F.filter("secrets", lambda x: x["kind"].isin(base)), F.col("secrets.kind")
    return found.select(
        "doc_id",
        *((F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in base),
        F.sha2(F.array_join(F.transform(certain, span), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", span), ",").alias("spans"),
    )


#: Sites that are let in or kept out whatever their URLs look like.
SITE_RULES = [
    urls.UrlRule("allow", "com", "/"),
    urls.UrlRule("block", "example.com", "/en/"),
    urls.UrlRule("allow", "www.example.com", "/en/"),
    urls.UrlRule("block", "net", "/es/"),
    urls.UrlRule("block", "net", "/fr/"),
]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by ``SITE_RULES`` and the rules mined from what those decide."""
    judged = urls.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document's words and lines, and whether the quality rules keep it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = rules.prose_rules()
    order = rules.cascade_order(docs, found)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = rules.measure(docs).withColumn("base_failed", failed)
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("base_failed"), False).otherwise(rules.keep_prose(found, order)).alias("kept"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of each document and whether it is the one to keep."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    grouped = checkpoint(minhash.group_near_duplicates(docs, similarity=0.85), "groups")
    first = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return grouped.join(first, "group", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under an interpolated n-gram model and under plain word frequencies."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 7, 2)
    scored = interpolation.score_texts(docs, ~held_out, in_fold("doc_id", 11, 5))
    return scored.withColumn("held_out", held_out)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when every passage of 200 bytes that occurs elsewhere is removed."""
    cut = repeats.remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when lines that ten or more documents have are removed everywhere."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = lines.find_shared_lines(docs, least_docs=10, keep_first=False)
    kept = lines.kept_text(F.col("text"), F.col("kept_lines"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(kept, 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language in ``documents`` differ from each other and from the language, by their terms."""
    docs = _table(spark, tables_dir, "documents").select("text", "lang", "source")
    return divergence.compare_sources(docs, top_terms=200)


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2,000 phrases of two or three words of each language in ``documents``, by how firmly they belong together."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return collocations.find_collocations(docs, longest=3, least=10, contained=50, top=2000)
