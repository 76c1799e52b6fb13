"""Free text: tokens, word counts, frequencies, distinct and sorted lines, routes and byte offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesmith.functions import tokens
from linesmith.operators.ordering import top_k_per_group, with_position

# Lines routed by exact match, and the route each goes to.
EXACT_ROUTES = {"hello": "hello", "java": "java"}


def token_rows(lines: DataFrame, strip_punctuation: bool = True) -> DataFrame:
    """``(file_name, line_no, token_no, token)``, one row per token of every line."""
    return lines.select(
        "file_name",
        "line_no",
        F.posexplode(tokens(F.col("line"), strip_punctuation)).alias("token_no", "token"),
    ).withColumn("token_no", F.col("token_no").cast("int"))


def word_counts(lines: DataFrame, strip_punctuation: bool = True, drop_empty: bool = False) -> DataFrame:
    """``(word, n)`` over every token; the empty token counts unless ``drop_empty``."""
    words = lines.select(F.explode(tokens(F.col("line"), strip_punctuation)).alias("word"))
    if drop_empty:
        words = words.filter(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def words_by_frequency(lines: DataFrame) -> DataFrame:
    """Raw word counts ranked from the rarest word, ties by word."""
    counts = word_counts(lines, strip_punctuation=False)
    ranked = with_position(counts, [F.col("n").asc(), F.col("word").asc()])
    return ranked.select("position", "word", "n")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line, ranked by UTF-8 bytes."""
    unique = lines.select("line").distinct()
    return with_position(unique, [F.col("line").asc()]).select("line", "position")


def sorted_lines(lines: DataFrame) -> DataFrame:
    """Every line ranked by UTF-8 bytes, duplicates in consecutive positions."""
    ranked = with_position(lines, [F.col("line").asc()], tiebreak=["file_name", "line_no"])
    return ranked.select("position", "line")


def exact_routes(lines: DataFrame) -> DataFrame:
    """Lines exactly equal to a route name, with their route; other lines give no row."""
    route = None
    for text, name in EXACT_ROUTES.items():
        route = F.when(F.col("line") == text, F.lit(name)) if route is None else route.when(F.col("line") == text, F.lit(name))
    return lines.select("file_name", "line_no", "line", route.alias("route")).filter(F.col("route").isNotNull())


# Lines per chunk of a file when computing running byte offsets.
OFFSET_CHUNK_LINES = 65_536


def line_offsets(lines: DataFrame, chunk_lines: int = OFFSET_CHUNK_LINES) -> DataFrame:
    """Lines plus ``offset``: UTF-8 bytes before the line in its file, one terminator per line.

    A prefix sum in two levels keeps a large file from becoming one window
    partition: byte totals per chunk of ``chunk_lines`` lines, a running sum
    over the (few) chunks of each file, and a running sum inside each chunk.
    """
    sized = lines.withColumn("_chunk", F.floor(F.col("line_no") / chunk_lines)).withColumn(
        "_bytes", F.octet_length("line").cast("bigint") + 1
    )
    chunks = sized.groupBy("file_name", "_chunk").agg(F.sum("_bytes").alias("_chunk_bytes"))
    chunk_start = chunks.select(
        "file_name",
        "_chunk",
        F.coalesce(
            F.sum("_chunk_bytes").over(
                Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_chunk_start"),
    )
    within = F.coalesce(
        F.sum("_bytes").over(
            Window.partitionBy("file_name", "_chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    return (
        sized.withColumn("_within", within)
        .join(chunk_start, ["file_name", "_chunk"])
        .withColumn("offset", (F.col("_chunk_start") + F.col("_within")).cast("bigint"))
        .drop("_chunk", "_bytes", "_within", "_chunk_start")
    )


def offset_routes(lines: DataFrame, needle: str = "hello") -> DataFrame:
    """Every line with its offset, routed ``match`` (``line offset``) or ``other`` (``line==offset``)."""
    located = line_offsets(lines)
    match = F.col("line").contains(needle)
    return located.select(
        "file_name",
        "line_no",
        F.when(match, F.lit("match")).otherwise(F.lit("other")).alias("route"),
        "offset",
        F.when(match, F.concat(F.col("line"), F.lit(" "), F.col("offset").cast("string")))
        .otherwise(F.concat(F.col("line"), F.lit("=="), F.col("offset").cast("string")))
        .alias("text"),
    )


def document_frequency(lines: DataFrame) -> DataFrame:
    """Per non-empty word: occurrences and the number of files holding it."""
    words = lines.select("file_name", F.explode(tokens(F.col("line"))).alias("word")).filter(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("file_name").alias("files"))


def top_words_per_file(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-empty words of each file, ties by word."""
    words = lines.select("file_name", F.explode(tokens(F.col("line"))).alias("word")).filter(F.col("word") != "")
    counts = words.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counts, ["file_name"], [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select("file_name", "rank", "word", "n")


def line_length_histogram(lines: DataFrame) -> DataFrame:
    """Lines per text folder (``text/<kind>/...``) and UTF-8 byte-length band.

    ``band`` is 0 for the empty line and otherwise the bit length of the byte
    count, so band ``b`` holds lengths from 2^(b-1) to 2^b - 1.
    """
    size = F.octet_length("line")
    band = F.when(size == 0, F.lit(0)).otherwise(F.floor(F.log2(size)).cast("int") + 1)
    kind = F.coalesce(F.get(F.split(F.col("file_name"), "/"), 1), F.lit(""))
    return (
        lines.select(kind.alias("kind"), band.alias("band"), size.alias("bytes"))
        .groupBy("kind", "band")
        .agg(F.count(F.lit(1)).alias("lines"), F.max("bytes").alias("max_bytes"))
    )


def search_index(lines: DataFrame) -> DataFrame:
    """For each ``word`` and ``file_name``: ``n`` occurrences and ``line_nos``, the lines that hold it, ascending.

    Occurrences are first counted by line, so the list of a file is never longer
    than its lines, and a word that every file has is spread by file.
    """
    by_line = token_rows(lines).where("token != ''").groupBy(F.col("token").alias("word"), "file_name", "line_no")
    by_line = by_line.agg(F.count(F.lit(1)).alias("n"))
    return by_line.groupBy("word", "file_name").agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_list("line_no")).alias("line_nos")
    )


def index_bucket(word: Column, buckets: int) -> Column:
    """The folder of a stored search index that holds ``word``."""
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def write_search_index(index: DataFrame, path: str, buckets: int = 64) -> None:
    """Store a search index, replacing ``path``: a folder for each bucket of words, sorted by word and file inside.

    The rows are dealt by range, so a very frequent word fills several files of its folder.
    """
    placed = index.withColumn("bucket", index_bucket(F.col("word"), buckets))
    order = ["bucket", "word", "file_name"]
    placed.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").partitionBy("bucket").parquet(path)


def find_word(spark: SparkSession, path: str, word: str, buckets: int = 64) -> DataFrame:
    """The rows of one word in a stored index; only its bucket is read, and there only the row groups around it."""
    stored = spark.read.parquet(path)
    bucket = spark.range(1).select(index_bucket(F.lit(word), buckets)).first()[0]
    return stored.where((F.col("bucket") == bucket) & (F.col("word") == word)).drop("bucket")
