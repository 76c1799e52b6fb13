"""Jobs over free text (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linesmith.operators import sketches, words as w
from linesmith.sinks import delimited, write_lines, write_ordered_lines, write_routed
from linesmith.sources import read_line_table, read_text_lines
from linesmith.plans.sql import TEXT_TOKENS, split_sql


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, tables_dir, "text_lines")


def word_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts after turning , . : into spaces."""
    return w.word_counts(_lines(spark, tables_dir), strip_punctuation=True)


def run_word_count_files(spark: SparkSession, input_path: str, out: str) -> DataFrame:
    """Count words of all files of a folder or glob and write ``word<TAB>n``; fail if ``out`` exists."""
    result = w.word_counts(read_text_lines(spark, input_path), strip_punctuation=True)
    write_lines(result, delimited("word", "n"), out, "errorifexists")
    return result


def word_count_raw_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts with punctuation left on the words."""
    return w.word_counts(_lines(spark, tables_dir), strip_punctuation=False)


def run_word_count_raw_report(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write ``word<TAB>n``, replacing ``out``."""
    result = word_count_raw_report(spark, tables_dir)
    write_lines(result, delimited("word", "n"), out, "overwrite")
    return result


def words_by_frequency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw word counts from the rarest word up."""
    return w.words_by_frequency(_lines(spark, tables_dir))


def run_words_by_frequency_report(spark: SparkSession, tables_dir: str, counts_out: str, out: str) -> DataFrame:
    """Two stages: write the counts, then sort the written counts into ``word<TAB>n`` lines.

    The sort stage starts only after the count stage's write has committed; an
    exception in either stage propagates, so a failed stage fails the job.
    """
    counts = w.word_counts(_lines(spark, tables_dir), strip_punctuation=False)
    counts.write.mode("overwrite").parquet(counts_out)
    stored = spark.read.parquet(counts_out)
    write_ordered_lines(stored, delimited("word", "n"), [F.col("n").asc(), F.col("word").asc()], out)
    return stored


def distinct_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each distinct line, ranked by bytes."""
    return w.distinct_lines(_lines(spark, tables_dir))


def run_distinct_lines_report(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, int]:
    """Write the distinct lines in order and return the number of input lines read."""
    read = Observation("lines_read")
    lines = _lines(spark, tables_dir).observe(read, F.count(F.lit(1)).alias("lines"))
    result = w.distinct_lines(lines)
    write_ordered_lines(result, F.col("line"), ["position"], out)
    return result, read.get["lines"]


def route_hello_java_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines exactly 'hello' or 'java' with their route."""
    return w.exact_routes(_lines(spark, tables_dir)).select("file_name", "line_no", "route")


def run_route_hello_java_lines(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write each route to ``route=<name>/`` as ``line 1`` lines."""
    result = w.exact_routes(_lines(spark, tables_dir))
    write_routed(result, "route", F.concat(F.col("line"), F.lit(" 1")), out)
    return result


def route_hello_lines_with_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its byte offset, formatted by whether it contains 'hello'."""
    return w.offset_routes(_lines(spark, tables_dir), "hello")


def run_route_hello_lines_with_offsets(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write each route's text lines under ``route=<name>/``."""
    result = route_hello_lines_with_offsets(spark, tables_dir)
    write_routed(result, "route", F.col("text"), out)
    return result


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token with its line and position."""
    return w.token_rows(_lines(spark, tables_dir), strip_punctuation=True)


def line_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte offset of every line in its file."""
    return w.line_offsets(_lines(spark, tables_dir)).select("file_name", "line_no", "offset")


def sorted_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines ranked by bytes, duplicates kept."""
    return w.sorted_lines(_lines(spark, tables_dir))


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word: occurrences and files holding it."""
    return w.document_frequency(_lines(spark, tables_dir))


def top_words_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent words of each file."""
    return w.top_words_per_file(_lines(spark, tables_dir), 5)


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent words from mergeable bounded-memory summaries, with estimated counts."""
    return sketches.frequent_words(_lines(spark, tables_dir))


def text_line_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per text folder and byte-length band."""
    return w.line_length_histogram(_lines(spark, tables_dir))


def text_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word and file: how often it occurs, and in which lines."""
    return w.search_index(_lines(spark, tables_dir))


def run_text_search_index(spark: SparkSession, tables_dir: str, out: str, buckets: int = 64) -> DataFrame:
    """Write the index for ``linesmith.operators.words.find_word``, replacing ``out``."""
    result = text_search_index(spark, tables_dir)
    w.write_search_index(result, out, buckets)
    return result


# DuckDB SQL that states each job's result over the ``text_lines`` table.

WORD_COUNT_SQL = f"""WITH {TEXT_TOKENS}
SELECT token AS word, count(*) AS n FROM text_tokens GROUP BY token"""

WORD_COUNT_RAW_SQL = f"""WITH {TEXT_TOKENS}
SELECT token AS word, count(*) AS n FROM raw_tokens GROUP BY token"""

WORDS_BY_FREQUENCY_SQL = f"""WITH {TEXT_TOKENS},
counts AS (SELECT token AS word, count(*) AS n FROM raw_tokens GROUP BY token)
SELECT row_number() OVER (ORDER BY n, word) AS position, word, n FROM counts"""

DISTINCT_LINES_SQL = """SELECT line, row_number() OVER (ORDER BY line) AS position
FROM (SELECT DISTINCT line FROM text_lines)"""

ROUTE_HELLO_JAVA_LINES_SQL = """SELECT file_name, line_no, line AS route FROM text_lines WHERE line IN ('hello', 'java')"""

LINE_OFFSETS_SQL = """SELECT file_name, line_no,
       CAST(coalesce(sum(octet_length(encode(line)) + 1) OVER (PARTITION BY file_name ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS offset
FROM text_lines"""

ROUTE_HELLO_LINES_WITH_OFFSETS_SQL = f"""WITH offsets AS ({LINE_OFFSETS_SQL.replace('SELECT file_name, line_no,', 'SELECT file_name, line_no, line,', 1)})
SELECT file_name, line_no, CASE WHEN contains(line, 'hello') THEN 'match' ELSE 'other' END AS route, "offset",
       CASE WHEN contains(line, 'hello') THEN line || ' ' || "offset" ELSE line || '==' || "offset" END AS text
FROM offsets"""

TOKENIZE_LINES_SQL = f"""WITH s AS (
  SELECT file_name, line_no, {split_sql("translate(line, ',.:', '   ')", ' ', "' '")} AS t
  FROM text_lines
)
SELECT file_name, line_no, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS token_no, unnest(t) AS token FROM s"""

SORTED_LINES_SQL = """SELECT row_number() OVER (ORDER BY line) AS position, line FROM text_lines"""

WORD_DOCUMENT_FREQUENCY_SQL = f"""WITH {TEXT_TOKENS}
SELECT token AS word, count(*) AS n, count(DISTINCT file_name) AS files FROM text_tokens WHERE token <> '' GROUP BY token"""

TOP_WORDS_PER_FILE_SQL = f"""WITH {TEXT_TOKENS},
counts AS (SELECT file_name, token AS word, count(*) AS n FROM text_tokens WHERE token <> '' GROUP BY 1, 2),
ranked AS (SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM counts)
SELECT * FROM ranked WHERE rank <= 5"""

TEXT_LINE_LENGTH_HISTOGRAM_SQL = """SELECT coalesce(string_split(file_name, '/')[2], '') AS kind,
       CAST(CASE WHEN octet_length(encode(line)) = 0 THEN 0 ELSE floor(log2(octet_length(encode(line)))) + 1 END AS INTEGER) AS band,
       count(*) AS lines, max(octet_length(encode(line))) AS max_bytes
FROM text_lines GROUP BY 1, 2"""

TEXT_SEARCH_INDEX_SQL = f"""WITH {TEXT_TOKENS}
SELECT token AS word, file_name, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos
FROM text_tokens WHERE token <> '' GROUP BY token, file_name"""
