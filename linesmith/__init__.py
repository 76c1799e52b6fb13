"""linesmith: batch and streaming analytics over raw log and delimited-text lines on Spark.

Every job starts from *line tables*: DataFrames with one row per input line,
``file_name``, ``line_no`` (0-based within the file) and ``line`` (or ``raw``
bytes for GBK exports).  They can be read from Parquet copies of the input or
from the text files themselves (``linesmith.sources``).  Parsing, validation,
aggregation, ranking and routing are plain DataFrame transformations built
from Spark's own expressions, so Catalyst prunes columns, pushes filters to the
scan and plans partial aggregation before every shuffle.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
