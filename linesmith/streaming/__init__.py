"""Structured Streaming jobs over log, text and ticket files as they arrive, and incremental table merges.

Every job reads a folder with Spark's file source, whose metadata log records
which files each micro-batch took, and keeps its progress in a checkpoint
folder: after a stop, a restart resumes with the first unfinished batch, and
no file is lost or read twice.  Outputs are written per batch id with
``overwrite``, so a batch that is replayed after a failure replaces its own
earlier attempt instead of adding to it.
"""

from linesmith.streaming.changelog import latest_rows, write_batch
from linesmith.streaming.jobs import (
    hourly_traffic_stream,
    ticket_reject_stream,
    traffic_totals_stream,
    word_count_stream,
)
from linesmith.streaming.merges import merge_member_exports, merge_member_history, merge_traffic_files

__all__ = [
    "latest_rows",
    "write_batch",
    "hourly_traffic_stream",
    "ticket_reject_stream",
    "traffic_totals_stream",
    "word_count_stream",
    "merge_member_exports",
    "merge_member_history",
    "merge_traffic_files",
]
