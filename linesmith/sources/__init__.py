"""Readers that turn input into line tables (file_name, line_no, line) and file tables."""

from linesmith.sources.tables import (
    LINE_TABLES,
    read_line_table,
    read_member_lines,
    table_path,
)
from linesmith.sources.gbk import decode_gbk, decoded_member_lines
from linesmith.sources.files import (
    file_inventory,
    file_names,
    read_binary_lines,
    read_text_lines,
)

__all__ = [
    "LINE_TABLES",
    "read_line_table",
    "read_member_lines",
    "table_path",
    "decode_gbk",
    "decoded_member_lines",
    "file_inventory",
    "file_names",
    "read_binary_lines",
    "read_text_lines",
]
