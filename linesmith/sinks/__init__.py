"""Writers for text reports, routed outputs and tables."""

from linesmith.sinks.text import (
    delimited,
    write_lines,
    write_ordered_lines,
    write_routed,
    write_table,
)

__all__ = ["delimited", "write_lines", "write_ordered_lines", "write_routed", "write_table"]
