"""Word tokens of free-text lines.

Tokens are the pieces between single spaces; leading and doubled spaces give
empty tokens, trailing ones give none, and the empty line is one empty token.
With ``strip_punctuation`` the marks ``,`` ``.`` ``:`` first become spaces.
Case, tabs, carriage returns and Unicode are kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linesmith.functions.fields import split_fields

# The punctuation marks that the word count replaces by spaces.
PUNCTUATION = ",.:"


def tokens(line: Column, strip_punctuation: bool = True) -> Column:
    """Array of the line's tokens."""
    if strip_punctuation:
        line = F.translate(line, PUNCTUATION, " " * len(PUNCTUATION))
    return split_fields(line, " ")
