"""Text expressions: whitespace stripping, placeholder blanking and chart labels."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts (tabs, line breaks, the
# Unicode space separators and the ASCII file/group/record/unit separators).
# Cleaning strips exactly these from both ends of a value.
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

# Whole values that spreadsheets write for a missing cell; they become ''.
TEXT_PLACEHOLDERS = ("nan", "None", "NaN")

LABEL_WIDTH = 15


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (Spark's trim keeps tabs)."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Null -> '', strip outer whitespace, then a placeholder value -> ''. Never null."""
    s = strip_ws(c)
    return F.when(s.isNull(), F.lit("")).when(s.isin(*TEXT_PLACEHOLDERS), F.lit("")).otherwise(s)


def short_label(c: Column | str, width: int = LABEL_WIDTH) -> Column:
    """Labels longer than `width` code points become their first `width` plus '...'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.char_length(col) > width, F.concat(F.substring(col, 1, width), F.lit("..."))).otherwise(col)
