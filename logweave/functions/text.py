"""Text helpers shared by every parser: control-character trimming and JVM-style splitting.

All helpers build native Spark Column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions._cols import as_col

# Every character from U+0000 to U+0020: the set removed by a JVM-style String.trim().
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def trim_ctl(c) -> Column:
    """Remove leading and trailing characters at or below U+0020 (Spark's trim removes only spaces)."""
    return F.trim(as_col(c), F.lit(CONTROL_AND_SPACE))


def jvm_split(c, sep: str) -> Column:
    """Split like java.lang.String.split(sep) with a one-character separator.

    Empty items inside the text are kept, trailing empty items are dropped, an empty string gives
    one empty item and a string made only of separators gives none. NULL stays NULL.
    """
    col = as_col(c)
    s = re.escape(sep)
    stripped = F.regexp_replace(col, f"{s}+\\z", "")
    only_separators = (F.length(col) > 0) & (F.length(stripped) == 0)
    return (
        F.when(col.isNull(), F.lit(None))
        .when(only_separators, F.array().cast("array<string>"))
        .otherwise(F.split(stripped, s, -1))
    )


def plain_split(c, sep: str) -> Column:
    """Split keeping every field, trailing empty ones included (field-by-position parsing)."""
    return F.split(as_col(c), re.escape(sep), -1)


def field(parts: Column, position: int) -> Column:
    """The 1-based field of a split result, NULL when the line is too short."""
    return F.get(parts, position - 1)
