"""Strict and lenient number readers for dirty text fields.

Spark's casts are more forgiving than the log and employee formats allow (they accept hex floats,
fractional parts in some modes and surrounding whitespace), so every reader guards the cast with a
shape check and only then uses try_cast, which also turns overflow into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions._cols import as_col
from logweave.functions.text import trim_ctl

# An optional sign and ASCII digits.
INTEGER_SHAPE = r"^[+-]?[0-9]+\z"
# A decimal or exponent number: 12, 12., 1.5, .5, 1e3, -2.5E-4.
DECIMAL_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A floating-point literal as the JVM reads it: a decimal with an optional d/f suffix, or NaN,
# Infinity or inf in any case.
FLOAT_LITERAL_SHAPE = (
    r"^(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?[df]?|nan|inf|infinity)\z"
)


def strict_long(c, trim: bool = True) -> Column:
    """The 64-bit integer of an optional sign and ASCII digits, else NULL (overflow included)."""
    t = trim_ctl(c) if trim else as_col(c)
    return F.when(t.rlike(INTEGER_SHAPE), t.try_cast("bigint"))


def strict_int(c, trim: bool = False) -> Column:
    """The 32-bit integer of an optional sign and ASCII digits, else NULL (overflow included)."""
    t = trim_ctl(c) if trim else as_col(c)
    return F.when(t.rlike(INTEGER_SHAPE), t.try_cast("int"))


def long_or_zero(c) -> Column:
    """Integer traffic: the trimmed value when it is a 64-bit integer, 0 for NULL, blank and junk."""
    return F.coalesce(strict_long(c), F.lit(0).cast("bigint"))


def exact_sum(c) -> Column:
    """Sum of 64-bit integers that may leave 64 bits on the way; NULL when the total itself does.

    The upper and lower halves are summed apart, which stays within plain integer aggregation.
    """
    value = as_col(c)
    upper, lower = F.sum(F.shiftright(value, 32)), F.sum(value.bitwiseAND(F.lit(0xFFFFFFFF)))
    return (upper.cast("decimal(38,0)") * F.lit(1 << 32).cast("decimal(11,0)") + lower).try_cast("bigint")


def is_valid_long(c) -> Column:
    """Whether the trimmed value is a 64-bit integer (never NULL)."""
    return strict_long(c).isNotNull()


def decimal_double(c) -> Column:
    """A decimal or exponent number, surrounding control characters allowed, else NULL."""
    t = trim_ctl(c)
    return F.when(t.rlike(DECIMAL_SHAPE), t.try_cast("double"))


def float_literal_double(c) -> Column:
    """A JVM floating-point literal (suffix d/f, NaN and infinities allowed), else NULL."""
    t = trim_ctl(c)
    return F.when(t.rlike(FLOAT_LITERAL_SHAPE), t.try_cast("double"))


def _lenient(parsed: Column, c, default) -> Column:
    """Blank gives the default; a value that does not parse (junk, overflow) gives 0."""
    t = trim_ctl(c)
    blank = t.isNull() | (F.length(t) == 0)
    return F.when(blank, F.lit(default)).otherwise(F.coalesce(parsed, F.lit(0).cast(parsed_type(default))))


def parsed_type(default) -> str:
    return "double" if isinstance(default, float) else "bigint"


def to_int(c, default: int = 0) -> Column:
    """Lenient 32-bit integer: blank gives `default`, junk or overflow gives 0."""
    return _lenient(strict_int(c, trim=True), c, default).cast("int")


def to_long(c, default: int = 0) -> Column:
    """Lenient 64-bit integer: blank gives `default`, junk or overflow gives 0."""
    return _lenient(strict_long(c), c, default).cast("bigint")


def to_double(c, default: float = 0.0) -> Column:
    """Lenient floating point: blank gives `default`, anything unreadable gives 0.0."""
    return _lenient(float_literal_double(c), c, float(default)).cast("double")


def int_or_default(c, default: int = 0) -> Column:
    """Trimmed 32-bit integer; blank or junk gives the default."""
    return F.coalesce(strict_int(c, trim=True), F.lit(default))


def double_or_default(c, default: float = 0.0) -> Column:
    """Trimmed decimal number; blank or junk gives the default."""
    return F.coalesce(decimal_double(c), F.lit(float(default)))
