"""Text helpers for the line-oriented input formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a JVM String.trim() removes.  Spark's
# one-argument trim() removes only spaces, so the set is passed explicitly.
EDGE_CONTROLS = "".join(chr(c) for c in range(0x21))

# An optionally signed run of digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_controls(c: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (no regular expression)."""
    return F.trim(c, F.lit(EDGE_CONTROLS))


def is_integer_text(c: Column) -> Column:
    """True when the text is an optionally signed integer (no point, no exponent)."""
    return c.rlike(INTEGER_PATTERN)


def is_decimal_text(c: Column) -> Column:
    """True when the text is a plain decimal number (no NaN, no Infinity, no hex)."""
    return c.rlike(DECIMAL_PATTERN)
