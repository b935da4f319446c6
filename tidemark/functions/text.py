"""Small text helpers built from Spark's JVM-side string functions."""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and decimal digits only: a whole number.
INTEGER_PATTERN = r"[+-]?[0-9]+"
# Decimal numbers with optional fraction and exponent, or the special values
# NaN, Inf and Infinity (any case, optional sign).
NUMBER_PATTERN = r"(?i)[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|inf|infinity)"


WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (space, tab, line breaks, vertical tab, form feed)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def full_match(c: Column, pattern: str) -> Column:
    """True when the whole string matches ``pattern``; NULL for NULL input."""
    return c.rlike(f"^(?:{pattern})$")


def to_int(c: Column) -> Column:
    """Whole number within INT after stripping white space, else NULL."""
    s = strip_ws(c)
    return F.when(full_match(s, INTEGER_PATTERN), s.try_cast("int"))


def split_literal(c: Column, sep: str) -> Column:
    """Split at every occurrence of ``sep`` taken literally, keeping empty trailing fields."""
    return F.split(c, re.escape(sep), -1)


# Full-width forms of the printable ASCII characters, from U+FF01 on.
FULL_WIDTH = "".join(chr(0xFF01 + i) for i in range(94))
HALF_WIDTH = "".join(chr(0x21 + i) for i in range(94))


def typed_alike(c: Column) -> Column:
    """The same for texts that differ only in width, in a-z against A-Z, or in blanks and line breaks around them."""
    narrow = F.btrim(F.translate(c, FULL_WIDTH, HALF_WIDTH), F.lit(" \t\r\n"))
    return F.translate(narrow, ascii_lowercase, ascii_uppercase)
