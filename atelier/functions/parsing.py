"""Lenient parsing of the text columns landed in bronze.

Every bronze business column is text exactly as extracted. Cleaning turns it
into typed values with one rule: text that does not parse becomes NULL, so the
validity filters that follow can drop the row. All helpers are JVM-side
``Column`` expressions; a regular expression guards each cast so that the
result does not depend on the session's ANSI setting or on Spark's permissive
string casts (``'1.5'`` to int, ``'2025'`` to date).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits, surrounded by spaces only.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *$"
# Dot as the decimal separator; no exponent, no thousands separator.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_TIME_TEXT = r"^\s*\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:.*)?\s*$"

TRUE_WORDS = ("t", "true", "y", "yes", "1")
FALSE_WORDS = ("f", "false", "n", "no", "0")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: str | Column) -> Column:
    """Text to a 32-bit int; NULL for anything but a signed integer in range."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast("int"))


def to_long(c: str | Column) -> Column:
    """Text to a 64-bit long; NULL for anything but a signed integer in range."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast("bigint"))


def to_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Text with a dot separator to DECIMAL(p, s), rounded half up; NULL on
    commas, units, words or overflow."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast(f"decimal({precision},{scale})"))


def to_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text to a date; impossible dates such as 2025-02-30 are NULL."""
    c = col_of(c)
    return F.when(c.rlike(ISO_DATE_TEXT), c.try_cast("date"))


def to_timestamp(c: str | Column) -> Column:
    """ISO date-time text (space or ``T``, optional fraction and zone) to a
    timestamp read in the session time zone (UTC for this library). A date
    alone is its midnight; a time or a year alone is NULL."""
    c = col_of(c)
    return F.when(c.rlike(ISO_TIME_TEXT), c.try_cast("timestamp"))


def to_boolean(c: str | Column) -> Column:
    """t/true/y/yes/1 and f/false/n/no/0, case and surrounding spaces ignored."""
    word = F.lower(F.trim(col_of(c)))
    return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))


def normalize_code(c: str | Column) -> Column:
    """Trim leading and trailing spaces (not tabs), then lower-case."""
    return F.lower(F.trim(col_of(c)))
