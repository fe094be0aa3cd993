"""Text helpers shared by the cleaning, validation and rule jobs.

All helpers build native Column expressions, so they run inside Spark's
generated code and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value is blank when it is made only of Unicode white space or the
# information separators U+001C..U+001F (the characters Python's str.strip
# removes); the empty string is blank too.
BLANK_PATTERN = r"(?U)\A[\s\x{1c}-\x{1f}]*\z"

# Leading or trailing Unicode white space.
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"

# First date-looking run: four digits, dash, two digits, dash, two digits.
DATE_TEXT_PATTERN = r"\d{4}-\d{2}-\d{2}"


def is_blank(text: Column) -> Column:
    """True when a non-null string is empty or only white space; null stays null."""
    return text.rlike(BLANK_PATTERN)


def is_null_or_blank(text: Column) -> Column:
    """True for null, empty or white-space-only text; never null."""
    return F.coalesce(text.isNull() | is_blank(text), F.lit(False))


def strip_space(text: Column) -> Column:
    """Removes leading and trailing Unicode white space."""
    return F.regexp_replace(text, EDGE_SPACE_PATTERN, "")


# Number text; casts alone would also take "NaN", "Infinity" and a type letter ("2.5d").
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def number(text: Column, as_type: str = "double") -> Column:
    """The text as a number; null if it is not one or does not fit the type."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(as_type))


def decimal_comma_number(text: Column, as_type: str = "double") -> Column:
    """Reads number text written with a decimal comma ("200,123" -> 200.123).

    Every comma becomes a dot (the comma is never a thousands mark), edge white
    space is ignored, and text that is then not a number gives null.
    """
    cleaned = strip_space(F.regexp_replace(text, ",", "."))
    return number(cleaned, as_type)


def extract_date_text(text: Column) -> Column:
    """First yyyy-MM-dd looking run, "" when there is none, null for null."""
    return F.regexp_extract(text, DATE_TEXT_PATTERN, 0)


# Longest text that gets an exact-match keyword copy in a document index.
KEYWORD_MAX = 256


def keyword(text: Column, max_len: int = KEYWORD_MAX) -> Column:
    """Exact-match copy of a text field, left out (null) above ``max_len`` characters."""
    return F.when(F.length(text) <= max_len, text)
