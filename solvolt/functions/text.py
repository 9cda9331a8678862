"""Text cleanup for delivered labels and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.strip() sees it: Java's Unicode \s
# (space, tab, line breaks, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000) plus the separators U+001C-U+001F.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"
_INNER_SPACE = r"(?U)[\s\x{1c}-\x{1f}]+"


def strip_label(c: Column) -> Column:
    """Remove surrounding Unicode whitespace; inner whitespace stays."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_header(c: Column) -> Column:
    """Trim a header name and collapse inner whitespace runs to one space."""
    return F.regexp_replace(strip_label(c), _INNER_SPACE, " ")


def base_name(c: Column) -> Column:
    """The text after the last '/' of a path (the whole text when there is none)."""
    return F.substring_index(c, "/", -1)


def iso_date(c: Column) -> Column:
    """A ``YYYY-MM-DD`` calendar date, or NULL for any other text or an impossible date."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
