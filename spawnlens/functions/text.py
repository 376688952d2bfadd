"""Column expressions for cleaning typed names and identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from names: every Unicode space separator (category Z) plus the
# control characters that count as white space (tab, line feed, vertical tab,
# form feed, carriage return, the four information separators, next line).
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"
_EDGE_WHITESPACE = rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space of any Unicode kind; null stays null."""
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name, as they are; null if either part is null."""
    return F.concat(first, F.lit(" "), last)


def strip_braces(c: Column) -> Column:
    """Remove every ``{`` and ``}``; nothing else changes."""
    return F.translate(c, "{}", "")
