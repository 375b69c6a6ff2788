"""Column expressions for text normalization and tokenization."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
)

WHITESPACE = "\t\n\x0b\x0c\r "
# Listing every character lets Java compile the class to one bit set, which matches several times faster than ranges.
DISALLOWED_CHARS_PATTERN = f"[^{string.ascii_letters}{string.digits}{WHITESPACE}]+"


def _normalize_case_and_newlines(text: Column | str) -> Column:
    # Remove disallowed characters before lowercasing, because some non-ASCII letters lowercase to ASCII.
    trimmed = btrim(regexp_replace(text, DISALLOWED_CHARS_PATTERN, ""), lit(WHITESPACE))
    return replace(lower(trimmed), lit("\n"), lit(" "))


def normalized(text: Column | str) -> Column:
    """Normalize text to lowercase ASCII words separated by single spaces, preserving nulls.

    Removed characters are not replaced with spaces. Interior tabs and carriage returns are preserved.
    """
    return regexp_replace(_normalize_case_and_newlines(text), " {2,}", " ")


def pieces(line: Column | str) -> Column:
    """Split a line on spaces into non-empty tokens, preserving order and duplicates. Null yields an empty array."""
    return array_remove(split(coalesce(line, lit("")), " "), "")


def words(text: Column | str) -> Column:
    """Normalize text and split it into words, preserving order and duplicates. Null yields an empty array."""
    return pieces(_normalize_case_and_newlines(text))
