"""Text cleaning, normalization and comparison."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's Alnum class is ASCII-only and faster to match than explicit character ranges.
_SEPARATORS = r"\P{Alnum}+"


def trim_to_null(text: Column | str) -> Column:
    """Trim spaces (but not tabs or other whitespace), returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only ASCII whitespace."""
    return ~text.rlike(r"\S")


def normalize_alphanumeric(text: Column | str) -> Column:
    """Lowercase the text and replace each run of characters outside a-z and 0-9 with one space.

    Accents are not folded: 'Söhne' becomes 's hne'. Nulls are preserved.
    """
    return F.regexp_replace(F.lower(text), _SEPARATORS, " ")


def normalize(text: Column | str) -> Column:
    """Normalize text for comparison: apply `normalize_alphanumeric`, trim, and map null to ''."""
    return F.coalesce(F.trim(normalize_alphanumeric(text)), F.lit(""))


def words(normalized: Column | str) -> Column:
    """Split normalized text into words, preserving order. Empty text yields an empty array."""
    return F.array_remove(F.split(normalized, " "), "")


def tokenize_query(query: str) -> list[str]:
    """Tokenize a search query using the same rules that `normalize` applies to stored text."""
    return re.findall("[a-z0-9]+", query.lower())


def word_count(normalized: Column | str) -> Column:
    """Count the words in normalized text without splitting it."""
    length = F.octet_length(normalized)
    num_spaces = length - F.octet_length(F.replace(normalized, F.lit(" ")))
    return F.when(length == 0, 0).otherwise(num_spaces + 1)


def title_case(text: Column | str) -> Column:
    """Capitalize each run of letters, so that 'b2b sales' becomes 'B2B Sales'."""
    runs = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")


def contains_ignoring_case(text: Column | str, substring: str) -> Column:
    """Check for a literal substring; false for null. Uppercasing lets 'STRASSE' match 'Straße'."""
    return F.coalesce(F.upper(text).contains(F.upper(F.lit(substring))), F.lit(False))
