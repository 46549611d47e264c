"""Tokenizers that split a column of lines into arrays of words. A null line yields no words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    collate,
    lit,
    lower,
    regexp_extract_all,
    split,
)

# Matches a maximal sequence of Unicode letters, marks and numbers.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def space_separated(line: str) -> Column:
    """Split on single spaces, leaving tokens unchanged. Extra spaces produce empty tokens."""
    return split(line, " ")


def non_empty_words(line: str) -> Column:
    """Split on spaces and drop empty tokens."""
    return array_remove(space_separated(line), "")


def alphanumeric_words(line: str) -> Column:
    """Extract sequences of letters, marks and numbers; any other character is a delimiter."""
    return regexp_extract_all(line, lit(WORD_PATTERN), 0)


def lower_case(word: str) -> Column:
    """Lowercase using Unicode default rules. The collation avoids depending on the JVM locale."""
    return collate(lower(collate(word, "UNICODE")), "UTF8_BINARY")
