"""Detect direct identifiers (PII): email addresses, IP addresses, card and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    forall,
    inline,
    length,
    lit,
    lower,
    regexp_replace,
    split,
    struct,
    when,
)

from tallybrook.llm.spans import with_span_offsets, matches_with_gaps

# Maps each kind to its regex and a prefilter character that every match contains. The possessive
# quantifiers and lookbehinds do not change the matches, but prevent quadratic time and stack
# overflows on long runs.
IDENTIFIER_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", "[0-9]"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+"),
}


def find_identifiers(texts: DataFrame) -> DataFrame:
    """Return one row per identifier in ``texts``, with offsets from ``with_span_offsets``.

    ``texts`` must have ``doc_key`` and ``text`` columns. IP address octets must be at most 255,
    card numbers need 12 to 19 digits and a valid Luhn check digit, and phone numbers need 9 to 15
    digits. A match that fails validation is dropped entirely.
    """
    patterns = [
        struct(lit(kind).alias("kind"), lit(pattern).alias("pattern"))
        for kind, (pattern, _) in IDENTIFIER_PATTERNS.items()
    ]
    prefilter_chars = "".join(chars for _, chars in IDENTIFIER_PATTERNS.values())
    matches = (
        texts.filter(col("text").rlike(f"[{prefilter_chars}]"))
        .select("doc_key", "text", inline(array(*patterns)))
        .select("doc_key", "kind", inline(matches_with_gaps(col("pattern"))))
    )
    return with_span_offsets(matches).filter(
        _is_valid_identifier(col("kind"), col("value"))
    )


def normalise_identifier(kind: Column, value: Column) -> Column:
    """Return the canonical form: digits only for card and phone numbers, otherwise lowercase."""
    return when(kind.isin("card", "phone"), _extract_digits(value)).otherwise(
        lower(value)
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_identifier(kind: Column, value: Column) -> Column:
    digits = _extract_digits(value)
    octets_in_range = forall(
        split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    passes_luhn = call_function("luhn_check", digits)
    return (
        when(kind == "ip", octets_in_range)
        .when(kind == "card", length(digits).between(12, 19) & passes_luhn)
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(True)
    )
