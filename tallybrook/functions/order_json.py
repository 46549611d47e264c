"""The order schema and column expressions for parsing and validating raw JSON lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    expr,
    lit,
    regexp_substr,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Order column names and types, listed in storage and export order.
ORDER_COLUMNS = {
    "order_id": "bigint",
    "order_date": "date",
    "order_customer_id": "bigint",
    "order_status": "string",
}

# Accept standard JSON only, and do not parse digit strings such as "123" as days since the epoch.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "enableDateTimeParsingFallback": "false",
}

# Session settings that allow duplicate JSON keys; the last value is used.
VARIANT_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

LEADING_DATE_PATTERN = r"^\d{4}-\d\d-\d\d(?=[ T]|\z)"


def is_blank(line_col: str) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return btrim(line_col, lit(" \t")) == ""


def parse_json_with_sentinel(line_col: str) -> Column:
    """Parse a line as the JSON array ``[line, hash]``, using the line's hash as a sentinel.

    Spark ignores anything after the first JSON value. Here trailing content either invalidates the
    array or displaces the sentinel, which a line cannot forge as it cannot contain its own hash.
    """
    sentinel = xxhash64(line_col).cast("string")
    return try_parse_json(concat(lit("["), line_col, lit(","), sentinel, lit("]")))


def extract_json_object(parsed_col: str, line_col: str, target_type: str) -> Column:
    """Extract a struct or map of variants from the result of ``parse_json_with_sentinel``.

    Returns null unless the line is exactly one JSON object.
    """
    sentinel_matches = try_variant_get(parsed_col, "$[1]", "bigint") == xxhash64(
        line_col
    )
    return when(sentinel_matches, try_variant_get(parsed_col, "$[0]", target_type))


def json_type(variant_col: str) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    return expr(f"""CASE substring_index(schema_of_variant({variant_col}), '<', 1)
            WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END""")


def cast_variant_strict(variant_col: str, data_type: str) -> Column:
    """Cast a variant to ``bigint``, ``string`` or ``date``, returning null on a type mismatch.

    Types are not coerced, so quoted digits are not an integer. A date may be followed by a time.
    """
    if data_type == "date":
        date_string = regexp_substr(
            cast_variant_strict(variant_col, "string"), lit(LEADING_DATE_PATTERN)
        )
        return date_string.try_cast("date")
    return when(
        schema_of_variant(variant_col) == data_type.upper(),
        col(variant_col).try_cast(data_type),
    )
