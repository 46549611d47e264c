"""Strict parsing of raw JSON lines. Run with ``VARIANT_SETTINGS``; each line is parsed once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    expr,
    isnull,
    lit,
    regexp_substr,
    reverse,
    split,
    when,
)

from tallybrook.functions.order_json import (
    ORDER_COLUMNS,
    is_blank,
    json_type,
    parse_json_with_sentinel,
    extract_json_object,
    cast_variant_strict,
)


def checked_orders(lines: DataFrame) -> DataFrame:
    """Parse and validate the ``value`` column, adding the four order fields and a ``verdict``.

    The verdict is ``blank``, ``broken``, the name of the first invalid field, or ``valid``.
    """
    fields_ddl = ", ".join(f"{name}: variant" for name in ORDER_COLUMNS)
    fields = {
        name: cast_variant_strict(f"document.{name}", dtype)
        for name, dtype in ORDER_COLUMNS.items()
    }
    verdict = when(is_blank("value"), "blank").when(isnull("document"), "broken")
    for name in fields:
        verdict = verdict.when(isnull(name), name)
    parsed_df = _with_parsed_document(lines, f"struct<{fields_ddl}>").withColumns(
        fields
    )
    return parsed_df.withColumn("verdict", verdict.otherwise("valid")).drop("document")


def parse_orders_with_repairs(lines: DataFrame) -> DataFrame:
    """Add the four order fields, repairing three known producer errors.

    These are ids as strings of digits, dates as ``dd/MM/yyyy``, and ``orderStatus`` in place of a
    missing or null status. Values are not trimmed. Fields that still cannot be parsed are null.
    """

    def get_string_field(name: str) -> Column:
        return cast_variant_strict(f"document.{name}", "string")

    def parse_quoted_id(name: str) -> Column:
        return when(
            get_string_field(name).rlike(r"^[0-9]+\z"),
            get_string_field(name).try_cast("bigint"),
        )

    day_first_date = regexp_substr(
        get_string_field("order_date"), lit(r"^\d\d/\d\d/\d{4}\z")
    )
    is_status_missing = expr(
        "document.order_status IS NULL OR is_variant_null(document.order_status)"
    )
    repairs = {
        "order_id": parse_quoted_id("order_id"),
        "order_date": array_join(reverse(split(day_first_date, "/")), "-").try_cast(
            "date"
        ),
        "order_customer_id": parse_quoted_id("order_customer_id"),
        "order_status": when(is_status_missing, get_string_field("orderStatus")),
    }
    fields = {
        name: coalesce(cast_variant_strict(f"document.{name}", dtype), repairs[name])
        for name, dtype in ORDER_COLUMNS.items()
    }
    fields_ddl = ", ".join(
        f"{name}: variant" for name in (*ORDER_COLUMNS, "orderStatus")
    )
    return (
        _with_parsed_document(lines, f"struct<{fields_ddl}>")
        .withColumns(fields)
        .drop("document")
    )


def top_level_fields(lines: DataFrame, *keep: str) -> DataFrame:
    """Return a ``field_name`` and ``json_type`` row per field of each well-formed JSON object."""
    return (
        _with_parsed_document(lines, "map<string, variant>")
        .selectExpr(*keep, "explode_outer(document) AS (field_name, field)")
        # A plain explode would make Spark add a filter below it that parses every line again.
        .filter("field_name IS NOT NULL")
        .select(*keep, "field_name", json_type("field").alias("json_type"))
    )


def _with_parsed_document(lines: DataFrame, schema: str) -> DataFrame:
    parsed_df = lines.withColumn("parsed", parse_json_with_sentinel("value"))
    return parsed_df.select(
        *lines.columns, extract_json_object("parsed", "value", schema).alias("document")
    )
