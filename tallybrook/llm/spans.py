"""Find and replace text spans with built-in Spark functions, in time linear in the text length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from tallybrook.llm.corpus import once


def matches_with_gaps(pattern: Column) -> Column:
    """Return the leftmost non-overlapping matches in ``text``, each with its preceding gap size."""

    def build_match(gaps: Column, value: Column, index: Column) -> Column:
        return struct(
            index.alias("number"),
            value.alias("value"),
            length(gaps[index]).alias("gap_chars"),
            octet_length(gaps[index]).alias("gap_bytes"),
        )

    values = regexp_extract_all("text", pattern, 0)
    return once(
        split("text", pattern),
        lambda gaps: transform(
            values, lambda value, index: build_match(gaps, value, index)
        ),
    )


def select_matches(matches: Column, indices: Column) -> Column:
    """Filter ``matches_with_gaps`` to the sorted ``indices``, merging the rest into the gaps."""

    def merge_skipped(all_matches: Column, index: Column, position: Column) -> Column:
        first = when(position > 0, indices[position - 1] + 1).otherwise(0)
        skipped = F.slice(all_matches, first + 1, index - first)
        match = all_matches[index]

        def sum_gap(name: str, length_fn: Callable[[Column], Column]) -> Column:
            return aggregate(
                skipped, match[name], lambda acc, x: acc + x[name] + length_fn(x.value)
            ).alias(name)

        gaps = sum_gap("gap_chars", length), sum_gap("gap_bytes", octet_length)
        return struct(index.alias("number"), match.value.alias("value"), *gaps)

    return once(
        matches,
        lambda arr: transform(
            indices, lambda index, pos: merge_skipped(arr, index, pos)
        ),
    )


def with_span_offsets(matches_df: DataFrame) -> DataFrame:
    """Add offsets to exploded ``matches_with_gaps`` rows, per ``doc_key`` and ``kind``.

    ``start`` (inclusive) and ``end`` (exclusive) are zero-based code point offsets; ``start_byte``
    and ``end_byte`` are UTF-8 byte offsets. Rows are deduplicated, with their count in ``copies``.
    """
    deduped_df = matches_df.groupBy(*matches_df.columns).agg(count("*").alias("copies"))
    running_window = Window.partitionBy("doc_key", "kind").orderBy("number")
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    n_chars = length("value")
    n_bytes = octet_length("value")
    end = F.sum(col("gap_chars") + n_chars).over(running_window)
    end_byte = F.sum(col("gap_bytes") + n_bytes).over(running_window)
    return deduped_df.withColumns(
        {
            "start": end - n_chars,
            "end": end,
            "start_byte": end_byte - n_bytes,
            "end_byte": end_byte,
        }
    ).drop("number", "gap_chars", "gap_bytes")


def with_covered_bytes(spans_df: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Add ``covered``: the maximum ``end_byte`` of the document's preceding spans, or 0."""
    window = Window.partitionBy("doc_key").orderBy("start", *tie_breakers)
    max_prev_end = F.max("end_byte").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans_df.withColumn("covered", coalesce(max_prev_end, lit(0)))


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its ``replacement``. Spans may overlap.

    ``spans`` must be a non-empty array ordered as in ``with_covered_bytes``. The text is sliced by
    byte offset, because slicing by character would rescan it from the start each time.
    """

    def apply_replacements(data: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            size = greatest(end - start, lit(0))
            return data.substr((start + 1).cast("int"), size.cast("int")).cast("string")

        def build_segment(span: Column) -> Column:
            replacement = when(span.end_byte > span.covered, span.replacement)
            return concat_ws(
                "", slice_bytes(span.covered, span.start_byte), replacement
            )

        tail = slice_bytes(array_max(spans.getField("end_byte")), length(data))
        return concat_ws("", transform(spans, build_segment), tail)

    return once(text.cast("binary"), apply_replacements)
