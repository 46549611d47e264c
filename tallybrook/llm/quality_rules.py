"""Rule-based filtering: strip boilerplate lines and drop short, repetitive or depleted documents.

Menus, banners and footers repeat across a site's documents. Lines are normalised and hashed, and
only the hashes are shuffled to compute each line's document frequency per host.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tallybrook.llm.batches import map_text_features, build_list_array
from tallybrook.llm.corpus import (
    broadcast_if_small,
    document_key,
    once,
    pack_documents,
    materialize,
    materialize_with_cleanup,
    materialize_with_row_ids,
    unpack_documents,
    text_or_empty,
)
from tallybrook.llm.decisions import join_decisions
from tallybrook.llm.text_statistics import TextStatistics
from tallybrook.llm.words import ALPHANUMERIC, normalise_texts, hash_texts, utf8_bytes
from tallybrook.operators.joins import join_summary

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_share`` of them are in repeated n-grams. It is depleted if boilerplate accounts for
    more than ``max_lost_share`` of its words.

    A line is boilerplate if it appears in more than ``max_line_documents`` documents of its host,
    regardless of host size. Short lines can repeat by chance, so they must also appear in more than
    ``max_line_share`` of the host's documents. A line is short if any occurrence has at most
    ``short_line_words`` words and its letters and digits take at most ``short_line_bytes`` in UTF-8.
    """

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_line_documents: int = 5
    max_line_share: float = 0.01
    max_lost_share: float = 0.5
    short_line_words: int = 4
    short_line_bytes: int = 40


def judge_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the text metrics, boilerplate line numbers and ``kept`` flag for each input row.

    Lines are compared on their lowercased letters and digits; lines with neither are never
    boilerplate. Documents with identical text count once, so duplication cannot deplete a document.
    All rows with a null ``host`` are treated as one host. ``removed_lines`` is zero-based. Empty or
    null texts have no words and therefore fail.
    """
    texts = docs.select(
        document_key(host), xxhash64(host).alias("host"), text_or_empty()
    ).withColumn("content", xxhash64("text"))
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    schema += ", lines array<long>, words array<long>, bytes array<long>"
    metrics = materialize_with_row_ids(
        map_text_features(texts, _compute_text_metrics, schema), "text-measures"
    )
    per_line = posexplode(arrays_zip("lines", "words", "bytes"))
    lines = (
        metrics.select("row_id", "host", "content", per_line)
        .select("row_id", "host", "content", "pos", "col.*")
        .withColumnRenamed("lines", "line")
        .filter("line IS NOT NULL")
    )
    boilerplate = materialize(
        _find_boilerplate_lines(metrics, lines, rules), "boilerplate"
    )
    removals = (
        lines.join(broadcast_if_small(boilerplate), ["host", "line"])
        .groupBy("row_id")
        .agg(
            sort_array(collect_list("pos")).alias("removed"),
            F.sum("words").alias("lost"),
        )
    )
    n_words = col("n_words")
    removed_words = coalesce("lost", lit(0))
    base_failed = (n_words < rules.min_words) | (
        col("n_repeat_words") > rules.max_repeat_share * n_words
    )
    is_depleted = removed_words > rules.max_lost_share * n_words
    return metrics.join(removals, "row_id", "left").select(
        "doc_key.doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_depleted).alias("kept"),
        is_depleted.alias("depleted"),
        removed_words.alias("removed_words"),
        coalesce("removed", array()).alias("removed_lines"),
        "doc_key",
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the documents that pass ``judge_quality``, with boilerplate lines removed."""

    def compute_edits() -> DataFrame:
        decisions = judge_quality(docs, rules, host).filter(
            "NOT kept OR size(removed_lines) > 0"
        )
        return decisions.select("doc_key", "kept", "removed_lines").distinct()

    edits = materialize_with_cleanup(compute_edits, "line-edits")
    joined = join_decisions(pack_documents(docs, host), edits, "left")
    cleaned_text = once(split("doc.text", "\n"), _join_kept_lines)
    text = when(col("kept"), cleaned_text).otherwise(col("doc.text"))
    return unpack_documents(joined.filter("kept IS NOT FALSE"), text)


def _join_kept_lines(lines: Column) -> Column:
    kept_indices = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
    return array_join(transform(kept_indices, lambda index: lines[index]), "\n")


def _find_boilerplate_lines(
    metrics: DataFrame, lines: DataFrame, rules: QualityRules
) -> DataFrame:
    doc_count = count_distinct("content")
    host_counts = metrics.groupBy("host").agg(doc_count.alias("host_documents"))
    is_short = (col("words") <= rules.short_line_words) & (
        col("bytes") <= rules.short_line_bytes
    )
    is_frequent = col("documents") > rules.max_line_share * col("host_documents")
    return (
        lines.groupBy("host", "line")
        .agg(doc_count.alias("documents"), bool_or(is_short).alias("is_short"))
        .filter(col("documents") > rules.max_line_documents)
        .transform(join_summary, host_counts, "host")
        .filter(~col("is_short") | is_frequent)
        .select("host", "line")
    )


def _compute_text_metrics(texts: pa.Array) -> dict:
    statistics = TextStatistics(texts)
    hashes, byte_lengths = _hash_normalised_lines(statistics.lines)
    per_line = {"lines": hashes, "words": statistics.line_words, "bytes": byte_lengths}
    return statistics.counts() | {
        name: build_list_array(values, statistics.line_owners, len(texts))
        for name, values in per_line.items()
    }


def _hash_normalised_lines(lines: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the hash (null if empty) and byte length of each line's lowercased alphanumerics."""
    data, offsets = utf8_bytes(normalise_texts(lines))
    is_alphanumeric = ALPHANUMERIC.take(data)
    offsets = offsets - np.searchsorted(np.flatnonzero(~is_alphanumeric), offsets)
    buffers = map(pa.py_buffer, (offsets, data[is_alphanumeric]))
    normalised = pa.LargeStringArray.from_buffers(len(lines), *buffers)
    byte_lengths = np.diff(offsets)
    return (
        pa.array(hash_texts(normalised).view(np.int64), mask=byte_lengths == 0),
        byte_lengths,
    )
