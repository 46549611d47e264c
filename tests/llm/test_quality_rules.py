"""Tests for quality rule counts, filter decisions and boilerplate removal."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallybrook.llm.quality_rules import (
    COUNT_COLUMNS,
    QualityRules,
    apply_quality_rules,
    judge_quality,
)
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    random_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, collect_rows

BANNERS = ["Accept all cookies!", "  ACCEPT all cookies\r", "accept — all “cookies”"]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        n_duplicate_lines,
        len(repeated_positions),
    )


def fails_hard_rules(text):
    n_words, *_, n_repeated = reference_counts(text)
    return n_words < 50 or 2 * n_repeated > n_words


@pytest.fixture(scope="module")
def cases():
    """Return (row, expected cleaned text) pairs; the text is None for rejected rows."""
    rng = random.Random(2)
    footer = random_text(rng, 60)
    duplicate_text = random_text(rng, 80)
    examples = []
    for host, n_banners in [("busy", 6), ("quiet", 5), (None, 6)]:
        for banner in (BANNERS * 2)[:n_banners]:
            head = random_text(rng, 30)
            tail = random_text(rng, 30)
            text = f"{banner}\n{head}\n\n----\n{banner}\n{tail}\n"
            examples.append(
                (text, host, text if host == "quiet" else f"{head}\n\n----\n{tail}\n")
            )
    for n_words in (1, 30, 59, 60, 61, 200):
        body = random_text(rng, n_words)
        examples.append((f"{body}\n{footer}", "busy", body if n_words >= 60 else None))
    examples += [(duplicate_text, "busy", duplicate_text)] * 20
    examples += [
        (random_text(rng, 49), "a", None),
        ("a# *b$ %c& |<d>\na# *b$ %c& |<d>", "a", None),
    ]
    cases_with_ids = [
        ((doc_id, text, host), cleaned)
        for doc_id, (text, host, cleaned) in enumerate(examples)
    ]
    return cases_with_ids + [
        (row, None if fails_hard_rules(row[1]) else row[1])
        for row in make_edge_case_rows()
    ]


def test_counts_and_filter_decisions_match_reference(spark, cases):
    docs = add_conflicting_columns(create_corpus_df(spark, (row for row, _ in cases)))

    report_df = judge_quality(docs).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
    )

    assert to_multiset(report_df) == Counter(
        (doc_id, *reference_counts(text), fails_hard_rules(text), cleaned is not None)
        for (doc_id, text, _), cleaned in cases
    )


def test_removes_only_boilerplate_from_retained_documents(spark, cases, no_broadcasts):
    filtered_df = apply_quality_rules(
        add_conflicting_columns(create_corpus_df(spark, (row for row, _ in cases)))
    )

    expected = [
        (doc_id, cleaned, host)
        for (doc_id, _, host), cleaned in cases
        if cleaned is not None
    ]
    assert Counter(check_and_drop_conflicting_columns(filtered_df)) == Counter(expected)


def test_removes_lines_above_host_share_and_updates_n_chars(spark):
    rows = [
        (doc_id, f"own words {doc_id}\n{'often' if doc_id < 11 else 'seldom'}")
        for doc_id in range(20)
    ]
    docs = create_corpus_df(spark, rows).withColumn("n_chars", lit(-1))

    filtered_df = apply_quality_rules(
        docs, QualityRules(min_words=1, max_line_share=0.5)
    )

    assert sorted(collect_rows(filtered_df.drop("source"))) == [
        (
            (doc_id, f"own words {doc_id}", len(f"own words {doc_id}"))
            if doc_id < 11
            else (doc_id, text, -1)
        )
        for doc_id, text in rows
    ]


def test_removes_long_repeated_lines_regardless_of_host_size(spark):
    rng = random.Random(4)
    passage = random_text(rng, 60)
    cjk_line = "日本語" * 10
    # (repeated line, document count, body words per document, expected (kept, removed_words))
    line_cases = [
        (passage, 25, 20, (False, 60)),
        (passage, 25, 70, (True, 60)),
        (random_text(rng, 5), 6, 70, (True, 5)),
        (cjk_line, 6, 70, (True, 1)),
        (random_text(rng, 60), 5, 20, (True, 0)),
        (random_text(rng, 4), 50, 70, (True, 0)),
    ]
    expected = [
        (f"{random_text(rng, n_body_words)}\n{line}", outcome)
        for line, n_docs, n_body_words, outcome in line_cases
        for _ in range(n_docs)
    ]
    expected += [
        (f"page {doc_id}", (False, 0)) for doc_id in range(len(expected), 20_000)
    ]

    report_df = judge_quality(
        create_corpus_df(spark, enumerate(text for text, _ in expected))
    )

    assert to_multiset(report_df.select("doc_id", "kept", "removed_words")) == Counter(
        (doc_id, *outcome) for doc_id, (_, outcome) in enumerate(expected)
    )
