"""Tests for detecting verbatim and edited benchmark items without flagging clean documents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybrook.llm.alignment import smith_waterman
from tallybrook.llm.decontamination import (
    align_with_benchmark,
    build_contamination_report,
    decontaminate,
)
from tallybrook.sources.tables import create_small_df
from tests.llm.corpora import (
    create_corpus_df,
    replace_random_words,
    make_edge_case_rows,
    random_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import to_multiset

SEQUENCES = st.lists(st.integers(0, 3), max_size=12)
TEMPLATE = "choose which among following statements best describes outcome shown"


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i, j] + (2 if item_word == passage_word else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(item=SEQUENCES, passage=SEQUENCES)
def test_smith_waterman_matches_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))

    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


@pytest.fixture(scope="module")
def items():
    rng = random.Random(5)
    plain = [random_text(rng, 40) for _ in range(6)]
    templated = [f"{TEMPLATE} {random_text(rng, 10)}" for _ in range(30)]
    return [
        *enumerate([*plain, *templated, plain[0], None, "", "too short"]),
        (0, plain[0]),
    ]


@pytest.fixture(scope="module")
def benchmark(spark, items):
    return create_small_df(spark, "item_id long, text string", items)


@pytest.fixture(scope="module")
def cases(items):
    """Return (row, ID of the best-matching leaked item) pairs; the ID is None for clean rows."""
    rng = random.Random(7)
    texts = dict(items)
    words = texts[3].split()
    reworded = " ".join(
        [*words[:9], "that", "is", *words[9:20], *words[24:31], *words[32:]]
    )
    passages = [
        (texts[0], 0),
        (texts[1].upper().replace(" ", ",\n“"), 1),
        (replace_random_words(rng, texts[2], 10), 2),
        (reworded, 3),
        (
            f"{replace_random_words(rng, texts[1], 8)} {random_text(rng, 20_000)} {texts[4]}",
            4,
        ),
        (texts[10], 10),
        # An edited item's seed n-grams must still count as rare, however often it is repeated.
        *[(replace_random_words(rng, texts[5], 9), 5)] * 150,
        (" ".join(texts[0].split()[:9]), None),
        (" ".join(sorted(texts[0].split())), None),
        (f"{TEMPLATE} too short", None),
        *((random_text(rng, 100), None) for _ in range(100)),
    ]
    labelled_rows = [
        (
            (
                doc_id,
                f"{random_text(rng, 30)} é {passage}. {random_text(rng, 30)}",
                "a",
            ),
            item_id,
        )
        for doc_id, (passage, item_id) in enumerate(passages)
    ]
    return [
        *labelled_rows,
        labelled_rows[0],
        ((None, texts[0], None), 0),
        *((row, None) for row in make_edge_case_rows()),
    ]


def test_report_identifies_leaked_items_and_offsets(spark, items, benchmark, cases):
    docs = add_conflicting_columns(create_corpus_df(spark, (row for row, _ in cases)))

    report = build_contamination_report(docs, benchmark).toArrow()

    assert to_multiset(report.select(["doc_id", "contaminated", "item_id"])) == Counter(
        (row[0], item_id is not None, item_id) for row, item_id in cases
    )
    by_id = {row["doc_id"]: row for row in report.to_pylist()}
    assert cases[0][0][1][by_id[0]["start"] : by_id[0]["end"]] == items[0][1]
    assert (
        by_id[0]["similarity"] == by_id[1]["similarity"] == 1 > by_id[2]["similarity"]
    )
    assert (by_id[0]["n_items"], by_id[4]["n_items"]) == (1, 2)


def test_drops_only_contaminated_documents(spark, benchmark, cases, no_broadcasts):
    docs = add_conflicting_columns(create_corpus_df(spark, (row for row, _ in cases)))

    clean_df = decontaminate(docs, benchmark)

    expected = Counter(row for row, item_id in cases if item_id is None)
    assert Counter(check_and_drop_conflicting_columns(clean_df)) == expected


def test_empty_benchmark_keeps_all_documents(spark, benchmark):
    assert to_multiset(
        decontaminate(
            create_corpus_df(spark, make_edge_case_rows()), benchmark.limit(0)
        )
    ) == Counter(make_edge_case_rows())


@pytest.mark.parametrize("sharing", [17, 120])
def test_detects_leaked_text_shared_by_many_items(spark, sharing):
    rng = random.Random(11)
    passage = random_text(rng, 200)
    head = random_text(rng, 9)
    tail = random_text(rng, 9)
    texts = [f"{passage} {random_text(rng, 12)}" for _ in range(sharing)]
    texts += [f"{head} {number} {tail}" for number in range(sharing)]
    texts += [f"{TEMPLATE} {random_text(rng, 10)}" for _ in range(sharing)]
    # Of the n-grams unique to this item, only the one starting in the template survives the edits.
    words = texts[-1].split()
    words[10::3] = ["changed"] * 3
    passage_cases = [
        (passage, sharing),
        (" ".join(passage.split()[50:80]), sharing),
        (f"{head} 9999 {tail}", sharing),
        (" ".join(words), 1),
        (" ".join(words[:10]), 0),
        (" ".join(passage.split()[:12]), 0),
        (TEMPLATE, 0),
        # Add enough filler text to make the template rare in the corpus.
        (random_text(rng, 5000), 0),
    ]
    rows = enumerate(
        f"{random_text(rng, 30)} {text} {random_text(rng, 30)}"
        for text, _ in passage_cases
    )
    benchmark = create_small_df(spark, "item_id long, text string", enumerate(texts))

    report = build_contamination_report(create_corpus_df(spark, rows), benchmark)

    assert to_multiset(report.select("doc_id", "n_items")) == Counter(
        enumerate(n for _, n in passage_cases)
    )


def test_shared_template_does_not_cause_join_fanout(
    spark, items, benchmark, no_broadcasts
):
    rows = [
        (0, items[10][1]),
        *((doc_id, f"{TEMPLATE} on page {doc_id}") for doc_id in range(1, 100)),
    ]
    rows.append((100, random_text(random.Random(13), 30_000)))

    aligned_df = align_with_benchmark(create_corpus_df(spark, rows), benchmark)

    assert to_multiset(aligned_df.select("doc_id", "item_id", "leaked")) == Counter(
        [(0, 10, True)]
    )
