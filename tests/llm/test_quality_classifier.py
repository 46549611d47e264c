"""Tests for the boosted-tree classifier, using held-out accuracy and a row-by-row reference."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tallybrook.llm import quality_classifier
from tallybrook.llm.boosting import fit_forest
from tallybrook.llm.quality_classifier import score_quality
from tallybrook.sources.tables import create_small_df
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    random_text,
    add_conflicting_columns,
)
from tests.support import to_multiset, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"


def is_in_ring(points):
    return (np.abs(np.hypot(points[:, 0], points[:, 1]) - 1) < 0.5).astype(float)


@pytest.fixture(scope="module")
def points():
    return np.random.default_rng(0).normal(size=(6000, 4)).astype(np.float32)


@pytest.fixture(scope="module")
def forest(points):
    return fit_forest(points[1000:], is_in_ring(points[1000:]))


def test_forest_learns_nonlinear_decision_boundary(forest, points):
    assert (
        np.mean(
            (forest.probabilities(points[:1000]) > 0.5) == is_in_ring(points[:1000])
        )
        > 0.95
    )


def test_vectorised_prediction_matches_per_tree_traversal(forest, points):
    def predict_row(point):
        log_odds = forest.bias
        for tree, leaves in enumerate(forest.leaves):
            node = 0
            while node < len(leaves) - 1:
                goes_right = (
                    point[forest.features[tree, node]] > forest.thresholds[tree, node]
                )
                node = 2 * node + (2 if goes_right else 1)
            log_odds += leaves[node - len(leaves) + 1]
        return 1 / (1 + math.exp(-log_odds))

    assert forest.probabilities(points[:50]) == pytest.approx(
        [predict_row(p) for p in points[:50]]
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_predicts_that_class(points, label):
    scores = fit_forest(points[:100], np.full(100, float(label))).probabilities(points)

    assert scores == pytest.approx(label, abs=0.01)


def test_classifies_unlabelled_documents_with_bounded_training_sample(
    spark, monkeypatch
):
    rng = random.Random(2)
    # Synthetic low-quality text: all caps, symbol noise and repetition.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ## "),
        lambda text: text[:25] * 20,
    ]
    is_good = {doc_id: doc_id % 4 > 0 for doc_id in range(800)}
    texts = {doc_id: random_text(rng, rng.randrange(20, 200)) for doc_id in is_good}
    rows = [
        (doc_id, text if is_good[doc_id] else corruptions[doc_id % 3](text))
        for doc_id, text in texts.items()
    ]
    labels = [
        *((doc_id, int(is_good[doc_id])) for doc_id in range(600)),
        (1, 1),
        (2, None),
        (None, 0),
        (9999, 0),
    ]
    training_sizes = []

    def count_and_fit(examples, *args):
        training_sizes.append(len(examples))
        return fit_forest(examples, *args)

    monkeypatch.setattr(quality_classifier, "fit_forest", count_and_fit)

    def score_docs(docs):
        return score_quality(
            docs, create_small_df(spark, LABELS_SCHEMA, labels), max_training_rows=200
        )

    scores = collect_rows(
        score_docs(
            add_conflicting_columns(
                create_corpus_df(spark, rows + make_edge_case_rows())
            )
        )
    )

    assert training_sizes == [200]
    assert Counter(row[0] for row in scores) == Counter(
        row[0] for row in rows + make_edge_case_rows()
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert all(
        (score > 0.5) == is_good[doc_id]
        for doc_id, score in scores
        if doc_id in range(600, 800)
    )
    assert to_multiset(
        score_docs(
            create_corpus_df(spark, (rows + make_edge_case_rows())[::-1]).coalesce(1)
        )
    ) == Counter(scores)


def test_scores_default_to_half_without_labels(spark):
    scores_df = score_quality(
        create_corpus_df(spark, [(1, "text"), (2, None)]),
        create_small_df(spark, LABELS_SCHEMA),
    )

    assert sorted(collect_rows(scores_df)) == [(1, 0.5), (2, 0.5)]
