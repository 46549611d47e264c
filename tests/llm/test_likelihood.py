"""Tests for lattice likelihoods against brute-force enumeration of all segmentations."""

from __future__ import annotations

import math
import os
import random
import string
import tracemalloc
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from tallybrook.llm.lattice import SubwordLattice
from tallybrook.llm.likelihood import (
    EXPONENTS,
    EM_ITERATIONS,
    PRIOR_PIECES,
    score_likelihood,
)
from tallybrook.llm.queries import VOCABULARY_FILE
from tests.llm.corpora import (
    ascii_lower,
    create_corpus_df,
    make_edge_case_rows,
    random_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import collect_rows

LATTICE = SubwordLattice(
    {
        "▁": -2,
        "▁a": -3,
        "a": -2.5,
        "b": -3,
        "ab": -4,
        "▁ab": -5,
        "bab": -6,
        "é": -7,
        "a▁b": -30,
    }
)


def compute_log_marginals(lattice, words, exponent=1.0):
    return lattice.log_marginals(pa.array(words), lattice.log_weights([exponent]))[:, 0]


def brute_force_log_marginal(lattice, word):
    piece_probs = dict(
        zip(lattice.pieces, np.exp(lattice.log_weights([1.0])[:, 0]), strict=True)
    )

    def iter_segmentation_probs(suffix):
        if not suffix:
            yield 1.0
        for size in range(1, len(suffix) + 1):
            if suffix[:size] in piece_probs:
                yield from (
                    piece_probs[suffix[:size]] * tail_prob
                    for tail_prob in iter_segmentation_probs(suffix[size:])
                )

    return math.log(sum(iter_segmentation_probs(f" {word}".encode())))


def reference_expected_counts(lattice, word_counts, log_weights):
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(lattice.pieces)}
    piece_counts = np.zeros(len(piece_ids))
    max_piece_len = max(map(len, piece_ids))
    for word, count in word_counts.items():
        data = f" {word}".encode()
        edges = [
            (start, end, piece_ids[data[start:end]])
            for start in range(len(data))
            for end in range(start + 1, min(start + max_piece_len, len(data)) + 1)
            if data[start:end] in piece_ids
        ]
        forward, backward = np.full((2, len(data) + 1), -np.inf)
        forward[0] = backward[-1] = 0
        for start, end, piece_id in edges:
            forward[end] = np.logaddexp(
                forward[end], forward[start] + log_weights[piece_id]
            )
        for start, end, piece_id in reversed(edges):
            suffix_log_prob = log_weights[piece_id] + backward[end]
            backward[start] = np.logaddexp(backward[start], suffix_log_prob)
            piece_counts[piece_id] += count * math.exp(
                forward[start] + suffix_log_prob - forward[-1]
            )
    return piece_counts


def compute_fitted_marginals(words, word_counts, exponent):
    weights = prior = LATTICE.log_weights([exponent])[:, 0]
    for _ in range(EM_ITERATIONS):
        piece_counts = reference_expected_counts(
            LATTICE, word_counts, weights
        ) + PRIOR_PIECES * np.exp(prior)
        weights = np.log(piece_counts / piece_counts.sum())
    return LATTICE.log_marginals(pa.array(words), weights[:, None])[:, 0]


def compute_learned_marginals(words, train_counts, exponent):
    stems = {word: word.rstrip(string.punctuation) for word in words}
    suffixes = {word: word.removeprefix(stems[word]) for word in words}
    train_words = [word for word in words for _ in range(train_counts[word])]
    stem_counts = Counter(map(stems.get, train_words))
    suffix_counts = Counter(map(suffixes.get, train_words))
    count_of_counts = Counter(stem_counts.values())
    discount = (count_of_counts[1] + 0.5) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 1
    )
    fractional_counts = {
        word: train_counts[word] / stem_counts[stems[word]] for word in train_words
    }
    word_marginals = compute_fitted_marginals(words, fractional_counts, exponent)
    suffix_marginals = compute_fitted_marginals(
        list(suffixes.values()), suffix_counts, exponent
    )
    log_probs = {}
    for word, word_marginal, suffix_marginal in zip(
        words, word_marginals, suffix_marginals, strict=True
    ):
        path_scores = [math.log(discount * len(stem_counts) + 0.5) + word_marginal]
        if stems[word] in stem_counts:
            path_scores.append(
                math.log(stem_counts[stems[word]] - discount) + suffix_marginal
            )
        log_probs[word] = np.logaddexp.reduce(path_scores) - math.log(
            len(train_words) + 0.5
        )
    return log_probs


@pytest.mark.parametrize("window_bytes", [1, 2, 7, 10**6])
def test_forward_algorithm_sums_all_segmentations(monkeypatch, window_bytes):
    monkeypatch.setattr("tallybrook.llm.lattice.WINDOW_BYTES", window_bytes)
    words = [
        "".join(word) for size in range(1, 5) for word in product("abé?", repeat=size)
    ]

    assert compute_log_marginals(LATTICE, words) == pytest.approx(
        [brute_force_log_marginal(LATTICE, w) for w in words]
    )


@pytest.mark.parametrize("window_bytes", [9, 50, 10**6])
def test_expected_piece_counts_match_reference(monkeypatch, window_bytes):
    monkeypatch.setattr("tallybrook.llm.lattice.WINDOW_BYTES", window_bytes)
    words = [
        "".join(word) for size in range(5) for word in product("abé?", repeat=size)
    ]
    counts = np.arange(len(words)) % 7 + 0.5
    weights = LATTICE.log_weights([1.0])

    actual = LATTICE.expected_uses(pa.array(words), counts, weights)

    word_counts = dict(zip(words, counts, strict=True))
    assert actual == pytest.approx(
        reference_expected_counts(LATTICE, word_counts, weights[:, 0])
    )


def test_counts_every_byte_of_word_longer_than_window():
    words = pa.array(["a", "abé" * 50_000, "b"])
    counts = np.array([1, 2, 3])

    piece_counts = LATTICE.expected_uses(words, counts, LATTICE.log_weights([1.0]))

    assert piece_counts @ [len(piece) for piece in LATTICE.pieces] == pytest.approx(
        2 + 2 * 200_001 + 3 * 2
    )


def test_word_probabilities_sum_to_one():
    lattice = SubwordLattice({"▁": -1, "▁a": -1, "a": -2, "aa": -3, "rare": -50})

    assert np.exp(
        compute_log_marginals(lattice, ["a" * n for n in range(60)])
    ).sum() == pytest.approx(1)


def test_long_word_does_not_underflow():
    short, long, longer = compute_log_marginals(
        LATTICE, ["ab" * 1000, "ab" * 2000, "ab" * 3000]
    )

    assert longer - long == pytest.approx(long - short)


def measure_marginal_and_peak_bytes(lattice, word):
    tracemalloc.start()
    try:
        return (
            compute_log_marginals(lattice, [word])[0],
            tracemalloc.get_traced_memory()[1],
        )
    finally:
        tracemalloc.stop()


def test_multi_megabyte_word_uses_bounded_memory():
    once, twice = (
        brute_force_log_marginal(LATTICE, "abé" * repeats) for repeats in (1, 2)
    )

    actual, peak_bytes = measure_marginal_and_peak_bytes(LATTICE, "abé" * 500_000)

    assert actual == pytest.approx(once + 499_999 * (twice - once), rel=1e-9)
    assert peak_bytes < 40 << 20


def test_long_word_without_split_points_uses_bounded_memory(monkeypatch):
    monkeypatch.setattr("tallybrook.llm.lattice.WINDOW_BYTES", 500)
    lattice = SubwordLattice({"▁": -1, "=": -2, "==": -3, "=====": -4})
    size = 20_000
    weights = dict(zip(lattice.pieces, lattice.log_weights([1.0])[:, 0], strict=True))
    forward = [weights[b" "]]
    for end in range(1, size + 1):
        path_scores = [
            forward[end - step] + weights[b"=" * step]
            for step in (1, 2, 5)
            if step <= end
        ]
        forward.append(np.logaddexp.reduce(path_scores))

    actual, peak_bytes = measure_marginal_and_peak_bytes(lattice, "=" * size)

    assert actual == pytest.approx(forward[-1], rel=1e-9)
    assert peak_bytes < 1 << 20


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a published vocabulary"
)
def test_pretrained_vocabulary_scores_real_words_higher():
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    lattice = SubwordLattice.from_sentencepiece(path)
    words = ["language", "gnlauega", "日本\x00"]

    actual = compute_log_marginals(lattice, words)

    assert actual == pytest.approx(
        [brute_force_log_marginal(lattice, word) for word in words]
    )
    assert actual[0] > actual[1] + 10


@pytest.mark.parametrize(
    "frequent_words", [10**9, 1500], ids=["all_broadcast", "rare_ones_joined"]
)
def test_document_scores_match_brute_force(spark, frequent_words):
    rng = random.Random(6)
    rows = [
        *((i, f"AB {random_text(rng, i)} abab held{i}") for i in range(30)),
        *make_edge_case_rows(),
    ]
    tokenized_docs = [[*split_words(ascii_lower(row[1])), None] for row in rows]
    train_counts = Counter(
        token
        for row, tokens in zip(rows, tokenized_docs, strict=True)
        if (row[0] or 0) % 3
        for token in tokens
    )
    words = sorted({token for tokens in tokenized_docs for token in tokens[:-1]})
    total = train_counts.total()
    counts = [train_counts[word] for word in words]
    exponent = max(
        EXPONENTS,
        key=lambda power: compute_log_marginals(LATTICE, words, power) @ counts,
    )
    log_probs = compute_learned_marginals(words, train_counts, exponent)
    eos_prob = (train_counts[None] + 0.5) / (total + 1)
    expected = [
        (
            row[0],
            len(tokens),
            sum(token in train_counts for token in tokens),
            total,
            sum(
                math.log10(
                    (train_counts[t] + 0.5) / (total + (len(train_counts) + 1) / 2)
                )
                for t in tokens
            ),
            (
                sum(log_probs[t] + math.log(1 - eos_prob) for t in tokens[:-1])
                + math.log(eos_prob)
            )
            / math.log(10),
        )
        for row, tokens in zip(rows, tokenized_docs, strict=True)
    ]

    docs = add_conflicting_columns(create_corpus_df(spark, rows))
    scores_df = score_likelihood(
        docs, LATTICE, expr("doc_id % 3 != 0"), EXPONENTS, frequent_words
    )

    def sort_by_doc_id(results):
        return sorted((str(doc_id), metrics) for doc_id, *metrics in results)

    assert sort_by_doc_id(collect_rows(scores_df.drop("score_per_token"))) == [
        (doc_id, pytest.approx(metrics, rel=1e-9))
        for doc_id, metrics in sort_by_doc_id(expected)
    ]


def test_held_out_scores_are_close_to_unigram_baseline(spark):
    rng = random.Random(7)
    docs = create_corpus_df(
        spark, [(doc_id, random_text(rng, 100)) for doc_id in range(120)]
    )

    scores_df = score_likelihood(docs, LATTICE, expr("doc_id < 100")).filter(
        "doc_id >= 100"
    )

    actual, baseline = zip(
        *collect_rows(scores_df.select("score", "base_score")), strict=True
    )
    assert len(actual) == 20
    assert actual == pytest.approx(baseline, rel=0.03)


def test_learned_probabilities_sum_to_one_and_ignore_held_out_texts(spark):
    lattice = SubwordLattice({"▁": -1, "▁a": -1, "a": -2, "aa": -3, "rare": -50})
    train_rows = [(-1, "a aa aa aaaa " * 20_000 + "aaaaaaa")]

    def compute_scores(sizes):
        docs = create_corpus_df(
            spark, [*train_rows, *((size, "a" * size) for size in sizes)]
        )
        scores_df = score_likelihood(docs, lattice, expr("doc_id < 0"))
        return dict(collect_rows(scores_df.select("doc_id", "score")))

    scores = compute_scores(range(60))

    assert 0.98 < sum(10 ** (scores[size] - scores[0]) for size in range(1, 60)) <= 1
    assert compute_scores([3] * 50) == pytest.approx(
        {-1: scores[-1], 3: scores[3]}, rel=1e-9
    )


def test_all_tokens_are_unknown_without_training_data(spark):
    scores_df = score_likelihood(
        create_corpus_df(spark, [(1, "ab ab")]), LATTICE, lit(None).cast("boolean")
    )

    lattice_score = (
        2 * brute_force_log_marginal(LATTICE, "ab") + 3 * math.log(0.5)
    ) / math.log(10)
    assert collect_rows(scores_df) == [
        pytest.approx((1, 3, 0, 0, 0, lattice_score, lattice_score / 3))
    ]
