"""Tests for language identification on synthetic languages and for Viterbi decoding."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tallybrook.llm.batches import sizes_to_offsets
from tallybrook.llm.language_id import fit_language_model, identify_languages
from tallybrook.llm.language_model import viterbi, score_words
from tallybrook.sources.tables import create_small_df
from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tests.support import collect_rows

SYLLABLES = {
    "north": "sch ung ein ber keit ö en ta".split(),
    "south": "ción ado que ll os ñ en ta".split(),
    "east": "ка ро ни ще ва по".split(),
}


def generate_text(rng, language, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (language, generate_text(rng, language, 40))
        for language in [*SYLLABLES, "north"] * 10
    ]
    rows += [(None, "unlabelled"), ("north", None), ("silent", "12 !")]
    return fit_language_model(
        create_small_df(spark, "lang string, text string", rows).repartition(3)
    )


@pytest.mark.parametrize("penalty", [0, 1.5, 100])
def test_viterbi_matches_exhaustive_search(penalty):
    rng = np.random.default_rng(3)
    scores = rng.normal(size=(20, 3))
    offsets = sizes_to_offsets(np.array([4, 0, 7, 1, 7, 3, 0]))
    scores[:4, 0] = -np.inf
    codes = rng.integers(0, 20, offsets[-1])

    labels = viterbi(scores, codes, offsets, penalty)

    def score_path(path, start):
        switches = sum(a != b for a, b in pairwise(path))
        return (
            sum(scores[codes[start + i], label] for i, label in enumerate(path))
            - penalty * switches
        )

    for start, end in pairwise(offsets):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=end - start)
        )
        assert score_path(labels[start:end], start) == pytest.approx(best_score)


def test_excludes_languages_that_do_not_use_the_script(model):
    scores = score_words(pa.array(["жжж", "xxx", "λλλ"]), model.weights, model.writes)

    assert model.languages == ["east", "north", "south"]
    assert np.isfinite(scores).tolist() == [
        [True, False, False],
        [False, True, True],
        [True] * 3,
    ]


def test_labels_documents_and_mixed_language_spans(spark, model):
    rng = random.Random(2)
    languages = [*SYLLABLES] * 20
    parts = [
        (name, generate_text(rng, name, size))
        for name, size in zip(SYLLABLES, (15, 40, 1))
    ]
    mixed_text = " — ".join(text.upper() for _, text in parts)
    loanword_text = (
        f"{generate_text(rng, 'north', 20)} ado {generate_text(rng, 'north', 20)}"
    )
    texts = [
        *(generate_text(rng, language, 8) for language in languages),
        mixed_text,
        loanword_text,
    ]
    rows = [*enumerate(texts), (-1, "42 ́ \U0001f600"), *make_edge_case_rows()]

    predictions = collect_rows(
        identify_languages(
            add_conflicting_columns(create_corpus_df(spark, rows)), model
        )
    )

    by_id = {doc_id: result for doc_id, *result in predictions}
    assert [by_id[doc_id][0] for doc_id in range(len(texts))] == [
        *languages,
        "south",
        "north",
    ]
    _, score, spans = by_id[len(languages)]
    assert [
        (span["lang"], mixed_text[span["start"] : span["end"]].lower())
        for span in spans
    ] == parts
    assert 0.6 < score < 0.8 and len(by_id[len(languages) + 1][2]) == 1
    assert all(0 <= score <= 1 for _, _, score, _ in predictions)
    assert Counter(
        (row[0], row[1:] == ("und", 0, [])) for row in predictions
    ) == Counter((row[0], not any(map(str.isalpha, row[1] or ""))) for row in rows)


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(create_small_df(spark, "lang string, text string"))

    assert collect_rows(
        identify_languages(create_corpus_df(spark, [(1, "text")]), model)
    ) == [(1, "und", 0, [])]
