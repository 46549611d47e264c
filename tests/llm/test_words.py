"""Tests for the vectorised word tokenizer and the helpers shared by all operators."""

from __future__ import annotations

import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybrook.llm import corpus
from tallybrook.llm.batches import iter_chunks
from tallybrook.llm.components import connected_components
from tallybrook.llm.words import TokenizedTexts
from tallybrook.sources.tables import create_small_df
from tests.llm.corpora import split_words
from tests.support import collect_rows

TEXTS = st.lists(st.text("ab \t\n\x0b\x1c é\U0001f600", max_size=12), max_size=6)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given(texts=TEXTS)
def test_words_and_spans_match_reference_regex(texts):
    tokenized = TokenizedTexts(pa.array(["sliced off", *texts], pa.string())[1:])

    words = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    assert [words[a:b] for a, b in pairwise(tokenized.offsets)] == [
        split_words(text) for text in texts
    ]
    indices = np.arange(len(words))
    spans = [
        match.span()
        for text in texts
        for match in re.finditer(corpus.WORD_PATTERN, text)
    ]
    assert list(zip(*tokenized.character_spans(indices, indices), strict=True)) == spans


@deterministic_settings
@given(texts=TEXTS)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts):
    word_lists = [split_words(text) for text in texts]
    ngrams = [
        tuple(words[i : i + 3]) for words in word_lists for i in range(len(words))
    ]

    hashes, is_complete = TokenizedTexts(pa.array(texts, pa.string())).ngrams(3)

    assert (
        len(set(hashes))
        == len(set(ngrams))
        == len(set(zip(hashes, ngrams, strict=True)))
    )
    assert is_complete.tolist() == [len(ngram) == 3 for ngram in ngrams]


def test_chunks_preserve_rows_and_stay_near_target_size():
    texts = ["x" * size for size in (4, 4, 4, 30, 0, 1, 9, 2)]
    batch = pa.record_batch({"text": texts})

    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([batch, batch.slice(0, 0)], 10)
    ]

    assert [text for chunk in chunks for text in chunk] == texts
    assert all(len("".join(chunk[:-1])) < 10 for chunk in chunks)


@pytest.mark.parametrize(
    ("rows", "size", "is_broadcast"), [(3, 400, True), (2, 400, False), (3, 300, False)]
)
def test_broadcasts_only_within_row_and_byte_thresholds(
    spark, monkeypatch, rows, size, is_broadcast
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", rows)
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", size)
    df = create_small_df(spark, "text string", [("x" * 100,)] * 3)

    assert (corpus.broadcast_if_small(df) is not df) == is_broadcast


def test_cleanup_removes_only_intermediate_tables(spark):
    existing_df = corpus.materialize(spark.range(3), "earlier")
    intermediate_files = []

    def build_result():
        intermediate_df = corpus.materialize_with_cleanup(
            lambda: existing_df.filter("id > 0"), "step"
        )
        intermediate_files.extend(
            Path(file.removeprefix("file://")) for file in intermediate_df.inputFiles()
        )
        assert all(file.exists() for file in intermediate_files)
        return intermediate_df.filter("id > 1")

    result_df = corpus.materialize_with_cleanup(build_result, "result")

    assert (result_df.count(), existing_df.count()) == (1, 3)
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def test_materialize_limits_arrow_batch_size(spark):
    def measure_batch_sizes(batches):
        yield from (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(3000, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 5000) AS text"
    )

    batch_sizes = collect_rows(
        corpus.materialize(
            texts_df.mapInArrow(measure_batch_sizes, "size long"), "sizes"
        )
    )

    assert max(batch_sizes)[0] < 1.1 * corpus.ARROW_BATCH_BYTES


def test_connected_components_of_long_path_star_and_self_loop(spark):
    path = np.random.default_rng(1).permutation(40).tolist()
    edges = [*pairwise(path), *((200, leaf) for leaf in range(100, 200)), (-5, -5)]

    components_df = connected_components(
        create_small_df(spark, "a long, b long", edges)
    )

    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in range(101, 201)),
    ]
    assert sorted(collect_rows(components_df)) == expected
