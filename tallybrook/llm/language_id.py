"""Language identification with span-level labels for multilingual texts.

Each word's script restricts its candidate languages, a naive Bayes model over byte n-grams scores
the candidates, and Viterbi decoding assigns the labels with a penalty for each language switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from tallybrook.llm.batches import iter_chunks, map_text_features, build_list_array
from tallybrook.llm.corpus import to_valid_utf8, text_or_empty
from tallybrook.llm.language_model import (
    NUM_SCRIPTS,
    tokenize_letters,
    iter_ngram_buckets,
    detect_scripts,
    viterbi,
    score_words,
)

UNDETERMINED = "und"

# The model has at most 2 ** MODEL_BITS weights, split evenly across languages.
MODEL_BITS = 23
MAX_BUCKET_BITS = 18
MAX_LANGUAGES = 4096

SMOOTHING = 0.1

# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.01

# Penalty per language switch, in nats. Roughly the evidence from a few unambiguous words.
SWITCH_PENALTY = 20.0

# Decoding stores one score per word and language, so the chunk size shrinks as languages are added.
DECODING_BYTES = 1 << 23

SPANS_TYPE = "array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Language names, their n-gram log probabilities, and a per-script mask of candidates."""

    languages: list[str]
    weights: np.ndarray
    writes: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram and script counts of documents with a non-null ``lang``.

    Languages whose texts contain no letters are excluded.
    """
    labelled = docs.filter("lang IS NOT NULL")
    labelled = labelled.select(to_valid_utf8("lang").alias("lang"), text_or_empty())
    lang_rows = labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    languages = sorted(row.lang for row in lang_rows)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it does not name languages"
        )
    bits = min(MAX_BUCKET_BITS, MODEL_BITS - (len(languages) - 1).bit_length())
    shape = (len(languages), (1 << bits) + NUM_SCRIPTS)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for chunk in iter_chunks(batches):
            for language in chunk["lang"].unique():
                texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
                counts[languages.index(language.as_py())] += _count_features(
                    texts, bits
                )
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero, "uses": counts.flat[nonzero].astype(np.int64)}
        )

    partial_counts = labelled.mapInArrow(count_partition, "cell long, uses long")
    sparse_counts = (
        partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["uses"].to_numpy()
    non_empty = np.flatnonzero(counts.any(axis=1))
    ngram_counts = counts[non_empty, :-NUM_SCRIPTS]
    script_counts = counts[non_empty, -NUM_SCRIPTS:]
    script_mask = (
        script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True)
    ).T
    # If no language uses a script, allow all languages as candidates for it.
    script_mask |= ~script_mask.any(axis=1, keepdims=True)
    return LanguageModel(
        [languages[i] for i in non_empty],
        _compute_log_probabilities(ngram_counts),
        script_mask,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id``, the primary ``lang``, a ``score`` and ``spans`` for each input row.

    Spans have a ``start`` and an exclusive ``end`` in code points. The primary language covers the
    most letters, with ties broken by name. The score, from 0 to 1, is its fraction of the letters
    times its posterior probability given the words assigned to it. The result is ``und`` with score
    0 if the text is null or has no letters, or if the model has no languages.
    """
    if not model.languages:
        model = LanguageModel(
            [UNDETERMINED], np.zeros((1, 2)), np.ones((NUM_SCRIPTS, 1), bool)
        )
    languages = model.languages
    script_mask = model.writes
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.weights)

    def label_texts(texts: pa.Array) -> dict:
        return _label(
            texts,
            LanguageModel(languages, weights_bc.value, script_mask),
            switch_penalty,
        )

    labelled = map_text_features(
        docs.select("doc_id", text_or_empty()),
        label_texts,
        f"lang string, score double, spans {SPANS_TYPE}",
        DECODING_BYTES // max(len(languages), 4),
    )
    is_known = col("lang") != UNDETERMINED
    return labelled.withColumns(
        {
            "score": when(is_known, col("score")).otherwise(0.0),
            "spans": when(is_known, col("spans")).otherwise(array()),
        }
    )


def _count_features(texts: pa.Array, bits: int) -> np.ndarray:
    """Return the n-gram counts per hash bucket, concatenated with the word counts per script."""
    words = tokenize_letters(texts)
    word_counts = np.bincount(words.codes).astype(np.float64)
    ngram_counts = np.zeros(1 << bits)
    for buckets, word_indices in iter_ngram_buckets(words.vocabulary, bits):
        ngram_counts += np.bincount(
            buckets, word_counts[word_indices], len(ngram_counts)
        )
    return np.append(
        ngram_counts,
        np.bincount(detect_scripts(words.vocabulary), word_counts, NUM_SCRIPTS),
    )


def _compute_log_probabilities(ngram_counts: np.ndarray) -> np.ndarray:
    """Compute log probabilities, smoothed with a common floor so unseen n-grams favour no language."""
    totals = ngram_counts.sum(axis=1, keepdims=True)
    return np.log(ngram_counts / totals + SMOOTHING / ngram_counts.shape[1]).astype(
        np.float32
    )


def _label(texts: pa.Array, model: LanguageModel, switch_penalty: float) -> dict:
    words = tokenize_letters(texts)
    languages = pa.array(model.languages)
    scores = score_words(words.vocabulary, model.weights, model.writes)
    labels = viterbi(scores, words.codes, words.offsets, switch_penalty)

    doc_lang_keys = words.owners * len(languages) + labels
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    letter_counts = np.bincount(
        doc_lang_keys, lengths, len(texts) * len(languages)
    ).reshape(len(texts), -1)
    primary = letter_counts.argmax(axis=1)
    primary_fraction = letter_counts.max(axis=1) / np.maximum(
        letter_counts.sum(axis=1), 1
    )
    is_primary = labels == primary[words.owners]
    log_probs = np.array(
        [words.total(np.where(is_primary, s[words.codes], 0)) for s in scores.T]
    )
    posterior = np.exp(
        log_probs[primary, np.arange(len(texts))] - np.logaddexp.reduce(log_probs)
    )

    first_words = np.flatnonzero(np.diff(doc_lang_keys, prepend=-1))
    last_words = np.flatnonzero(np.diff(doc_lang_keys, append=-1))
    spans = [
        *words.character_spans(first_words, last_words),
        languages.take(labels[first_words]),
    ]
    spans = pa.StructArray.from_arrays(spans, ["start", "end", "lang"])
    has_letter = pc.match_substring_regex(texts, r"\pL")
    return {
        "lang": pc.if_else(has_letter, languages.take(primary), UNDETERMINED),
        "score": primary_fraction * posterior,
        "spans": build_list_array(spans, words.owners[first_words], len(texts)),
    }
