"""Language-model scoring: the marginal probability of each document under a subword lattice.

A pretrained vocabulary is not adapted to the corpus, so its piece probabilities are fitted to the
training words. A word gets one extra lattice path if its *stem* (the word without trailing
punctuation) was seen in training: the stem as a single step, then the punctuation *ending* piece by
piece. As a result, "word," benefits from occurrences of "word.", while "word$$$" stays unlikely
even if it appears in the training data.

Words are counted across the corpus, each distinct word is scored once, and the scores are summed
per document. Frequent words are looked up in a broadcast table and only rare words are joined,
which avoids hot keys in the join.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    log10,
    rtrim,
    struct,
)

from tallybrook.llm.batches import map_text_features, build_list_array, map_chunks
from tallybrook.llm.corpus import materialize, materialize_with_row_ids, text_or_empty
from tallybrook.llm.lattice import SubwordLattice
from tallybrook.llm.words import TokenizedTexts, hash_texts

# A word is frequent if its relative frequency exceeds 1 / N, so fewer than N words can qualify.
MAX_FREQUENT_WORDS = 2_000_000

# Candidate exponents for the vocabulary's probabilities, from flatter to sharper distributions.
EXPONENTS = (0.75, 1.0, 1.25)

# Additive smoothing constant for the word-count baseline.
SMOOTHING = 0.5

# Expectation-maximization iterations for fitting piece probabilities. More give little improvement.
EM_ITERATIONS = 3

# Total pseudo-count for the vocabulary's prior probabilities, so no piece gets zero probability.
PRIOR_PIECES = 1000

# Word counting is more efficient on larger chunks.
COUNTING_CHUNK_BYTES = 1 << 22


def score_likelihood(
    docs: DataFrame,
    lattice: SubwordLattice,
    learn_from: Column | None = None,
    exponents: Sequence[float] = EXPONENTS,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Return log10 probabilities of the ASCII-lowercased text for each input row.

    A text's tokens are its words plus one end-of-sequence (EOS) token. ``score`` marginalizes over
    all segmentations of each word into pieces. The model is trained on the documents where
    ``learn_from`` is true (all by default). Training estimates the piece probabilities (initialized
    with the maximum-likelihood value in ``exponents``), the stem counts and the EOS probability.

    ``base_score`` is a baseline from smoothed token counts, and ``n_known`` is the number of tokens
    seen in training. The baseline treats all unseen words as a single unknown token, whereas
    ``score`` includes the cost of generating each one from pieces.

    An empty or null text consists of the EOS token only. If there is no training data, the
    vocabulary's own probabilities are used.
    """
    is_train = lit(True) if learn_from is None else coalesce(learn_from, lit(False))
    texts = docs.select("doc_id", text_or_empty(), is_train.alias("learn"))
    word_counts = materialize(_compute_word_counts(texts), "word-counts")
    n_train_docs = texts.where("learn").count()
    metrics = word_counts.selectExpr(
        "sum(seen)", "sum(learned)", "count_if(learned > 0)"
    ).first()
    n_corpus_words, n_train_words, vocab_size = (value or 0 for value in metrics)
    n_train_tokens = n_train_words + n_train_docs
    smoothed_total = n_train_tokens + SMOOTHING * (vocab_size + (n_train_docs > 0) + 1)
    eos_prob = (n_train_docs + SMOOTHING) / (n_train_tokens + 2 * SMOOTHING)

    prior = lattice.log_weights(
        [_select_best_exponent(word_counts, lattice, exponents)]
    )
    lexicon = _build_lexicon(word_counts, lattice, prior)
    metrics = {
        "known": (col("learned") > 0).cast("double"),
        "base": log10((col("learned") + SMOOTHING) / smoothed_total),
        "lattice": (col("marginal") + math.log1p(-eos_prob)) / math.log(10),
    }
    is_frequent = col("seen") > n_corpus_words / max_frequent_words
    doc_totals = _sum_word_metrics(
        texts.drop("learn"), materialize(lexicon, "lexicon"), is_frequent, metrics
    )
    n_tokens = col("n_words") + 1
    score = col("lattice") + math.log10(eos_prob)
    return doc_totals.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("known").cast("long") + int(n_train_docs > 0)).alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (col("base") + math.log10((n_train_docs + SMOOTHING) / smoothed_total)).alias(
            "base_score"
        ),
        score.alias("score"),
        (score / n_tokens).alias("score_per_token"),
    )


def _compute_word_counts(texts: DataFrame) -> DataFrame:
    """Count each word (``text``) in the corpus (``seen``) and in the training set (``learned``)."""

    def count_words(chunk: pa.RecordBatch) -> dict:
        words = TokenizedTexts(pc.ascii_lower(chunk["text"]))
        is_train = chunk["learn"].to_numpy(zero_copy_only=False)[words.owners]
        return {
            "text": words.vocabulary,
            "seen": np.bincount(words.codes),
            "learned": np.bincount(
                words.codes[is_train], minlength=len(words.vocabulary)
            ),
        }

    schema = "text string, seen long, learned long"
    partial_counts = map_chunks(
        texts.drop("doc_id"), count_words, schema, COUNTING_CHUNK_BYTES
    )
    return partial_counts.groupBy("text").agg(
        *(F.sum(name).alias(name) for name in ("seen", "learned"))
    )


def _select_best_exponent(
    word_counts: DataFrame, lattice: SubwordLattice, exponents: Sequence[float]
) -> float:
    weights = lattice.log_weights(exponents)

    def compute_log_likelihoods(chunk: pa.RecordBatch) -> dict:
        marginals = lattice.log_marginals(chunk["text"], weights)
        return {"exponent": exponents, "fit": chunk["learned"].to_numpy() @ marginals}

    train_words = word_counts.where("learned > 0")
    log_likelihoods = map_chunks(
        train_words, compute_log_likelihoods, "exponent double, fit double"
    )
    totals = dict(log_likelihoods.groupBy("exponent").sum("fit").collect())
    return max(sorted(totals), key=totals.get, default=1.0)


def _build_lexicon(
    word_counts: DataFrame, lattice: SubwordLattice, prior: np.ndarray
) -> DataFrame:
    """Return each ``word`` with its counts and its natural-log probability, ``marginal``.

    Uses absolute discounting: a discount, estimated from the stems seen once and twice, is
    subtracted from each known stem's count, and the lattice redistributes that mass over all words.
    The lattice therefore models unseen words, which resemble rare ones, so each stem is counted
    only once when fitting it.
    """
    stemmed = word_counts.withColumn("stem", rtrim("text", lit(string.punctuation)))
    stems = (
        stemmed.where("learned > 0")
        .groupBy("stem")
        .agg(F.sum("learned").alias("stem_count"))
    )
    stems = materialize(stems, "stem-counts")
    agg_exprs = (
        "sum(stem_count)",
        "count(*)",
        *(f"count_if(stem_count = {n})" for n in (1, 2)),
    )
    total, n_stems, n_once, n_twice = (
        value or 0 for value in stems.selectExpr(*agg_exprs).first()
    )
    discount = (n_once + SMOOTHING) / (n_once + 2 * n_twice + 2 * SMOOTHING)
    log_backoff_mass = math.log(discount * n_stems + SMOOTHING)

    ending = expr("substring(text, length(stem) + 1) AS ending")
    words = stemmed.join(stems, "stem", "left").select(
        *word_counts.columns, "stem_count", ending
    )
    words = materialize(words.fillna(0, "stem_count"), "stemmed-words")
    train_words = words.where("learned > 0")
    weighted_words = train_words.selectExpr("text", "learned / stem_count AS times")
    endings = train_words.groupBy(col("ending").alias("text")).agg(
        F.sum("learned").alias("times")
    )
    word_weights = _fit_piece_weights(weighted_words, lattice, prior)
    ending_weights = _fit_piece_weights(materialize(endings, "endings"), lattice, prior)

    def score_words(chunk: pa.RecordBatch) -> dict:
        with np.errstate(divide="ignore"):
            stem_score = np.log(
                np.maximum(chunk["stem_count"].to_numpy() - discount, 0)
            )
        stem_score += lattice.log_marginals(chunk["ending"], ending_weights)[:, 0]
        subword_score = (
            log_backoff_mass + lattice.log_marginals(chunk["text"], word_weights)[:, 0]
        )
        return {
            "word": chunk["text"],
            "seen": chunk["seen"],
            "learned": chunk["learned"],
            "marginal": np.logaddexp(stem_score, subword_score)
            - math.log(total + SMOOTHING),
        }

    return map_chunks(
        words, score_words, "word string, seen long, learned long, marginal double"
    )


def _fit_piece_weights(
    words: DataFrame, lattice: SubwordLattice, prior: np.ndarray
) -> np.ndarray:
    """Fit the piece log probabilities with EM, weighting each ``text`` by its ``times`` column."""

    def run_em_step(weights: np.ndarray) -> np.ndarray:
        def compute_expected_counts(chunk: pa.RecordBatch) -> dict:
            counts = lattice.expected_uses(
                chunk["text"], chunk["times"].to_numpy(), weights
            )
            return {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}

        partial_counts = map_chunks(
            words, compute_expected_counts, "piece long, uses double"
        )
        piece_counts = (
            partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        )
        log_counts = prior + math.log(PRIOR_PIECES)
        np.logaddexp.at(
            log_counts[:, 0],
            piece_counts["piece"].to_numpy(),
            np.log(piece_counts["uses"].to_numpy()),
        )
        return log_counts - np.logaddexp.reduce(log_counts)

    weights = prior
    for _ in range(EM_ITERATIONS):
        weights = run_em_step(weights)
    return weights


def _sum_word_metrics(
    texts: DataFrame,
    lexicon: DataFrame,
    is_frequent: Column,
    metrics: dict[str, Column],
) -> DataFrame:
    """Return each text's word count and the sums of its words' lexicon ``metrics``."""
    names = list(metrics)
    word_metrics = lexicon.select(
        "word", "seen", *(metrics[name].alias(name) for name in names)
    )
    frequent_words = map_text_features(
        word_metrics.where(is_frequent).select(col("word").alias("text"), *names),
        lambda words: {"hash": hash_texts(words).view(np.int64)},
        "hash long",
    )
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        frequent_words.toArrow().to_pandas().set_index("hash")
    )

    def sum_frequent_metrics(chunk: pa.Array) -> dict:
        words = TokenizedTexts(pc.ascii_lower(chunk))
        vocab_metrics: pd.DataFrame = broadcast_lookup.value.reindex(
            hash_texts(words.vocabulary).view(np.int64)
        )
        is_rare = vocab_metrics[names[0]].isna().to_numpy()[words.codes]
        rare_words = words.vocabulary.take(words.codes[is_rare])
        return {
            "n_words": words.counts,
            "rare": build_list_array(rare_words, words.owners[is_rare], len(chunk)),
            **{
                name: words.total(vocab_metrics[name].fillna(0).to_numpy()[words.codes])
                for name in names
            },
        }

    schema = ", ".join(
        ["n_words long", "rare array<string>", *(f"{n} double" for n in names)]
    )
    partial_sums = materialize_with_row_ids(
        map_text_features(texts, sum_frequent_metrics, schema), "partial-scores"
    )
    rare_sums = (
        partial_sums.select("row_id", explode("rare").alias("word"))
        .join(word_metrics, "word")
        .groupBy("row_id")
        .agg(struct(*(F.sum(name).alias(name) for name in names)).alias("rest"))
    )
    totals = (expr(f"{name} + coalesce(rest.{name}, 0) AS {name}") for name in names)
    return partial_sums.join(rare_sums, "row_id", "left").select(
        "doc_id", "n_words", *totals
    )
