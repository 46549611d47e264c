"""Document quality scoring with gradient-boosted trees trained on text statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, shiftrightunsigned, xxhash64

from tallybrook.llm.batches import map_text_features
from tallybrook.llm.boosting import BoostingParams, BoostedTrees, fit_forest
from tallybrook.llm.corpus import materialize, text_or_empty
from tallybrook.llm.text_statistics import TextStatistics
from tallybrook.llm.words import byte_class, mark_duplicates

# Maximum number of labelled documents collected for training, at about 100 bytes per row.
MAX_TRAINING_ROWS = 200_000

# The fraction of a text's bytes in each of these classes is used as a feature.
BYTE_CLASSES = {
    "capitals": byte_class(rb"[A-Z]"),
    "small_letters": byte_class(rb"[a-z]"),
    "digits": byte_class(rb"[0-9]"),
    "non_ascii": byte_class(rb"[\x80-\xFF]"),
    "white_space": byte_class(rb"\s"),
    "stops": byte_class(rb"[.,;:]"),
    "exclamations": byte_class(rb"[!?]"),
    "other_signs": byte_class(rb"[^\w\s.,;:!?\x80-\xFF]"),
}


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    params: BoostingParams = BoostingParams(),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that ``quality`` is 1, for each input row.

    Scores depend only on the text, and empty or null texts are scored too. ``labels`` has columns
    ``doc_id`` and ``quality``. Label rows with a null in either are ignored, and multiple labels
    for one document are averaged. With no labels, every score is 0.5.
    """
    features = materialize(document_features(docs), "quality-features")
    return predict_quality(
        features, fit_quality_model(features, labels, params, max_training_rows)
    )


def document_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``features`` array for each input row."""
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    return map_text_features(texts, _extract_features, "features array<float>")


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    params: BoostingParams = BoostingParams(),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> BoostedTrees:
    """Fit on up to ``max_training_rows`` labelled documents, sampled by lowest id hash."""
    labels = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    examples = features.join(labels.agg(avg("quality").alias("label")), "doc_id")
    examples = materialize(examples, "quality-examples")
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 1) / float(1 << 63)
    # Downsample before the top-k so that each partition does not emit a full sample of its own.
    downsampled = examples.filter(
        sample_key * examples.count() < 2 * max_training_rows + 100
    )
    sample = (
        downsampled.orderBy(sample_key, "features").limit(max_training_rows).toArrow()
    )
    feature_matrix = _to_matrix(sample["features"].combine_chunks())
    return fit_forest(feature_matrix, sample["label"].to_numpy(), params)


def predict_quality(features: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row produced by ``document_features``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.probabilities(_to_matrix(batch["features"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return features.mapInArrow(score_batches, "doc_id long, score double")


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    values = list_array.flatten().to_numpy()
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def _extract_features(texts: pa.Array) -> dict:
    statistics = TextStatistics(texts)
    words = statistics.words
    counts = statistics.counts()
    text_sizes = np.diff(words.bounds)
    word_sizes = words.ends - words.starts
    line_counts = statistics.lines_where()

    def count_matching_words(pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(words.vocabulary, pattern)
        return words.total(matches.to_numpy(zero_copy_only=False)[words.codes])

    ends_sentence = pc.match_substring_regex(statistics.lines, r"[.!?\"]\s*$")
    per_byte = [statistics.bytes_in(class_mask) for class_mask in BYTE_CLASSES.values()]
    per_word = [
        counts["word_chars"],
        counts["n_symbols"],
        counts["n_repeat_words"],
        words.total(word_sizes <= 3),
        words.total(word_sizes > 15),
        words.total(~mark_duplicates(words.codes.astype(np.uint64), words.owners)),
        count_matching_words(r"^\pL+[.,;:]?$"),
        count_matching_words(r"^\pL"),
    ]
    per_line = [
        counts["n_words"],
        counts["n_dup_lines"],
        statistics.lines_where(statistics.line_words <= 3),
        statistics.lines_where(ends_sentence.to_numpy(zero_copy_only=False)),
    ]
    groups = ((per_byte, text_sizes), (per_word, words.counts), (per_line, line_counts))
    ratios = [
        metric / np.maximum(total, 1) for metrics, total in groups for metric in metrics
    ]
    return {
        "features": list(
            np.column_stack([words.counts, line_counts, *ratios]).astype(np.float32)
        )
    }
