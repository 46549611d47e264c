"""Per-word language scoring from scripts and byte n-grams, smoothed by Viterbi decoding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallybrook.llm.batches import sizes_to_offsets, offsets_to_parent_indices
from tallybrook.llm.words import ALPHABETIC, TokenizedTexts, utf8_bytes

# Unicode ranges of the major scripts. All other letters map to script ID 0.
SCRIPT_RANGES = {
    "latin": [(0x41, 0x2AF), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "gurmukhi": [(0xA00, 0xA7F)],
    "gujarati": [(0xA80, 0xAFF)],
    "tamil": [(0xB80, 0xBFF)],
    "telugu": [(0xC00, 0xC7F)],
    "kannada": [(0xC80, 0xCFF)],
    "malayalam": [(0xD00, 0xD7F)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x137F)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}
NUM_SCRIPTS = len(SCRIPT_RANGES) + 1

MAX_NGRAM_LENGTH = 4

# Knuth's multiplicative hash constant for 32-bit values.
HASH_MULTIPLIER = np.uint32(2654435761)


def tokenize_letters(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of letters, including combining marks."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]", " "
    )
    return TokenizedTexts(cleaned, ALPHABETIC)


def detect_scripts(vocabulary: pa.Array) -> np.ndarray:
    """Return the script ID of each word's first letter."""
    initials = pc.utf8_slice_codeunits(vocabulary, 0, 1).dictionary_encode()
    code_points = np.array(
        [ord(letter) for letter in initials.dictionary.to_pylist()], np.int64
    )
    script_ids = np.zeros(len(code_points), np.int64)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for low, high in ranges:
            script_ids[(code_points >= low) & (code_points <= high)] = script_id
    return script_ids[initials.indices.to_numpy()]


def iter_ngram_buckets(
    vocabulary: pa.Array, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash buckets and word indices for the byte n-grams of space-padded words, for each n."""
    space, separator = (pa.scalar(text, vocabulary.type) for text in (" ", ""))
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise(space, vocabulary, space, separator)
    )
    word_indices = offsets_to_parent_indices(offsets)
    ngrams = np.zeros(len(data) + 1, np.uint32)
    for lookahead in range(min(MAX_NGRAM_LENGTH, len(data))):
        ngrams = ngrams[:-1] << 8 | data[lookahead:]
        within_word = word_indices[: len(ngrams)] == word_indices[lookahead:]
        buckets = ngrams[within_word] * HASH_MULTIPLIER >> (32 - bits)
        yield buckets.astype(np.intp), word_indices[lookahead:][within_word]


def score_words(
    vocabulary: pa.Array, weights: np.ndarray, script_mask: np.ndarray
) -> np.ndarray:
    """Compute each word's log probability per language, relative to its most likely language.

    ``weights`` has one row of n-gram log probabilities per language. ``script_mask[script]`` marks
    the candidate languages for a script; all other languages score negative infinity.
    """
    scores = np.zeros((len(weights), len(vocabulary)))
    for buckets, word_indices in iter_ngram_buckets(
        vocabulary, weights.shape[1].bit_length() - 1
    ):
        for lang_scores, lang_weights in zip(scores, weights, strict=True):
            lang_scores += np.bincount(
                word_indices, lang_weights[buckets], len(vocabulary)
            )
    # N-grams of different lengths are highly correlated, so average over the lengths.
    scores = np.where(
        script_mask[detect_scripts(vocabulary)], scores.T / MAX_NGRAM_LENGTH, -np.inf
    )
    return scores - scores.max(axis=1, keepdims=True)


def viterbi(
    scores: np.ndarray, codes: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Assign each word a language, maximising its text's total score minus switch penalties.

    Word ``i`` has scores ``scores[codes[i]]``, and ``offsets`` marks the text boundaries. Decoding
    is vectorised across texts. They are sorted by descending length, so the texts still active at
    any step form a prefix.
    """
    lengths = np.diff(offsets)
    text_order = np.argsort(-lengths)
    active_counts = np.searchsorted(
        -lengths[text_order], -np.arange(lengths.max(initial=0))
    )
    step_offsets = sizes_to_offsets(active_counts)
    step_ids = offsets_to_parent_indices(step_offsets)
    word_indices = (
        offsets[text_order][np.arange(len(codes)) - step_offsets[step_ids]] + step_ids
    )
    step_ranges = list(
        zip(step_offsets[:-1].tolist(), step_offsets[1:].tolist(), strict=True)
    )

    path_scores = scores[codes[word_indices]]
    for (prev_low, _), (low, high) in zip(step_ranges, step_ranges[1:], strict=False):
        prev_scores = path_scores[prev_low : prev_low + high - low]
        switch_scores = prev_scores.max(axis=1, keepdims=True) - switch_penalty
        path_scores[low:high] += np.maximum(prev_scores, switch_scores)

    labels = path_scores.argmax(axis=1)
    can_stay = path_scores >= path_scores.max(axis=1, keepdims=True) - switch_penalty
    for (prev_low, _), (low, high) in zip(
        step_ranges[-2::-1], step_ranges[::-1], strict=False
    ):
        prev_indices = np.arange(prev_low, prev_low + high - low)
        next_labels = labels[low:high]
        stay_mask = can_stay[prev_indices, next_labels]
        labels[prev_indices[stay_mask]] = next_labels[stay_mask]
    languages = np.empty(len(codes), np.int64)
    languages[word_indices] = labels
    return languages
