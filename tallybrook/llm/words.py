"""Vectorised tokenization of text arrays, with word and n-gram hashing."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallybrook.llm.batches import sizes_to_offsets, offsets_to_parent_indices

# Odd constants from the SplitMix64 generator, used to mix the bits of 64-bit values.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of which of the 256 byte values match ``pattern``."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


# Each class includes all non-ASCII bytes, so word boundaries never split a multi-byte character.
NOT_BLANK = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
ALPHABETIC = byte_class(rb"[A-Za-z\x80-\xFF]")


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII symbols with spaces, preserving character offsets."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    values = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def mark_duplicates(
    hashes: np.ndarray, group_ids: np.ndarray, with_first: bool = False
) -> np.ndarray:
    """Flag duplicate hashes within each group. ``with_first`` also flags their first occurrence."""
    keys = pd.Series(hashes + group_ids.astype(np.uint64) * GOLDEN_GAMMA)
    return keys.duplicated(keep=False if with_first else "first").to_numpy()


class TokenizedTexts:
    """The words of non-null texts, in order. A word is a maximal run of bytes in ``word_bytes``.

    For each word, ``starts`` and ``ends`` hold its offsets in ``data``, ``owners`` the index of its
    text and ``codes`` its index in ``vocabulary``. Text ``i`` has the words
    ``offsets[i]:offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NOT_BLANK) -> None:
        self.data, self.bounds = utf8_bytes(texts)
        in_word = word_bytes.take(self.data)
        before = np.append(False, in_word)
        after = np.append(in_word, False)
        is_edge = before != after
        is_edge[self.bounds] = True
        self.starts = np.flatnonzero(is_edge & after)
        self.ends = np.flatnonzero(is_edge & before)
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)
        self.owners = offsets_to_parent_indices(self.offsets)
        buffers = map(
            pa.py_buffer,
            (sizes_to_offsets(self.ends - self.starts), self.data[in_word]),
        )
        encoded = pa.LargeStringArray.from_buffers(
            len(self.starts), *buffers
        ).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    def hashes(self) -> np.ndarray:
        return hash_texts(self.vocabulary)[self.codes]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.counts)).astype(np.float64)

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the n-gram starting at each word, and a mask of complete n-grams."""
        n_words = len(self.codes)
        padded = np.append(self.hashes(), np.zeros(length, np.uint64))
        remaining = self.offsets[1:][self.owners] - np.arange(n_words)
        hashes = np.zeros(n_words, np.uint64)
        for i in range(length):
            hashes = hashes * MIX_MULTIPLIER + padded[i : i + n_words] * (i < remaining)
        return mix64(hashes), remaining >= length

    def character_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text ``[start, end)`` code point offsets of words ``first`` to ``last``."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuations, byte_offsets)

        base = to_char_offsets(self.bounds[self.owners[first]])
        return (
            to_char_offsets(self.starts[first]) - base,
            to_char_offsets(self.ends[last]) - base,
        )
