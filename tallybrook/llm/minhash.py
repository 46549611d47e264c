"""Word shingling, circulant MinHash signatures (Li and Li, 2022) and exact Jaccard verification."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tallybrook.llm.batches import sizes_to_offsets
from tallybrook.llm.words import GOLDEN_GAMMA, TokenizedTexts, mix64, mark_duplicates

# Size of the hash space that shingles are mapped into and that both permutations operate on.
UNIVERSE_SIZE = 1 << 20

# Number of shingles processed per batch when computing a long document's signature.
SIGNATURE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two documents are near-duplicates if the Jaccard similarity of their ``shingle_words``-word
    shingle sets is at least ``threshold``. Each LSH band has ``band_rows`` rows, and the number of
    bands is chosen to keep the false negative rate below ``miss_chance`` for pairs exactly at the
    threshold. The rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 5
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError("threshold must lie in (0, 1], and a shingle needs a word")

    @property
    def bands(self) -> int:
        if self.threshold == 1:
            return 1
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-(self.threshold**self.band_rows))
        )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so comparisons at the boundary are exact."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return both permutations. The second wraps around so each circular shift is a slice."""
        rng = np.random.default_rng(self.seed)
        first, second = (
            rng.permutation(UNIVERSE_SIZE).astype(np.int32) for _ in range(2)
        )
        return first, np.append(second, second[: self.bands * self.band_rows - 1])

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's distinct shingles and the text index of each hash.

        Texts are ASCII-lowercased. A text shorter than ``shingle_words`` yields a single shingle,
        and a text with no words yields none.
        """
        words = TokenizedTexts(pc.ascii_lower(texts))
        ngrams, is_shingle = words.ngrams(self.shingle_words)
        is_shingle[words.offsets[:-1][words.counts > 0]] = True
        ngrams = ngrams[is_shingle]
        text_indices = words.owners[is_shingle]
        is_first = ~mark_duplicates(ngrams, text_indices)
        return ngrams[is_first].view(np.int64), text_indices[is_first]

    def sign(
        self, texts: pa.Array, permutations: tuple[np.ndarray, np.ndarray]
    ) -> dict:
        """Return each text's shingle count, 128-bit set fingerprint and one LSH bucket per band.

        The first permutation is applied to the shingle set. Element ``k`` of the signature is the
        minimum, over the permuted set, of the second permutation shifted by ``k`` positions.
        """
        initial_perm, circulant_perm = permutations
        shifts = sliding_window_view(circulant_perm, self.bands * self.band_rows)
        shingles, text_indices = self.shingles(texts)
        sizes = np.bincount(text_indices, minlength=len(texts))
        positions = initial_perm[shingles % UNIVERSE_SIZE]
        signatures = np.full((len(texts), shifts.shape[1]), UNIVERSE_SIZE, np.int32)
        fingerprints = []
        for signature, (start, stop) in zip(
            signatures, pairwise(sizes_to_offsets(sizes)), strict=True
        ):
            fingerprints.append(xxhash.xxh3_128_digest(np.sort(shingles[start:stop])))
            for batch_start in range(start, stop, SIGNATURE_BATCH_SIZE):
                shifted = shifts[
                    positions[
                        batch_start : min(batch_start + SIGNATURE_BATCH_SIZE, stop)
                    ]
                ]
                np.minimum(signature, shifted.min(axis=0), out=signature)
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_rows):
            minhashes = signatures[:, row :: self.band_rows].astype(np.uint64)
            buckets = mix64(buckets * GOLDEN_GAMMA + minhashes)
        return {
            "n_shingles": sizes,
            "fingerprint": fingerprints,
            "buckets": list(buckets.view(np.int64)),
        }

    def merge(self, texts: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Merge the cluster labels of near-duplicates in a small batch by exact Jaccard similarity.

        Texts that already share a label are not compared. A merged cluster keeps its lowest label.
        """
        shingles, text_indices = self.shingles(texts)
        sizes = np.bincount(text_indices, minlength=len(texts))
        bitsets = _build_shingle_bitsets(shingles, text_indices, len(texts))
        numerator, denominator = self.ratio
        labels = labels.copy()
        for i in range(len(texts) - 1):
            candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            intersection = np.bitwise_count(bitsets[candidates] & bitsets[i]).sum(
                axis=1, dtype=np.int64
            )
            union = sizes[i] + sizes[candidates] - intersection
            matches = candidates[intersection * denominator >= union * numerator]
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[i])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels


def _build_shingle_bitsets(
    shingles: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Build one bitset per text, with a bit for each shingle that occurs in more than one text."""
    _, codes, doc_freqs = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = (doc_freqs > 1)[codes]
    bit_indices = (np.cumsum(doc_freqs > 1) - 1)[codes[is_shared]]
    bitsets = np.zeros((n_texts, bit_indices.max(initial=0) // 64 + 1), np.uint64)
    masks = np.uint64(1) << (bit_indices % 64).astype(np.uint64)
    np.bitwise_or.at(bitsets, (text_indices[is_shared], bit_indices // 64), masks)
    return bitsets
