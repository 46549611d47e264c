"""Lattice of all segmentations of a word into pieces from an existing subword vocabulary."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tallybrook.llm.batches import offsets_to_parent_indices
from tallybrook.llm.words import utf8_bytes

# SentencePiece's marker for the space before a word.
WORD_START = "▁"

# A lattice uses far more memory than its text, so build it in windows of this many bytes.
WINDOW_BYTES = 1 << 16


class SubwordLattice:
    """Subword pieces and their log scores, which may be unnormalised and are never modified.

    All 256 bytes are added as fallback pieces with the lowest score, so any word can be segmented.
    Pieces that span a space are excluded, so a text's probability factorises over its words and
    each distinct word only needs to be scored once.
    """

    def __init__(self, log_scores: Mapping[str, float]) -> None:
        pieces = {
            bytes([byte]): min(log_scores.values(), default=0.0) for byte in range(256)
        }
        for piece, score in log_scores.items():
            if piece and WORD_START not in piece[1:]:
                pieces[piece.replace(WORD_START, " ").encode()] = score
        self.pieces = list(pieces)
        self.log_scores = np.array(list(pieces.values()))

        # Store the trie as two arrays: each node's (parent, byte) transition key and its piece ID.
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        )
        node_ids = {
            prefix: node_id for node_id, prefix in enumerate([b"", *prefixes], start=-1)
        }
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        self._steps = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._piece_at = np.array([piece_ids.get(prefix, -1) for prefix in prefixes])

    @classmethod
    def from_sentencepiece(cls, path: str) -> SubwordLattice:
        """Load a SentencePiece model. Unigram model scores are already log probabilities.

        BPE models store negated merge ranks instead, detected by all scores being integers.
        Frequent pairs are merged first, so ranks are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(model.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if np.array_equal(scores, np.floor(scores)):
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        return cls(dict(zip(model.id_to_piece(ids), scores, strict=True)))

    def log_weights(self, exponents: Sequence[float]) -> np.ndarray:
        """Return normalised piece log probabilities, one column per exponent applied to the scores."""
        weights = np.outer(self.log_scores, exponents)
        return weights - np.logaddexp.reduce(weights, axis=0)

    def log_marginals(self, words: pa.Array, log_weights: np.ndarray) -> np.ndarray:
        """Compute the natural log of each word's probability, summed over all its segmentations.

        A *cut point* is a position that no piece spans. Every segmentation passes through it, so a
        word's probability factorises over the blocks between cut points. Even a multi-megabyte
        word, such as encoded data or a script without spaces, splits into short blocks.

        A window can end at any position. Paths that cross its end are carried over as extra edges
        from the start of the next window, so memory stays bounded even when there are no cut
        points, as in a long line of dashes.
        """
        data, word_offsets = utf8_bytes(pc.binary_replace_slice(words, 0, 0, " "))
        marginals = np.zeros((len(words), log_weights.shape[1]))
        carryover = log_weights[:0]
        for offset in range(0, len(data), WINDOW_BYTES):
            width = min(WINDOW_BYTES, len(data) - offset)
            starts, ends, piece_ids = self._edges(data[offset:], width)
            starts = np.append(starts, np.zeros(len(carryover), np.int64))
            ends = np.append(ends, np.arange(len(carryover)) + 1)
            cuts = _find_cut_points(starts, ends)
            forward = _forward_pass(
                cuts, starts, ends, np.concatenate([log_weights[piece_ids], carryover])
            )
            word_indices = (
                np.searchsorted(word_offsets, offset + cuts[:-1], side="right") - 1
            )
            np.add.at(marginals, word_indices, forward[np.minimum(cuts[1:], width)])
            carryover = forward[width + 1 :] - forward[width]
        return marginals

    def expected_uses(
        self, words: pa.Array, word_counts: np.ndarray, log_weights: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece, given the word frequencies in ``word_counts``.

        Each segmentation is weighted by its probability under the single column of ``log_weights``.
        Windows end at word boundaries. Only words longer than a window are split, and pieces that
        would span such a split are ignored.
        """
        data, word_offsets = utf8_bytes(pc.binary_replace_slice(words, 0, 0, " "))
        piece_counts = np.zeros(len(self.pieces))
        offset = 0
        while offset < len(data):
            last_boundary = word_offsets[
                np.searchsorted(word_offsets, offset + WINDOW_BYTES, side="right") - 1
            ]
            width = last_boundary - offset if last_boundary > offset else WINDOW_BYTES
            starts, ends, piece_ids = self._edges(data[offset : offset + width], width)
            posteriors = _compute_edge_posteriors(starts, ends, log_weights[piece_ids])
            word_indices = (
                np.searchsorted(word_offsets, offset + starts, side="right") - 1
            )
            piece_counts += np.bincount(
                piece_ids, posteriors * word_counts[word_indices], len(piece_counts)
            )
            offset += width
        return piece_counts

    def _edges(self, data: np.ndarray, width: int) -> list[np.ndarray]:
        """Return the start, end and ID of every piece that starts in the first ``width`` bytes."""
        starts = np.arange(width)
        nodes = np.full(width, -1)
        edges = []
        for length in count(1):
            n_in_bounds = np.searchsorted(starts, len(data) - length, side="right")
            starts = starts[:n_in_bounds]
            nodes = nodes[:n_in_bounds]
            nodes = self._steps.get_indexer(nodes * 256 + data[starts + length - 1])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            piece_ids = self._piece_at[nodes]
            matches = np.flatnonzero(piece_ids >= 0)
            edges.append(
                (starts[matches], starts[matches] + length, piece_ids[matches])
            )
            if not len(starts):
                return [np.concatenate(column) for column in zip(*edges, strict=True)]


def _find_cut_points(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the sorted positions that no edge spans, including the first and last."""
    max_ends = np.zeros(ends.max() + 1, np.int64)
    np.maximum.at(max_ends, starts + 1, ends)
    return np.flatnonzero(np.maximum.accumulate(max_ends) == np.arange(len(max_ends)))


def _compute_edge_posteriors(
    starts: np.ndarray, ends: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each edge's posterior probability within its block using forward-backward."""
    cuts = _find_cut_points(starts, ends)
    length = cuts[-1]
    forward = _forward_pass(cuts, starts, ends, weights)
    backward = _forward_pass(
        length - cuts[::-1], length - ends, length - starts, weights
    )[::-1]
    block_totals = forward[cuts[offsets_to_parent_indices(cuts)[starts] + 1]]
    forward[cuts] = backward[cuts] = 0
    return np.exp(forward[starts] + weights + backward[ends] - block_totals)[:, 0]


def _forward_pass(
    cuts: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the log total weight of all paths to each position from the preceding cut point.

    The recurrence is vectorised across blocks and advances one byte at a time.
    """
    block_starts = cuts[offsets_to_parent_indices(cuts)[starts]]
    depths = ends - block_starts
    order = np.argsort(depths * cuts[-1] + block_starts, kind="stable")
    # Blocks are independent, so edges leaving a cut point read from position 0, which has weight 1.
    sources = np.where(starts == block_starts, 0, starts)[order]
    targets, weights = ends[order], weights[order]
    is_first_edge = np.diff(targets, prepend=-1) != 0
    forward = np.full((cuts[-1] + 1, weights.shape[1]), -np.inf)
    forward[0] = 0
    depth_offsets = np.flatnonzero(np.diff(depths[order], prepend=0))
    for low, high in pairwise([*depth_offsets.tolist(), len(order)]):
        path_weights = forward.take(sources[low:high], axis=0) + weights[low:high]
        (first_edges,) = is_first_edge[low:high].nonzero()
        forward[targets[low:high][first_edges]] = np.logaddexp.reduceat(
            path_weights, first_edges
        )
    return forward
