"""Smith-Waterman local alignment of word sequences."""

from __future__ import annotations

import numpy as np

# Score for a matching word, and penalties for a substitution and for an insertion or deletion.
MATCH, MISMATCH, GAP = 2, 1, 1


def smith_waterman(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score, start and exclusive end in ``passage``.

    Only one matrix row is kept, and each row update is vectorised: with a linear gap penalty, the
    gaps along a row reduce to a cumulative maximum. Each cell encodes ``score * scale + start``, so
    the start position propagates with the score and no traceback is needed.
    """
    scale = len(passage) + 1
    initial_row = np.arange(scale)
    gap_penalties = initial_row * (GAP * scale)
    row, best_cell, best_end = initial_row, 0, 0
    for word in query:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * scale, -MISMATCH * scale
        )
        row = np.maximum(row - GAP * scale, initial_row)
        row[1:] = np.maximum(row[1:], diagonal)
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        end = int(row.argmax())
        if row[end] // scale > best_cell // scale:
            best_cell, best_end = int(row[end]), end
    return best_cell // scale, best_cell % scale, best_end


def get_candidate_ranges(
    seeds: np.ndarray, radius: int, text_length: int
) -> list[tuple[int, int]]:
    """Return the disjoint text ranges within ``radius`` of the sorted seed positions."""
    clusters = np.split(seeds, np.flatnonzero(np.diff(seeds) > 2 * radius) + 1)
    return [
        (max(cluster[0] - radius, 0), min(cluster[-1] + radius, text_length))
        for cluster in clusters
    ]
