"""Per-text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallybrook.llm.batches import offsets_to_parent_indices
from tallybrook.llm.words import TokenizedTexts, byte_class, hash_texts, mark_duplicates

SYMBOLS = byte_class(rb"[#*$%&|<>]")

# UTF-8 leading bytes of non-whitespace characters, so each character is counted once.
WORD_CHARACTERS = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")

# A word counts as repeated if it is in an n-gram of this length that occurs 2+ times in its text.
REPEAT_WINDOW = 3


class TextStatistics:
    """Word, line and byte statistics for non-null texts. Lines are split on line feeds."""

    def __init__(self, texts: pa.Array) -> None:
        self.count = len(texts)
        self.words = TokenizedTexts(texts)
        bin_ids = offsets_to_parent_indices(self.words.bounds) * 256 + self.words.data
        self.byte_counts = np.bincount(bin_ids, minlength=256 * self.count).reshape(
            -1, 256
        )

        lines = pc.split_pattern(texts, "\n")
        self.lines = lines.flatten()
        self.line_owners = offsets_to_parent_indices(lines.offsets.to_numpy())
        line_feeds_before = np.arange(len(self.lines)) - self.line_owners
        line_ends = (
            np.cumsum(pc.binary_length(self.lines).to_numpy()) + line_feeds_before
        )
        self.line_words = np.diff(
            np.searchsorted(self.words.starts, line_ends), prepend=0
        )

    def bytes_in(self, byte_mask: np.ndarray) -> np.ndarray:
        return self.byte_counts[:, byte_mask].sum(axis=1)

    def lines_where(self, mask: np.ndarray | bool = True) -> np.ndarray:
        """Count the non-blank lines selected by ``mask`` in each text."""
        return np.bincount(
            self.line_owners[(self.line_words > 0) & mask], minlength=self.count
        )

    def counts(self) -> dict[str, np.ndarray]:
        """Count words, word characters, symbols, duplicate lines and repeated words per text."""
        return {
            "n_words": self.words.counts,
            "word_chars": self.bytes_in(WORD_CHARACTERS),
            "n_symbols": self.bytes_in(SYMBOLS),
            "n_dup_lines": self.lines_where(
                mark_duplicates(hash_texts(self.lines), self.line_owners)
            ),
            "n_repeat_words": self._repeated_words(),
        }

    def _repeated_words(self) -> np.ndarray:
        ngrams, is_complete = self.words.ngrams(REPEAT_WINDOW)
        starts = np.flatnonzero(is_complete)
        starts = starts[
            mark_duplicates(ngrams[starts], self.words.owners[starts], with_first=True)
        ]
        is_repeated = np.zeros(len(ngrams), bool)
        for offset in range(REPEAT_WINDOW):
            is_repeated[starts + offset] = True
        return np.bincount(self.words.owners[is_repeated], minlength=self.count)
