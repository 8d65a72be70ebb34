"""Smith-Waterman local alignment of two sequences of word hashes."""

from typing import NamedTuple

import numpy as np


class Alignment(NamedTuple):
    """The score of an optimal local alignment, and the range of word positions it spans in the passage."""

    score: int
    words: range


class ScoringScheme(NamedTuple):
    """The per-word match reward, mismatch penalty and gap (insertion or deletion) penalty."""

    match: int = 2
    mismatch: int = 1
    gap: int = 1

    def _best_cell(self, item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
        """Return the maximum score and the item and passage positions where it first occurs.

        The scoring matrix is filled one row at a time. The gap penalty is linear, so a cumulative maximum
        handles all gaps within a row in one vectorised step.
        """
        gap_penalties = self.gap * np.arange(len(passage) + 1)
        row = np.zeros_like(gap_penalties)
        best = (0, 0, 0)
        for position, word in enumerate(item, 1):
            diagonal_scores = row[:-1] + np.where(
                passage == word, self.match, -self.mismatch
            )
            row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] - self.gap), 0)
            row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
            if row[end := row.argmax()] > best[0]:
                best = int(row[end]), position, int(end)
        return best

    def align(
        self, item: np.ndarray, passage: np.ndarray, min_score: float
    ) -> Alignment | None:
        """Return the best local alignment, or ``None`` if it scores below ``min_score``, which must be positive."""
        if self.match * np.isin(item, passage).sum() < min_score:
            return None
        score, item_end, passage_end = self._best_cell(item, passage)
        if score < min_score:
            return None
        _, _, length = self._best_cell(
            item[:item_end][::-1], passage[:passage_end][::-1]
        )
        return Alignment(score, range(passage_end - length, passage_end))
