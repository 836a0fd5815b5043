"""Smith-Waterman local alignment of two sequences of word hashes."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best alignment score and its word span ``[start, end)`` in the passage."""

    score: int
    start: int
    end: int


def align(
    query: np.ndarray, passage: np.ndarray, score_mask: np.ndarray | None = None
) -> Alignment:
    """Return the best local alignment, breaking ties by earliest end. A reverse pass finds its start.

    Query words where ``score_mask`` is false get no match reward and no gap penalty when skipped.
    """
    score_mask = np.ones(len(query), bool) if score_mask is None else score_mask
    score, query_end, end = _find_best_cell(query, score_mask, passage)
    _, _, length = _find_best_cell(
        query[:query_end][::-1], score_mask[:query_end][::-1], passage[:end][::-1]
    )
    return Alignment(score, end - length, end)


def _find_best_cell(
    query: np.ndarray, score_mask: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the score, row and column of the leftmost best cell, keeping one matrix row in memory."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_idx, (word, is_scored) in enumerate(
        zip(query, score_mask.tolist(), strict=True), start=1
    ):
        diagonal_scores = row[:-1] + np.where(
            passage == word, MATCH * is_scored, MISMATCH
        )
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP * is_scored), 0)
        # With a linear gap penalty, the best score after skipping passage words is a running maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        col_idx = int(row.argmax())
        if (row[col_idx], -col_idx) > (best[0], -best[2]):
            best = (int(row[col_idx]), row_idx, col_idx)
    return best
