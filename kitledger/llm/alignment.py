"""Batched Smith-Waterman local alignment of word sequences."""

import numpy as np
import pyarrow as pa

from kitledger.llm import ragged

MATCH, MISMATCH, GAP = 2, -1, -1
ALIGNMENT_BATCH_SIZE = 128
# Each DP cell packs the alignment's start position in the passage into these low bits, and its score above them.
START_BITS = 16


def align(items: pa.Array, passages: pa.Array) -> np.ndarray:
    """Return the best local alignment of each pair of word lists as (score, passage start, exclusive passage end).

    Lists may have up to 8,000 words. Ties are broken by the earliest end position.
    """
    result = np.zeros((len(items), 3), np.int32)
    length_order = np.argsort(np.diff(ragged.list_offsets(items)))
    for batch_start in range(0, len(items), ALIGNMENT_BATCH_SIZE):
        indices = length_order[batch_start : batch_start + ALIGNMENT_BATCH_SIZE]
        result[indices] = _align_padded(
            ragged.to_padded_matrix(items.take(indices), -1),
            ragged.to_padded_matrix(passages.take(indices), -2),
        )
    return result


def _align_padded(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Fill the DP matrices row by row. With a linear gap penalty, horizontal moves reduce to a cumulative maximum."""
    match, mismatch, gap = (
        np.int32(score << START_BITS) for score in (MATCH, MISMATCH, GAP)
    )
    zero_score_row = np.arange(passages.shape[1] + 1, dtype=np.int32)
    gap_costs = zero_score_row[1:] * gap
    row = np.tile(zero_score_row, (len(items), 1))
    column_max = row.copy()
    for words in items.T:
        diagonal = row[:, :-1] + np.where(passages == words[:, None], match, mismatch)
        candidates = np.maximum(
            np.maximum(diagonal, row[:, 1:] + gap), zero_score_row[1:]
        )
        row[:, 1:] = np.maximum.accumulate(candidates - gap_costs, axis=1) + gap_costs
        np.maximum(column_max, row, out=column_max)
    ends = (column_max >> START_BITS).argmax(axis=1)
    best = column_max[np.arange(len(items)), ends]
    return np.column_stack([best >> START_BITS, best & ((1 << START_BITS) - 1), ends])
