"""Find all maximal scoring segments of many sequences in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

import numpy as np

from tickerloom.llm.words import prefix_sums


def maximal_segments(scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return (start, end, score) for each maximal segment of the integer ``scores``, in order.

    These are the highest-scoring segment and, recursively, the highest-scoring ones to its left and
    right. ``bounds`` splits the scores into sequences, and no segment crosses a boundary. Only
    positive scores are visited; the prefix sums account for the rest.
    """
    sums = prefix_sums(scores)
    positive_indices = np.flatnonzero(scores > 0)
    sequence_ids = np.searchsorted(bounds, positive_indices, "right")
    steps = zip(
        positive_indices.tolist(),
        sequence_ids.tolist(),
        sums[positive_indices].tolist(),
        sums[positive_indices + 1].tolist(),
    )

    finalized = []
    candidates = []
    current_sequence_id = None
    for position, sequence_id, start_sum, end_sum in steps:
        if sequence_id != current_sequence_id:
            finalized += candidates
            candidates, current_sequence_id = [], sequence_id
        # Each entry is (start, end, start_sum, end_sum, index of the last entry with a lower start_sum).
        start, prev_index = position, len(candidates) - 1
        while True:
            while prev_index >= 0 and candidates[prev_index][2] >= start_sum:
                prev_index = candidates[prev_index][4]
            if prev_index < 0 or candidates[prev_index][3] >= end_sum:
                break
            start, _, start_sum, _, back_pointer = candidates[prev_index]
            del candidates[prev_index:]
            prev_index = back_pointer
        if prev_index < 0:
            finalized += candidates
            candidates = []
        candidates.append((start, position + 1, start_sum, end_sum, prev_index))

    segments = np.array(finalized + candidates, np.int64).reshape(-1, 5)
    return np.column_stack(
        [segments[:, 0], segments[:, 1], segments[:, 3] - segments[:, 2]]
    )
