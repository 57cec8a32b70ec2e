"""Estimate Jaccard similarity of word shingles with MinHash, and verify it exactly.

Candidate pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Each MinHash value of two
texts matches with probability equal to their Jaccard similarity, so the running match count gives a
Beta posterior for the similarity, and most pairs can be pruned after comparing a few values.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.words import distinct, sanitize_utf8, shingle_hashes, split_words

SIGNATURE_DTYPE = np.dtype("<u2")
HASH_BATCH_SIZE = 32
_MATRIX_CELLS = 1 << 22


def posterior_match_probability(
    threshold: float, num_matches: int, num_compared: int
) -> float:
    """Return the posterior probability that similarity is at least ``threshold``, given a uniform prior."""
    trials = num_compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(num_matches + 1)
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for MinHash LSH and Jaccard similarity over shingles of ``shingle_words`` lowercase words.

    Two texts are similar if their Jaccard similarity is at least ``threshold``. They become a
    candidate pair when all ``band_values`` hashes match in any of the ``bands``, and the pair is
    pruned once its probability of being similar falls below ``tolerance``. With the defaults, each
    of the two steps has a false negative rate of a few per million for pairs right at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-6

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_values) < 1
        ):
            raise ValueError(
                "threshold must be above 0 and at most 1, and the sizes positive"
            )

    @property
    def values(self) -> int:
        """Return the number of MinHash values in a signature."""
        return self.bands * self.band_values

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of shingle hashes and the offsets of each text within it."""
        return shingle_hashes(
            split_words(sanitize_utf8(texts), pc.utf8_lower), self.shingle_words
        )

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Compute each text's binary MinHash signature, keeping the low 16 bits of each value."""
        shingles, offsets = self.shingles(texts)
        shingles = shingles.astype(np.uint32)
        multipliers = (
            np.random.default_rng(0).integers(
                1 << 32, size=self.values, dtype=np.uint32
            )
            | 1
        )
        min_hashes = [
            np.minimum.reduceat(shingles * multiplier, offsets[:-1])
            for multiplier in multipliers
        ]
        return pa.array(
            [
                row.tobytes()
                for row in np.column_stack(min_hashes).astype(SIGNATURE_DTYPE)
            ],
            pa.binary(),
        )

    def pruning_rounds(self) -> list[tuple[slice, int]]:
        """Return each round's signature slice and the cumulative matches a pair needs to pass it."""
        rounds = []
        for start in range(0, self.values, HASH_BATCH_SIZE):
            num_compared = min(start + HASH_BATCH_SIZE, self.values)
            passing_counts = (
                num_matches
                for num_matches in range(num_compared)
                if posterior_match_probability(
                    self.threshold, num_matches, num_compared
                )
                >= self.tolerance
            )
            rounds.append(
                (slice(start, num_compared), next(passing_counts, num_compared))
            )
        return rounds

    def similar_pairs(self, texts: pa.Array) -> np.ndarray:
        """Return a square boolean matrix of the pairs whose exact Jaccard similarity meets the threshold.

        Intersection sizes are a product of incidence matrices over shingles found in multiple texts.
        """
        shingles, offsets = self.shingles(texts)
        shingle_ids = (
            pa.array(shingles).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
        shingle_ids, text_ids = np.divmod(
            distinct(shingle_ids * len(texts) + text_ids), len(texts)
        )
        sizes = np.bincount(text_ids)
        is_shared = np.bincount(shingle_ids) > 1
        cols = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
        text_ids = text_ids[is_shared[shingle_ids]]

        intersections = np.zeros((len(texts), len(texts)))
        chunk_size = max(_MATRIX_CELLS // len(texts), 1)
        for start in range(0, is_shared.sum(), chunk_size):
            chunk = slice(*np.searchsorted(cols, [start, start + chunk_size]))
            incidence = np.zeros((len(texts), cols[chunk][-1] - start + 1), np.float32)
            incidence[text_ids[chunk], cols[chunk] - start] = 1
            intersections += incidence @ incidence.T
        return (
            intersections / (sizes[:, None] + sizes - intersections) >= self.threshold
        )


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    rounds: list[tuple[slice, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of row indices into ``signatures`` that pass every pruning round."""
    match_counts = np.zeros(len(left), np.int64)
    for hash_slice, min_matches in rounds:
        match_counts += (
            signatures[left, hash_slice] == signatures[right, hash_slice]
        ).sum(axis=1)
        is_candidate = match_counts >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        match_counts = match_counts[is_candidate]
        if not len(left):
            break
    return left, right
