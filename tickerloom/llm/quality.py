"""Score text quality with a naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of n-grams. Word n-grams capture the topic, and word-shape n-grams
separate prose from menus, all-caps text and keyword stuffing in any language. Each binary feature
is scaled by its log-count ratio between the two classes, and a linear hinge-loss model is fitted to
the scaled vectors by dual coordinate descent (Hsieh et al., 2008). Scoring is one scan with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.training import sigmoid, sample_training_data
from tickerloom.llm.words import (
    annotate,
    distinct,
    hash_strings,
    to_list_array,
    split_words,
    window_hashes,
)
from tickerloom.workspace import materialize

FEATURE_BITS = 20
WORD_GRAMS, SHAPE_GRAMS = (1, 2), (1, 2, 3, 4)
# Minimum document frequency. Rarer n-grams would only let the model memorize training texts.
MIN_TEXTS = 3
# Sigmoid slope that maps a support vector's margin of 1 to a score of 0.95.
SCORE_SLOPE = 3.0

_SHAPE_RULES = (
    (r"\p{Lu}", "A"),
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"AA+", "AA"),
    (r"\p{N}+", "0"),
)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over hashed n-gram features scaled by their log-count ``ratios``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return a score between 0 and 1 for each text. Above 0.5, label 1 is more likely."""
        text_indices, features = _extract_ngram_features(texts)
        scaled = self.ratios[features].astype(np.float64)
        norms = np.sqrt(np.bincount(text_indices, scaled * scaled, len(texts)))
        dot_products = np.bincount(
            text_indices, scaled * self.weights[features], len(texts)
        )
        return sigmoid(
            SCORE_SLOPE * (dot_products / np.where(norms > 0, norms, 1) + self.bias)
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    penalty: float = 10.0,
    max_rows: int = 20_000,
    max_values: int = 12_000_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit a quality model on at most ``max_rows`` labelled documents; see ``sample_training_data``.

    Spark extracts and counts the n-grams. Coordinate descent is sequential and runs on the driver,
    on a subset with at most ``max_values`` feature values in total. ``penalty`` is the cost of a
    margin violation. With no labels every score is 0.5, and with one class all scores favour it.
    """

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        text_indices, features = _extract_ngram_features(texts)
        return [
            to_list_array(
                np.searchsorted(text_indices, np.arange(len(texts) + 1)),
                features.astype(np.int32),
            )
        ]

    sample = sample_training_data(docs, labels, label, max_rows, doc_id, text)
    vectors = annotate(sample, "text", "features array<int>", extract_features).drop(
        "text"
    )
    vectors = materialize(
        vectors.withColumn("draw", F.xxhash64("family", "label")), "vectors"
    )
    ratios = _log_count_ratios(vectors)

    sizes = (
        vectors.select("draw", F.size("features").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    sample_keys = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_values
    ]
    train_table = vectors.filter(
        F.col("draw") <= int(sample_keys[-1]) if len(sample_keys) else F.lit(False)
    ).toArrow()
    order = np.argsort(train_table["draw"].to_numpy())
    features = train_table["features"].to_numpy()[order]
    signed_labels = 2.0 * train_table["label"].to_numpy()[order] - 1
    return QualityModel(
        ratios, *dual_coordinate_descent(features, signed_labels, ratios, penalty)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column that depends only on each row's full text.

    A null or empty text has no n-grams, so the model's bias determines its score. Duplicate rows
    get the same score.
    """
    return annotate(docs, text, "score double", lambda texts: [model.score(texts)])


def _extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, hashed n-gram) pairs as two parallel arrays."""
    words = split_words(texts)
    text_indices = words.owners()
    remaining_words = words.room()
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]

    shapes = words.vocabulary
    for pattern, replacement in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    encoded_shapes = shapes.dictionary_encode()
    shape_hashes = hash_strings(encoded_shapes.dictionary, seed=1)[
        encoded_shapes.indices.to_numpy()
    ][words.codes]
    # A word's shape also encodes whether the next word repeats it.
    shape_hashes += (word_hashes == np.roll(word_hashes, -1)) & (remaining_words > 1)

    pairs = [
        (text_indices << FEATURE_BITS | _slots(window_hashes(hashes, n)))[
            remaining_words >= n
        ]
        for hashes, ngram_sizes in (
            (word_hashes, WORD_GRAMS),
            (shape_hashes, SHAPE_GRAMS),
        )
        for n in ngram_sizes
    ]
    unique_pairs = distinct(np.concatenate(pairs))
    return unique_pairs >> FEATURE_BITS, unique_pairs & ((1 << FEATURE_BITS) - 1)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)


def _log_count_ratios(vectors: DataFrame) -> np.ndarray:
    """Compute each feature's smoothed log-count ratio. The hash space bounds the result size."""
    counts = (
        vectors.select("label", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("label").alias("ones"), F.sum(1 - F.col("label")).alias("zeros"))
        .filter(F.col("ones") + F.col("zeros") >= MIN_TEXTS)
        .toArrow()
    )
    pos_counts = counts["ones"].to_numpy() + 1.0
    neg_counts = counts["zeros"].to_numpy() + 1.0
    ratios = np.zeros(1 << FEATURE_BITS, np.float32)
    ratios[counts["feature"].to_numpy()] = np.log(
        pos_counts / pos_counts.sum()
    ) - np.log(neg_counts / neg_counts.sum())
    return ratios


def dual_coordinate_descent(
    features: np.ndarray,
    signed_labels: np.ndarray,
    ratios: np.ndarray,
    penalty: float,
    tolerance: float = 0.05,
    max_epochs: int = 40,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias on scaled, L2-normalized vectors given as lists of feature indices.

    Each step solves exactly for one example's dual variable, clipped to [0, ``penalty``]. Training
    stops early when no projected gradient in an epoch exceeds ``tolerance``.
    """
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(signed_labels))
    norms = np.array([np.linalg.norm(ratios[indices]) for indices in features])
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for row in rng.permutation(len(signed_labels)):
            indices = features[row]
            vector = ratios[indices] / (norms[row] or 1.0)
            gradient = signed_labels[row] * (weights[indices] @ vector + bias) - 1
            # The bias acts as a constant feature of 1, so it adds 1 to the squared norm.
            dual = min(
                max(duals[row] - gradient / (1 + (norms[row] > 0)), 0.0), penalty
            )
            if delta := (dual - duals[row]) * signed_labels[row]:
                weights[indices] += delta * vector
                bias, duals[row] = bias + delta, dual
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient <= tolerance:
            break
    return weights.astype(np.float32), float(bias)
