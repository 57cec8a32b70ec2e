"""Detect toxic passages as maximal scoring segments, and score documents by segment significance.

A term is a word or a word prefix (stem), which lets the model generalise across suffixes. Each term
has signed log-odds under a mixture of Dirichlet priors, shrunk towards 0 to the extent that noise
could explain its counts. A word's score is its largest-magnitude term score minus a small penalty.
A linear scan finds all maximal segments, so a single abusive line is detected regardless of how
much clean text surrounds it.

Long texts contain high-scoring segments by chance. Following Karlin and Altschul (1990), the number
of such segments above a score is Poisson, with a mean proportional to the length and decaying
exponentially with the score. This null distribution is fitted to clean documents and gives each
segment a p-value. A document's evidence is the sum of its negative log p-values, which a logistic
calibration curve maps to a probability. Both fits use out-of-fold scores. Scoring is a single scan
with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.segments import maximal_segments
from tickerloom.llm.training import sigmoid, sample_training_data
from tickerloom.llm.words import (
    TokenizedTexts,
    annotate,
    distinct,
    hash_strings,
    to_list_array,
    pieces,
    split_normalized_words,
    prefix_sums,
)
from tickerloom.workspace import materialize

STEM_LENGTHS = (4, 5, 7)
FOLDS = 5
# Scores are log-odds in integer thousandths, so their sums are exact.
SCORE_SCALE = 1000
WORD_PENALTY = 10
# The null distribution only models the tail of the segment scores, at or above these log-odds.
TAIL_THRESHOLD = 2.0

_COUNT_COLUMNS = [
    f"{kind}_{fold}" for fold in range(FOLDS) for kind in ("clean", "toxic")
]
_RESULT_SCHEMA = "score double, passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"


@dataclass(frozen=True)
class TermPrior:
    """A mixture of two Dirichlet priors on a term's distribution over toxic and clean texts.

    An ordinary term follows the overall class distribution, with concentration ``ordinary_weight``.
    A fraction ``markers`` of the terms may have any distribution, with pseudo-counts
    ``marker_counts``. Their log-odds use additive smoothing with pseudo-count ``smoothing``.
    """

    markers: float = 0.001
    ordinary_weight: float = 100.0
    marker_counts: tuple[float, float] = (1.0, 0.5)
    smoothing: float = 1.0

    def log_odds(
        self, toxic: np.ndarray, clean: np.ndarray, base_rate: float
    ) -> np.ndarray:
        """Return expected log-odds from term counts; ``base_rate`` is the toxic fraction of all counts."""
        ordinary = self.ordinary_weight * base_rate, self.ordinary_weight * (
            1 - base_rate
        )
        log_bayes_factor = _log_likelihood(
            toxic, clean, *self.marker_counts
        ) - _log_likelihood(toxic, clean, *ordinary)
        marker_prob = sigmoid(
            log_bayes_factor + np.log(self.markers / (1 - self.markers))
        )
        return marker_prob * np.log(
            (toxic / base_rate + self.smoothing)
            / (clean / (1 - base_rate) + self.smoothing)
        )


@dataclass(frozen=True)
class Lexicon:
    """Sorted term hashes (``terms``) and their ``scores``. Unknown terms score 0."""

    terms: np.ndarray
    scores: np.ndarray

    def word_scores(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's largest-magnitude term score minus ``WORD_PENALTY``."""
        terms = _hash_terms(words)
        indices = np.searchsorted(self.terms, terms)
        term_scores = np.append(self.scores, 0)[indices] * (
            np.append(self.terms, 0)[indices] == terms
        )
        strongest_scores = np.take_along_axis(
            term_scores, np.abs(term_scores).argmax(axis=0, keepdims=True), axis=0
        )
        return (strongest_scores[0].astype(np.int64) - WORD_PENALTY)[words.codes]

    def segments(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the maximal segments reaching ``TAIL_THRESHOLD``, their text indices, and text lengths.

        Consecutive repeats of a word count towards neither the score nor the length.
        """
        word_ids = words.vocabulary.dictionary_encode().indices.to_numpy()[words.codes]
        is_run_start = (np.diff(word_ids, prepend=-1) != 0) | (
            np.diff(words.owners(), prepend=-1) != 0
        )
        segments = maximal_segments(
            self.word_scores(words) * is_run_start, words.bounds
        )
        segments = segments[segments[:, 2] >= TAIL_THRESHOLD * SCORE_SCALE]
        text_indices = np.searchsorted(words.bounds, segments[:, 0], "right") - 1
        return segments, text_indices, np.diff(prefix_sums(is_run_start)[words.bounds])


@dataclass(frozen=True)
class NullDistribution:
    """Null model: clean text has ``rate * exp(-decay * s)`` segments scoring at least ``s`` per word."""

    rate: float
    decay: float

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the negative log p-values of segment scores in texts of the given lengths."""
        log_expected = np.log(self.rate * lengths) - self.decay * scores / SCORE_SCALE
        neg_log_p = -np.log(-np.expm1(-np.exp(np.clip(log_expected, -30, 30))))
        return np.where(log_expected < -30, -log_expected, neg_log_p)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its null distribution, and a calibration curve mapping evidence to a probability.

    ``floor`` is the curve's lower bound: the probability of a toxic label without any evidence.
    """

    lexicon: Lexicon
    law: NullDistribution
    floor: float
    intercept: float
    slope: float

    def judge(self, texts: pa.Array, significance: float) -> list:
        """Return each text's score and its passages with a p-value of at most ``significance``."""
        words = split_normalized_words(texts)
        segments, text_indices, lengths = self.lexicon.segments(words)
        neg_log_p = self.law.surprise(segments[:, 2], lengths[text_indices])
        evidence = np.log1p(np.bincount(text_indices, neg_log_p, len(texts)))

        is_significant = neg_log_p >= -np.log(significance)
        segments, text_indices = segments[is_significant], text_indices[is_significant]
        start, end = (
            segments[:, endpoint] - words.bounds[text_indices] for endpoint in (0, 1)
        )
        passages = pa.StructArray.from_arrays(
            [
                start,
                end,
                segments[:, 2] / SCORE_SCALE,
                np.exp(-neg_log_p[is_significant]),
            ],
            ["start", "end", "log_odds", "p_value"],
        )
        return [
            self.floor
            + (1 - self.floor) * sigmoid(self.intercept + self.slope * evidence),
            to_list_array(
                np.searchsorted(text_indices, np.arange(len(texts) + 1)), passages
            ),
        ]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    prior: TermPrior = TermPrior(),
    max_rows: int = 40_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on at most ``max_rows`` labelled documents; see ``sample_training_data``.

    The lexicon contains every training term whose log-odds do not round to 0. Without toxic
    examples, every document gets the same low score.
    """
    sample = sample_training_data(docs, labels, label, max_rows, doc_id, text)
    sample = sample.withColumn("fold", F.pmod(F.xxhash64("family"), F.lit(FOLDS)))
    *fold_lexicons, lexicon = _build_lexicons(sample, prior)

    def score_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield each document's segment scores, using the lexicon trained without its fold."""
        for batch in batches:
            for fold, fold_lexicon in enumerate(fold_lexicons):
                held_out = batch.filter(pc.equal(batch["fold"], fold))
                for chunk in pieces(held_out["text"]):
                    words = split_normalized_words(held_out["text"][chunk])
                    segments, text_indices, lengths = fold_lexicon.segments(words)
                    offsets = np.searchsorted(
                        text_indices, np.arange(len(words.bounds))
                    )
                    columns = [
                        held_out["label"][chunk],
                        lengths,
                        to_list_array(offsets, segments[:, 2]),
                    ]
                    yield pa.record_batch(columns, ["label", "length", "scores"])

    scored = materialize(
        sample.mapInArrow(
            score_out_of_fold, "label int, length long, scores array<long>"
        ),
        "scans",
    )
    null_dist = _fit_null_distribution(scored)
    return ToxicityModel(lexicon, null_dist, *_fit_calibration_curve(scored, null_dist))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    significance: float = 0.01,
    text: str = "text",
) -> DataFrame:
    """Add a toxicity ``score`` and toxic ``passages`` to each row, based only on its full text.

    A passage has ``start`` and ``end`` word offsets (splitting on whitespace and punctuation),
    its ``log_odds``, and a ``p_value`` of at most ``significance``. A null or empty text has no
    passages and gets the lowest score. Duplicate rows get the same result. Long texts are not
    truncated, so memory use is proportional to text length.
    """
    return annotate(
        docs, text, _RESULT_SCHEMA, lambda texts: model.judge(texts, significance)
    )


def _hash_terms(words: TokenizedTexts) -> np.ndarray:
    """Hash distinct words and their stems, one row per term type. Short words reuse the word hash."""
    word_hashes = hash_strings(words.vocabulary)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    terms = [word_hashes]
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            words.vocabulary, 0, stem_length
        ).dictionary_encode()
        stem_hashes = hash_strings(stems.dictionary, seed=stem_length)[
            stems.indices.to_numpy()
        ]
        terms.append(np.where(lengths >= stem_length, stem_hashes, word_hashes))
    return np.stack(terms).view(np.int64)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count term occurrences by fold and label, counting each distinct word once per text."""
    for batch in batches:
        column_indices = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
        for chunk in pieces(batch["text"]):
            words = split_normalized_words(batch["text"][chunk])
            if not len(words.codes):
                continue
            terms, term_ids = np.unique(_hash_terms(words), return_inverse=True)
            _, first_indices, word_ids = np.unique(
                term_ids[0], return_index=True, return_inverse=True
            )
            text_word_pairs = distinct(
                words.owners() * len(first_indices) + word_ids[words.codes]
            )
            pair_term_ids = term_ids[
                :, first_indices[text_word_pairs % len(first_indices)]
            ]
            bins = (
                column_indices[chunk][text_word_pairs // len(first_indices)]
                * len(terms)
                + pair_term_ids
            )
            bins = np.append(bins[0], bins[pair_term_ids != pair_term_ids[0]])
            counts = np.bincount(bins, minlength=len(_COUNT_COLUMNS) * len(terms))
            yield pa.record_batch(
                [terms, *counts.reshape(len(_COUNT_COLUMNS), -1)],
                ["term", *_COUNT_COLUMNS],
            )


def _build_lexicons(sample: DataFrame, prior: TermPrior) -> list[Lexicon]:
    """Build one lexicon per held-out fold, followed by one trained on all folds."""
    schema = ", ".join(f"{name} long" for name in ["term", *_COUNT_COLUMNS])
    counts = sample.mapInArrow(_count_terms, schema).groupBy("term")
    counts = materialize(
        counts.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS)), "terms"
    )
    totals = counts.agg(
        *(F.coalesce(F.sum(name), F.lit(0)) for name in _COUNT_COLUMNS)
    ).first()
    fold_mask = 1 - np.eye(FOLDS + 1, FOLDS, dtype=np.int64)
    class_totals = fold_mask @ np.reshape(totals, (FOLDS, 2)) + 1
    base_rates = class_totals[:, 1] / class_totals.sum(axis=1)

    def score_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            count_matrix = np.stack([batch[name].to_numpy() for name in _COUNT_COLUMNS])
            log_odds = map(
                prior.log_odds,
                fold_mask @ count_matrix[1::2],
                fold_mask @ count_matrix[::2],
                base_rates,
            )
            scores = np.round(np.column_stack(list(log_odds)) * SCORE_SCALE).astype(
                np.int32
            )
            score_lists = to_list_array(
                np.arange(len(batch) + 1) * (FOLDS + 1), scores.ravel()
            )
            yield pa.record_batch(
                [batch["term"], score_lists], ["term", "scores"]
            ).filter(scores.any(axis=1))

    scored_terms = (
        counts.mapInArrow(score_terms, "term long, scores array<int>")
        .toArrow()
        .sort_by("term")
    )
    terms = scored_terms["term"].to_numpy()
    scores = pc.list_flatten(scored_terms["scores"]).to_numpy().reshape(-1, FOLDS + 1)
    return [
        Lexicon(terms[fold_scores != 0], fold_scores[fold_scores != 0])
        for fold_scores in scores.T
    ]


def _log_likelihood(
    toxic: np.ndarray, clean: np.ndarray, alpha_toxic: float, alpha_clean: float
) -> np.ndarray:
    """Return the log-likelihood of the counts under a Dirichlet prior with two pseudo-counts."""

    def log_rising_factorial(start: float, counts: np.ndarray) -> np.ndarray:
        return np.append(0, np.cumsum(np.log(start + np.arange(counts.max()))))[counts]

    log_denominator = log_rising_factorial(alpha_toxic + alpha_clean, toxic + clean)
    return (
        log_rising_factorial(alpha_toxic, toxic)
        + log_rising_factorial(alpha_clean, clean)
        - log_denominator
    )


def _fit_null_distribution(scored: DataFrame) -> NullDistribution:
    """Fit the exponential tail to the clean documents' segments, plus one pseudo-segment as a prior."""
    score_sum = F.aggregate(
        "scores", F.lit(0).cast("long"), lambda acc, score: acc + score
    )
    totals = scored.filter("label = 0").agg(
        F.sum("length"), F.sum(F.size("scores")), F.sum(score_sum)
    )
    num_words, num_segments, total_score = (value or 0 for value in totals.first())
    decay = (num_segments + 1) / (
        total_score / SCORE_SCALE - num_segments * TAIL_THRESHOLD + 1
    )
    return NullDistribution(
        (num_segments + 1) / (num_words + 1) * np.exp(decay * TAIL_THRESHOLD), decay
    )


def _fit_calibration_curve(
    scored: DataFrame, null_dist: NullDistribution
) -> tuple[float, float, float]:
    """Fit the floor by expectation-maximisation, and intercept and slope by L2-regularised Newton steps.

    Without a floor, the few toxic texts with no evidence of toxicity would flatten the whole curve.
    """

    def compute_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids = pc.list_parent_indices(batch["scores"]).to_numpy()
            neg_log_p = null_dist.surprise(
                batch["scores"].flatten().to_numpy(),
                batch["length"].to_numpy()[row_ids],
            )
            evidence = np.log1p(np.bincount(row_ids, neg_log_p, len(batch)))
            yield pa.record_batch([batch["label"], evidence], ["label", "evidence"])

    examples = scored.mapInArrow(
        compute_evidence, "label int, evidence double"
    ).toArrow()
    examples = examples.sort_by([("evidence", "ascending"), ("label", "ascending")])
    features = np.column_stack(
        [np.ones(len(examples)), examples["evidence"].to_numpy()]
    )
    labels = examples["label"].to_numpy()
    l2_penalty = 0.1
    floor = 0.01
    weights = np.zeros(2)
    for _ in range(300):
        probs = sigmoid(features @ weights)
        responsibilities = (
            labels * probs / np.maximum(floor + (1 - floor) * probs, 1e-300)
        )
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (responsibilities - probs) - l2_penalty * weights
        )
        weights += np.clip(step, -1, 1)
        floor = (labels - responsibilities).sum() / ((1 - responsibilities).sum() + 1)
    return float(floor), float(weights[0]), max(float(weights[1]), 0.0)
