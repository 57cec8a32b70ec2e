"""Test the quality and toxicity classifiers on held-out synthetic texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_other_columns_preserved,
    generate_words,
    table,
    with_conflicting_columns,
)
from tickerloom.llm.quality import dual_coordinate_descent, fit_quality, score_quality
from tickerloom.llm.segments import maximal_segments
from tickerloom.llm.toxicity import (
    STEM_LENGTHS,
    WORD_PENALTY,
    SCORE_SCALE,
    fit_toxicity,
    score_toxicity,
)
from tickerloom.llm.training import sample_training_data
from tickerloom.llm.words import split_normalized_words

LABELS_SCHEMA = "doc_id long, label int"
# Nonsense words used as toxic terms.
INSULTS = ("grobnak", "grobnik", "fizzwit", "plonker")
EDGE_CASE_TEXTS = (None, "", " \n", "\x00", "😀", "x" * 1_200_000)


def make_labelled_docs(spark, texts_and_labels):
    rows = list(enumerate(texts_and_labels))
    docs = table(
        spark,
        [(doc_id, " ".join(words)) for doc_id, (words, _) in rows] + [(None, None)],
    )
    labels = [(doc_id, label) for doc_id, (_, label) in rows] + [
        (None, 1),
        (0, None),
        (-1, 1),
    ]
    return with_conflicting_columns(docs), with_conflicting_columns(
        table(spark, labels, LABELS_SCHEMA)
    )


def add_insults(rng, words, count):
    for _ in range(count):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return words


def best_segments(scores, start, end):
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[a:b]) <= 0:
        return []
    return [
        *best_segments(scores, start, a),
        [a, b, sum(scores[a:b])],
        *best_segments(scores, b, end),
    ]


@given(st.lists(st.integers(-4, 4), max_size=25), st.integers(0, 25))
def test_maximal_segments_match_brute_force(scores, split):
    split = min(split, len(scores))
    actual = maximal_segments(
        np.array(scores, np.int64), np.array([0, split, len(scores)])
    )
    assert actual.tolist() == best_segments(scores, 0, split) + best_segments(
        scores, split, len(scores)
    )


def test_coordinate_descent_converges_to_max_margin():
    features = [np.array([0]), np.array([0]), np.array([1])]
    weights, bias = dual_coordinate_descent(
        features, np.array([1, 1, -1]), np.array([2.0, -3.0]), 10, 1e-6, 500
    )
    assert [*weights, bias] == pytest.approx([1, 1, 0], abs=1e-4)


def test_training_sample_is_bounded_and_deduplicated(spark):
    rng = random.Random(0)
    docs, labels = make_labelled_docs(
        spark, [(["copy"], 1)] * 100 + [(generate_words(rng, 9), 0) for _ in range(100)]
    )
    assert (
        sample_training_data(docs, labels, "label", 1000, "doc_id", "text").count()
        == 101
    )
    assert (
        sample_training_data(docs, labels, "label", 20, "doc_id", "text").count() <= 20
    )


def test_scores_quality_of_held_out_and_edge_case_texts(spark):
    rng = random.Random(1)

    def generate_example():
        words = generate_words(rng, rng.randint(20, 300))
        all_caps = [f"{w.upper()}!!" for w in words]
        repetitive = [w for w in words[:9] for _ in range(9)]
        return rng.choice(
            [(words, 1), (words, 1), (words, 1), (all_caps, 0), (repetitive, 0)]
        )

    model = fit_quality(
        *make_labelled_docs(spark, [generate_example() for _ in range(300)]),
        label="label",
        max_values=80_000,
    )
    held_out = [generate_example() for _ in range(100)]
    rows = [(label, " ".join(words)) for words, label in held_out] + [
        (None, text) for text in EDGE_CASE_TEXTS * 2
    ]
    scored_df = score_quality(with_conflicting_columns(table(spark, rows)), model)
    scored_rows = scored_df.collect()
    assert all(
        0 <= row.score <= 1 and row.doc_id in (None, row.score >= 0.5)
        for row in scored_rows
    )
    assert len(
        {(row.text, row.score) for row in scored_rows if row.doc_id is None}
    ) == len(EDGE_CASE_TEXTS)
    assert_other_columns_preserved(scored_df, "score")


def test_scores_toxic_passages_in_held_out_and_edge_case_texts(spark):
    rng = random.Random(2)
    examples = [
        (add_insults(rng, generate_words(rng, 150), 3 * (n % 5 == 0)), int(n % 5 == 0))
        for n in range(500)
    ]
    model = fit_toxicity(*make_labelled_docs(spark, examples), label="label")

    long_toxic_doc = (
        generate_words(rng, 30_000)
        + ["Grobnak,", "plonker!", "li", "fizzwit", "grobnoodle"]
        + generate_words(rng, 9)
    )
    rows = [
        (0, " ".join(generate_words(rng, length)))
        for length in [5, 50, 500, 50_000] * 5
    ]
    rows += [
        (1, " ".join(add_insults(rng, generate_words(rng, 200), 2))) for _ in range(20)
    ]
    rows += [(2, " ".join(long_toxic_doc))] + [
        (None, text) for text in EDGE_CASE_TEXTS * 2
    ]
    scored_df = score_toxicity(with_conflicting_columns(table(spark, rows)), model)
    scored_rows = scored_df.collect()
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.7) == bool(row.doc_id)
        for row in scored_rows
    )
    (passages,) = (row.passages for row in scored_rows if row.doc_id == 2)
    assert (30_000, 30_005) in [(passage.start, passage.end) for passage in passages]
    assert_other_columns_preserved(scored_df, "score")


def test_word_scores_match_reference_implementation(spark):
    rng = random.Random(3)
    examples = [
        (add_insults(rng, generate_words(rng, 40), 3 * (n % 3 == 0)), int(n % 3 == 0))
        for n in range(150)
    ]
    examples = [(words + ["kindly"] * (1 - label), label) for words, label in examples]
    lexicon = fit_toxicity(*make_labelled_docs(spark, examples), label="label").lexicon

    def extract_terms(word):
        return [
            word,
            *(
                (length, word[:length])
                for length in STEM_LENGTHS
                if len(word) >= length
            ),
        ]

    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    term_counts = Counter(
        (term, label)
        for words, label in examples
        for word in set(words)
        for term in extract_terms(word)
    )
    base_rate = (sum(n for (_, label), n in term_counts.items() if label) + 1) / (
        term_counts.total() + 2
    )

    def log_odds(term):
        n_toxic = term_counts[term, 1]
        n_clean = term_counts[term, 0]
        p_marker, p_neutral = (
            prior * math.exp(log_beta(a + n_toxic, b + n_clean) - log_beta(a, b))
            for prior, a, b in [
                (0.001, 1, 0.5),
                (0.999, 100 * base_rate, 100 * (1 - base_rate)),
            ]
        )
        return (
            p_marker
            / (p_marker + p_neutral)
            * math.log((n_toxic / base_rate + 1) / (n_clean / (1 - base_rate) + 1))
        )

    words = sorted({*examples[0][0], *examples[1][0], "grobnoodle", "unheard"})
    actual = dict(
        zip(
            words,
            lexicon.word_scores(split_normalized_words(pa.array([" ".join(words)])))
            + WORD_PENALTY,
        )
    )
    assert actual == pytest.approx(
        {
            word: SCORE_SCALE * max(map(log_odds, extract_terms(word)), key=abs)
            for word in words
        },
        abs=1,
    )
    assert actual["kindly"] < actual["unheard"] == 0 < actual["grobnoodle"]


@pytest.mark.parametrize("seed", range(3))
def test_coordinate_descent_matches_grid_search(seed):
    rng = np.random.default_rng(seed)
    feature_mask = rng.random((30, 2)) < 0.5
    signs = rng.choice([-1, 1], 30)
    ratios = np.array([1.5, -0.8])
    weights, bias = dual_coordinate_descent(
        [np.flatnonzero(row) for row in feature_mask], signs, ratios, 0.3, 1e-8, 5000
    )
    vectors = [row / (np.linalg.norm(row) or 1) for row in feature_mask * ratios]

    def objective(points):
        margins = signs * (points @ np.column_stack([vectors, np.ones(30)]).T)
        return (points**2).sum(axis=1) / 2 + 0.3 * np.maximum(1 - margins, 0).sum(
            axis=1
        )

    grid = np.stack(np.meshgrid(*[np.linspace(-2, 2, 41)] * 3), axis=-1).reshape(-1, 3)
    assert objective(np.array([[*weights, bias]]))[0] <= objective(grid).min() + 1e-4


@pytest.mark.parametrize("label", [None, 0, 1])
def test_handles_unlabelled_or_single_class_training_data(spark, label):
    docs, labels = make_labelled_docs(
        spark, [(["a", "text"], label), (["another"], label)]
    )
    for fit, score in ((fit_quality, score_quality), (fit_toxicity, score_toxicity)):
        for row in score(docs, fit(docs, labels, label="label")).collect():
            assert row.score == 0.5 if label is None else round(row.score) == label
