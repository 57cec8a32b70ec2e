"""Test quality rules and line labelling against brute force and on held-out texts. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_other_columns_preserved,
    collect_row_counts,
    generate_words,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import data_dir
from tickerloom.llm import queries
from tickerloom.llm.boilerplate import (
    fit_line_model,
    apply_quality_rules,
    build_line_examples,
)
from tickerloom.llm.crf import ChainModel, fit_crf
from tickerloom.llm.lines import COUNT_COLUMNS, compute_line_metrics
from tickerloom.llm.training import is_held_out

EXAMPLES_SCHEMA = "text string, boilerplate array<boolean>"


def counts_by_brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def page(rng, num_paragraphs, num_menu_lines):
    """Generate a page with a menu, body and footer. Return its text and per-line boilerplate flags."""
    menu = [
        " | ".join(generate_words(rng, rng.randint(2, 5))).title()
        for _ in range(num_menu_lines)
    ]
    body = [
        " ".join(generate_words(rng, rng.randint(20, 40))).capitalize() + "."
        for _ in range(num_paragraphs)
    ]
    lines = [
        *menu,
        "",
        *body,
        f"© {rng.randint(1990, 2030)} {generate_words(rng, 1)[0].upper()}",
    ]
    return "\n".join(lines), [True] * num_menu_lines + [False] * (
        num_paragraphs + 1
    ) + [True]


def path_score(model, features, path):
    return features @ model.weights @ path + sum(
        model.transitions[step] for step in pairwise(path)
    )


@settings(deadline=None)
@given(st.lists(st.text("ab#é😀   \t\r\n\n", max_size=60), min_size=1, max_size=5))
def test_counts_match_brute_force(texts):
    metrics = compute_line_metrics(pa.array(["left out", *texts])[1:])
    actual = zip(*(metrics.per_text(metrics.counts[name]) for name in COUNT_COLUMNS))
    assert list(actual) == [counts_by_brute_force(text) for text in texts]
    assert np.isfinite(metrics.features).all()


@pytest.mark.parametrize("seed", range(10))
def test_crf_decoding_and_loss_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    parameters = rng.normal(size=7)
    features = rng.normal(size=(14, 3))
    bounds = np.array([0, 1, 8, 14])
    model = ChainModel(parameters[:3], parameters[3:].reshape(2, 2))
    labels = rng.integers(2, size=14)
    expected_path, expected_loss = [], 0.0
    for start, end in pairwise(bounds):
        scores = {
            path: path_score(model, features[start:end], path)
            for path in product((0, 1), repeat=end - start)
        }
        expected_path += max(scores, key=scores.get)
        expected_loss += (
            np.logaddexp.reduce(list(scores.values()))
            - scores[tuple(labels[start:end])]
        )
    assert (
        model.decode(features, np.array([0, 0, 1, 8, 8, 14])).tolist() == expected_path
    )

    loss, gradient = model.loss(features, labels, bounds)
    perturbed_models = [
        ChainModel(p[:3], p[3:].reshape(2, 2)) for p in parameters + 1e-6 * np.eye(7)
    ]
    assert loss == pytest.approx(expected_loss)
    assert gradient == pytest.approx(
        [(m.loss(features, labels, bounds)[0] - loss) / 1e-6 for m in perturbed_models],
        abs=1e-4,
    )


def test_crf_outperforms_per_line_baseline_on_correlated_labels():
    rng = np.random.default_rng(1)
    labels = np.repeat(rng.integers(2, size=400), 10)
    features = np.column_stack([np.ones(4000), labels + rng.normal(size=4000)])
    bounds = np.arange(0, 2001, 20)
    decoded = fit_crf(features[:2000], labels[:2000], bounds).decode(
        features[2000:], bounds
    )
    baseline = features[2000:, 1] > 0.5
    assert (decoded == labels[2000:]).mean() > (baseline == labels[2000:]).mean() + 0.1


def test_strips_boilerplate_and_filters_held_out_pages_by_content_share(spark):
    rng = random.Random(2)
    training_pages = [
        page(rng, rng.randint(1, 50), rng.randint(0, 6)) for _ in range(80)
    ]
    invalid_examples = [(None, None), ("a\nb", [True]), ("a", [None]), ("", [True])]
    model = fit_line_model(
        table(spark, training_pages + invalid_examples, EXAMPLES_SCHEMA)
    )

    pages = [page(rng, 5, 3), page(rng, 1, 40), page(rng, 1, 0), page(rng, 5000, 2)]
    edge_cases = [None, "", " \n\t", "ho ho ho " * 30, pages[0][0]]
    docs = table(spark, enumerate([text for text, _ in pages] + edge_cases))
    result_df = apply_quality_rules(
        with_conflicting_columns(docs).withColumn("kept", F.lit("mine")), model
    )
    assert_other_columns_preserved(result_df)
    rows = sorted(result_df.collect())
    for row, (text, flags) in zip(rows, pages):
        assert row.boilerplate == flags
        assert row.content == "\n".join(
            line for line, flag in zip(text.split("\n"), flags) if not flag
        )
        assert row.content_share == pytest.approx(
            counts_by_brute_force(row.content)[1] / row.word_chars
        )
    assert [row.base_failed for row in rows] == [
        False,
        False,
        True,
        False,
        True,
        True,
        True,
        True,
        False,
    ]
    assert [row.doc_id for row in rows if row.kept] == [0, 3, 8]
    assert [(row.n_words, row.content_share) for row in rows[4:7]] == [(0, 0.0)] * 3


def test_applies_only_base_rules_without_training_examples(spark):
    words = [f"w{n}" for n in range(50)]
    texts = [words, words[:49], words[:45] + words[:15], words[:45] + words[:16]]
    docs = table(spark, [(None, " ".join(doc_words)) for doc_words in texts])
    result_df = apply_quality_rules(
        docs, fit_line_model(table(spark, [], EXAMPLES_SCHEMA))
    )
    expected = [(50, 0, True), (49, 0, False), (60, 30, True), (61, 32, False)]
    assert collect_row_counts(
        result_df, "n_words", "n_repeat_words", "kept"
    ) == Counter(expected)


def test_examples_flag_shared_lines_and_low_quality_documents(spark):
    rng = random.Random(4)
    texts = [
        " ".join(generate_words(rng, 200)) + suffix
        for suffix in ["\nhome"] * 3 + ["\nrare", "\nrare", ""]
    ]
    labels = table(
        spark,
        [(0, 1), (1, 1), (2, 0), (3, 1), (4, 1), (5, None)],
        "doc_id long, quality int",
    )
    actual = dict(build_line_examples(table(spark, enumerate(texts)), labels).collect())
    assert actual == dict(
        zip(
            texts,
            [
                [False, True],
                [False, True],
                [True, True],
                [False, False],
                [False, False],
            ],
        )
    )


def test_content_verdicts_match_brute_force_counts_and_held_out_labels(spark):
    sf_dir = data_dir("sf0.1")
    docs, labels = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    held_out = labels.filter(is_held_out(F.col("doc_id")))
    rows = (
        queries.content_verdicts(spark, sf_dir)
        .join(docs, "doc_id")
        .join(held_out, "doc_id", "left")
        .collect()
    )
    assert len(rows) == docs.count()
    assert all(
        tuple(row[name] for name in COUNT_COLUMNS) == counts_by_brute_force(row.text)
        for row in rows
    )
    for quality in (0, 1):
        correct = [
            row.kept == quality
            for row in rows
            if row.quality == quality and not row.base_failed
        ]
        assert sum(correct) >= 0.95 * len(correct) > 0
