"""Tests for substring deduplication, checked against a brute-force count of every sliding window."""

import random
from collections import Counter
from itertools import groupby

import pytest

from tests.llm.corpus import (
    generate_words,
    table,
    with_conflicting_columns,
    split_words,
)
from tickerloom.llm.repeats import remove_repeated_passages


def expected_rows(rows, window):
    tokenized = [split_words(text) for _, text in rows]
    ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    expected = Counter()
    for (doc_id, _), words, doc_ngrams in zip(rows, tokenized, ngrams):
        removed = {
            i + offset
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        expected[
            doc_id,
            cleaned_text,
            len(words),
            len(removed),
            tuple((run[0], run[-1] + 1) for run in runs),
        ] += 1
    return expected


def collect_actual_rows(docs_df, window, **settings):
    rows = remove_repeated_passages(docs_df, window, **settings).collect()
    return Counter((*row[:4], tuple(map(tuple, row.spans))) for row in rows)


@pytest.mark.parametrize("window", [1, 6, 7])
def test_removes_dense_repeats_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices("abcd", k=rng.randint(0, 40)))) for n in range(150)
    ] + [(150, "e")]
    assert collect_actual_rows(
        table(spark, rows), window, chunk_bytes=700
    ) == expected_rows(rows, window)


@pytest.mark.parametrize(
    "settings",
    [{"chunk_bytes": 20_000}, {"chunk_bytes": 4_000, "fan_out": 3}],
    ids=["direct", "relayed"],
)
def test_handles_every_passage_alignment_and_edge_case_rows(spark, settings):
    rng = random.Random(9)
    rows = []
    for offset in range(20):
        for length in (34, 35, 60):
            passage = generate_words(rng, length)
            for prefix_length in (offset, 2 * offset + 1):
                rows.append(
                    (
                        len(rows),
                        " \n".join(
                            generate_words(rng, prefix_length)
                            + passage
                            + generate_words(rng, offset % 3)
                        ),
                    )
                )
    boilerplate = " ".join(generate_words(rng, 40))
    duplicate_text = " ".join(generate_words(rng, 35))
    rows += [(1000 + n, f"start{n} {boilerplate} end{n}") for n in range(200)]
    rows += [
        (None, None),
        (None, ""),
        (-1, " \t"),
        (-2, "la " * 35),
        (-3, "lo " * 36),
        (-4, boilerplate.upper()),
    ]
    rows += (
        [(-5, duplicate_text)] * 2
        + [(-6, "short")] * 2
        + [(-7, " ".join(generate_words(rng, 60_000)))]
    )
    docs_df = with_conflicting_columns(table(spark, rows))
    assert collect_actual_rows(docs_df, 35, **settings) == expected_rows(rows, 35)


@pytest.mark.parametrize(
    "settings", [{}, {"chunk_bytes": 100, "fan_out": 2}], ids=["direct", "relayed"]
)
def test_texts_are_shuffled_once(spark, settings):
    result_df = remove_repeated_passages(
        spark.range(50).selectExpr("id AS doc_id", "repeat('a ', 40) AS text"),
        **settings,
    )
    result_df.collect()
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[0].count("ReusedExchange") == 2
