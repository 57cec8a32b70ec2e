"""Test frequent phrases and collocation scores against brute-force n-gram counts on synthetic texts."""

import random
import re
import string
from collections import Counter
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_row_counts,
    run_duckdb_query,
    table,
    with_conflicting_columns,
)
from tests.support import data_dir
from tickerloom.llm import phrases, queries, statements
from tickerloom.llm.collocations import score_collocations, top_collocations
from tickerloom.llm.phrase_scan import FrequentPhraseTable, iter_text_blocks
from tickerloom.llm.phrases import find_frequent_phrases

DOCS_SCHEMA = "text string, lang string"
PHRASES_SCHEMA = "lang string, phrase string, count long, total long"
LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def count_ngrams(rows, max_words=5):
    counts = Counter()
    for text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWERCASE_TABLE)
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, max_words + 1):
                ngrams = (words[i : i + size] for i in range(len(words) - size + 1))
                counts.update(
                    ("und" if lang is None else lang, " ".join(ngram))
                    for ngram in ngrams
                )
    return counts


def frequent_by_brute_force(rows, min_count, max_words=5):
    counts = count_ngrams(rows, max_words)
    totals = Counter()
    for (lang, _), count in count_ngrams(rows, 1).items():
        totals[lang] += count
    return [
        (*key, count, totals[key[0]])
        for key, count in counts.items()
        if count >= min_count
    ]


def scored_by_brute_force(frequent, percent):
    counts = {(lang, phrase): count for lang, phrase, count, _ in frequent}
    for lang, phrase, count, total in frequent:
        words, splits = phrase.split(" "), []
        other_counts = {
            other: n
            for (other_lang, other), n in counts.items()
            if other_lang == lang and other != phrase
        }
        superphrase_counts = (
            n for other, n in other_counts.items() if f" {phrase} " in f" {other} "
        )
        for split in range(1, len(words)):
            left = counts[lang, " ".join(words[:split])]
            right = counts[lang, " ".join(words[split:])]
            splits.append((1000 * count * total // (left * right), split, left, right))
        if splits and all(100 * n < percent * count for n in superphrase_counts):
            score, _, left, right = min(splits)
            yield lang, phrase, count, total, left, right, score


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = [
        "a",
        "B",
        "b",
        "É",
        "é",
        "new York city",
        "x y",
        "same-start-1-same-end",
        "same-start-2-same-end",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", " ,", "\r\n", "\x0b", "?!"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(40))
        )
        for _ in range(120)
    ]
    base_rows = [
        (text, rng.choice(["en", "en", "fr", "und", None, ""])) for text in texts
    ]
    return (
        base_rows
        + base_rows[:5]
        + [
            (None, "en"),
            ("", None),
            (" . ", "de"),
            ("la " * 3000, "it"),
            ("w" * 5000, "it"),
        ]
    )


@settings(deadline=None)
@given(st.lists(st.text("aB \t.\n", max_size=40), max_size=4), st.integers(1, 30))
def test_counts_each_occurrence_once_across_blocks(texts, block_size):
    all_frequent = FrequentPhraseTable(1)
    all_frequent.since[:] = 1
    counts = Counter()
    for block, owned_words in iter_text_blocks(
        [text.encode() for text in texts], 4, block_size
    ):
        for ngrams, _, ngram_counts in all_frequent.tally(block, owned_words, 0, 5, 0):
            counts.update(
                {
                    ("en", phrase.decode()): n
                    for phrase, n in zip(ngrams.to_pylist(), ngram_counts)
                }
            )
    assert counts == count_ngrams([(text, "en") for text in texts])


@pytest.mark.parametrize(
    "options",
    [{"block_bytes": 500}, {"shards": 4, "timetable_bytes": 64}, {"shards": 1}],
    ids=["long texts in blocks", "crowded timetable", "one shard"],
)
def test_counts_are_exact(spark, rows, options):
    docs = with_conflicting_columns(table(spark, rows, DOCS_SCHEMA))
    assert collect_row_counts(find_frequent_phrases(docs, 4, **options)) == Counter(
        frequent_by_brute_force(rows, 4)
    )


def test_counts_multiple_lengths_per_step_and_prunes_infrequent_subphrases(spark):
    rows = [(f"red wine glass rare{n}", "en") for n in range(200)]
    phrases_by_step = []
    original_tally = phrases._tally

    def tally_spy(*args):
        counts_df = original_tally(*args)
        phrases_by_step.append({row.phrase.decode() for row in counts_df.collect()})
        return counts_df

    with mock.patch.object(phrases, "_tally", tally_spy):
        result_df = find_frequent_phrases(
            table(spark, rows, DOCS_SCHEMA), 2, max_words=3, shards=4
        )
    assert collect_row_counts(result_df) == Counter(frequent_by_brute_force(rows, 2, 3))
    lengths = [
        sorted({phrase.count(" ") + 1 for phrase in step}) for step in phrases_by_step
    ]
    assert lengths == [[1], [1, 2], [1, 2, 3], [1, 2, 3], [2, 3], [3]]
    assert sum(" rare" in phrase for step in phrases_by_step for phrase in step) < 5


@pytest.mark.parametrize("percent", [100, 60])
def test_scores_and_ranks_match_brute_force(spark, rows, percent):
    frequent = frequent_by_brute_force(rows, 4)
    expected = sorted(
        scored_by_brute_force(frequent, percent),
        key=lambda r: (-r[6], -r[2], r[1].encode()),
    )
    scored_df = score_collocations(table(spark, frequent, PHRASES_SCHEMA), percent)
    assert collect_row_counts(scored_df) == Counter(expected)

    by_language = (
        [row for row in expected if row[0] == lang]
        for lang in {row[0] for row in expected}
    )
    ranked = [
        (*row, rank)
        for lang_rows in by_language
        for rank, row in enumerate(lang_rows[:7], 1)
    ]
    assert collect_row_counts(top_collocations(scored_df, 7)) == Counter(ranked)


def test_products_beyond_64_bits_are_exact(spark):
    large_count = 10**16
    frequent = [
        ("en", phrase, count, 9 * large_count)
        for phrase, count in [
            ("a", 3 * large_count),
            ("b", 3 * large_count),
            ("a b", large_count - 1),
        ]
    ]
    assert collect_row_counts(
        score_collocations(table(spark, frequent, PHRASES_SCHEMA)), "score"
    ) == Counter([(999,)])


def test_preserves_invalid_utf8_bytes(spark):
    docs = spark.range(3).selectExpr(
        "CAST(X'FF2061' AS STRING) AS text", "NULL AS lang"
    )
    result_df = find_frequent_phrases(docs, 3, max_words=2, shards=1).selectExpr(
        "hex(phrase)", "count"
    )
    assert collect_row_counts(result_df) == Counter(
        [("FF", 3), ("61", 3), ("FF2061", 3)]
    )


def test_phrase_collocations_match_duckdb(spark):
    sf_dir = data_dir("sf0.01")
    expected = run_duckdb_query(statements.PHRASE_COLLOCATIONS, sf_dir)
    assert (
        expected
        and collect_row_counts(queries.phrase_collocations(spark, sf_dir)) == expected
    )
