"""Test benchmark decontamination against a reference dynamic-programming edit distance."""

import random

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
from tickerloom.llm.decontamination import find_leaks
from tickerloom.llm.edit_search import ItemIndex, find_closest_passage
from tickerloom.llm.words import split_normalized_words

ITEMS_SCHEMA = "item_id long, text string"


def min_edit_distance(pattern, text):
    prev_row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        curr_row = [i]
        for j, word in enumerate(text):
            curr_row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    curr_row[-1] + 1,
                )
            )
        prev_row = curr_row
    return min(prev_row)


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        edit_type = rng.randrange(3)
        words[pos : pos + (edit_type != 1)] = generate_words(rng, edit_type != 2)
    return words


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=12),
    st.lists(st.integers(0, 3), max_size=30),
)
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    distance, end = find_closest_passage(pattern, text)
    assert (
        distance
        == min_edit_distance(pattern, text)
        == min_edit_distance(pattern, text[:end])
    )


def test_meets_recall_at_max_edits_without_false_positives():
    rng = random.Random(5)
    items = [
        generate_words(rng, length)
        for length in (5, 6, 9, 14, 16, 17, 25, 30, 44, 59, 120)
    ]
    tokenized = split_normalized_words(pa.array([" ".join(item) for item in items]))
    index = ItemIndex.build(
        np.split(tokenized.hashes(), tokenized.bounds[1:-1]), 0.2, 0.99
    )

    texts, expected = [], {}
    for text_idx in range(1100):
        item = items[text_idx % len(items)]
        edited_item = apply_random_edits(
            rng, item, len(item) // 5 + rng.choice([0, 0, 0, 2])
        )
        texts.append(
            generate_words(rng, rng.choice([0, 9]))
            + edited_item
            + generate_words(rng, rng.choice([0, 9]))
        )
        if (distance := min_edit_distance(item, texts[-1])) <= len(item) // 5:
            expected[text_idx, text_idx % len(items)] = distance
    matches = index.search(
        split_normalized_words(pa.array([" ".join(text) for text in texts]))
    )
    actual = {
        (text_idx, item_idx): distance for text_idx, item_idx, distance, _ in matches
    }
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.99 * len(expected) > 800


def test_edge_case_rows_with_single_and_sharded_benchmark_index(spark):
    rng = random.Random(6)
    first = " ".join(generate_words(rng, 20))
    second = " ".join(generate_words(rng, 40))
    items = [
        (1, first),
        (1, first),
        (None, second),
        (2, None),
        (3, "too short"),
        (4, " ".join(generate_words(rng, 30))),
    ]
    filler = " ".join(generate_words(rng, 250_000))
    expected_leaks = {
        None: [],
        "": [],
        "Too short!": [(0, 3, 2)],
        "too long": [],
        first[: len(first) // 2]: [],
        first[len(first) // 2 :]: [],
        "“" + first.upper().replace(" ", ",\n") + "”": [(0, 1, 20)],
        f"{filler} {first}": [(0, 1, 250_020)],
        f"{second.replace(' ', ' extra ', 1)} {first} {first}": [
            (0, 1, 61),
            (1, None, 41),
        ],
    }
    docs = with_conflicting_columns(
        table(spark, [(None, text) for text in expected_leaks] * 2)
    )
    for index_bytes in (1 << 20, 400):
        flagged_df = find_leaks(
            docs, table(spark, items, ITEMS_SCHEMA), index_bytes=index_bytes
        )
        rows = flagged_df.collect()
        assert len(rows) == 2 * len(expected_leaks)
        assert all(
            list(map(tuple, row.leaks)) == expected_leaks[row.text] for row in rows
        )
        assert all(row.contaminated == bool(expected_leaks[row.text]) for row in rows)
    assert_other_columns_preserved(flagged_df, "leaks")
    assert (
        find_leaks(docs, table(spark, [], ITEMS_SCHEMA)).filter("contaminated").count()
        == 0
    )


def test_detects_leaks_with_contiguous_or_scattered_edits_at_any_position(spark):
    rng = random.Random(7)
    items = [generate_words(rng, rng.randint(15, 59)) for _ in range(100)]
    edit_fns = [
        lambda words, num_edits: words[num_edits:],
        lambda words, num_edits: words[:-num_edits],
        lambda words, num_edits: words[:3] + words[3 + num_edits :],
        lambda words, num_edits: words[:7] + generate_words(rng, num_edits) + words[7:],
        lambda words, num_edits: [word for i, word in enumerate(words) if i % 5 != 4],
        lambda words, num_edits: [
            "other" if i % 5 == 4 else word for i, word in enumerate(words)
        ],
    ]
    cases = [
        (edit_fn, prefix_len, suffix_len)
        for edit_fn in edit_fns
        for prefix_len, suffix_len in [(0, 0), (0, 30), (30, 30), (30, 0)]
    ]
    rows = [
        (
            100 * case_idx + item_id,
            " ".join(
                generate_words(rng, prefix_len)
                + edit_fn(item, len(item) // 5)
                + generate_words(rng, suffix_len)
            ),
        )
        for case_idx, (edit_fn, prefix_len, suffix_len) in enumerate(cases)
        for item_id, item in enumerate(items)
    ]
    flagged_df = find_leaks(
        table(spark, rows), table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    )
    contaminated_rows = flagged_df.filter("contaminated").collect()
    assert (
        min(
            np.bincount(
                [row.doc_id // 100 for row in contaminated_rows], minlength=len(cases)
            )
        )
        >= 99
    )
    for row in contaminated_rows[::10]:
        item_id = row.doc_id % 100
        assert [leak[:2] for leak in row.leaks] == [
            (min_edit_distance(items[item_id], row.text.split()), item_id)
        ]


def test_matches_items_of_any_length_and_script(spark):
    rng = random.Random(8)
    long_item = generate_words(rng, 600)
    very_long_item = generate_words(rng, 5000)
    items = [
        "Zugzwang",
        "Who wrote Paradise Lost?",
        "长江是中国最长的河流吗",
        " ".join(long_item),
        " ".join(very_long_item),
        "?!",
    ]
    texts = [
        "a zugzwang.",
        "so who wrote paradise lost",
        "问：长江是中国最大的河流吗？",
        " ".join(long_item[120:]),
    ]
    texts += [
        " ".join(word for i, word in enumerate(very_long_item) if i % 5),
        "who wrote paradise",
        " ".join(long_item[121:]),
    ]
    flagged_df = find_leaks(
        table(spark, enumerate(texts)), table(spark, enumerate(items), ITEMS_SCHEMA)
    )
    actual = [[leak[:2] for leak in row.leaks] for row in sorted(flagged_df.collect())]
    assert actual == [[(0, 0)], [(0, 1)], [(1, 2)], [(120, 3)], [(1000, 4)], [], []]


@pytest.mark.parametrize("edit_rate", [0.0, 0.45])
def test_recall_holds_at_extreme_edit_rates(edit_rate):
    rng = random.Random(9)
    item = generate_words(rng, 60)
    index = ItemIndex.build(
        [split_normalized_words(pa.array([" ".join(item)])).hashes()], edit_rate, 0.99
    )
    texts = [
        " ".join(apply_random_edits(rng, item, int(edit_rate * 60))) for _ in range(200)
    ]
    assert len(index.search(split_normalized_words(pa.array(texts)))) >= 198
