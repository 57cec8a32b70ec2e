"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_other_columns_preserved,
    collect_row_counts,
    generate_words,
    table,
    with_conflicting_columns,
    split_words,
)
from tickerloom.llm import near
from tickerloom.llm.minhash import (
    SIGNATURE_DTYPE,
    SimilarityConfig,
    posterior_match_probability,
    prune_candidate_pairs,
)
from tickerloom.llm.near import drop_near_duplicates, find_near_duplicates

RESULT_COLUMNS = ("doc_id", "class_id", "n_links", "n_copies", "n_linked_texts")


def shingles(text):
    words = split_words((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def expected_rows(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    texts = [text or "" for _, text in rows]
    adjacency = [
        [n for n, b in enumerate(shingle_sets) if 5 * len(a & b) >= 4 * len(a | b)]
        for a in shingle_sets
    ]
    expected = Counter()
    for n, (doc_id, _) in enumerate(rows):
        component = {n}
        while len(component) < len(
            expanded := {j for i in component for j in adjacency[i]}
        ):
            component = expanded
        class_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        linked_texts = {texts[i] for i in adjacency[n]} - {texts[n]}
        expected[
            doc_id,
            class_id,
            len(adjacency[n]) - 1,
            texts.count(texts[n]) - 1,
            len(linked_texts),
        ] += 1
    return expected


def replace_random_words(rng, words, num_edits):
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"new{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def test_clusters_chains_and_borderline_pairs_match_brute_force_with_small_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(near, "PACK_LINKS", 40)
    rng = random.Random(10)
    cluster_base = generate_words(rng, 150)
    chain = generate_words(rng, 400)
    boilerplate = generate_words(rng, 40)
    texts = [
        replace_random_words(rng, cluster_base, rng.randint(0, 3)) for _ in range(70)
    ]
    texts += [chain[i : i + 104] for i in range(0, 290, 10)]
    texts += [boilerplate + generate_words(rng, 12) for _ in range(40)]
    for num_trimmed in (19, 20, 21):
        texts += [original := generate_words(rng, 104), original[:-num_trimmed]]
    rng.shuffle(texts)
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    assert collect_row_counts(
        find_near_duplicates(table(spark, rows), block_texts=16), *RESULT_COLUMNS
    ) == expected_rows(rows)


def test_long_chain_replicates_each_text_to_few_tiles(spark, monkeypatch):
    tile_inputs, over_tiles = [], near._over_tiles
    monkeypatch.setattr(
        near,
        "_over_tiles",
        lambda *args: tile_inputs.append(args[0]) or over_tiles(*args),
    )
    chain = [f"w{n}" for n in range(12_000)]
    rows = [(n, " ".join(chain[10 * n : 10 * n + 104])) for n in range(1000)]
    result_df = find_near_duplicates(table(spark, rows), block_texts=20)
    assert collect_row_counts(result_df, "class_id", "n_links") == Counter(
        {(0, 2): 998, (0, 1): 2}
    )
    # Comparing against all 50 blocks of the chain would replicate each text 50 times.
    assert tile_inputs[-1].selectExpr("avg(size(others))").first()[0] < 12


def test_handles_edge_case_rows(spark):
    rng = random.Random(11)
    long_doc = generate_words(rng, 50_000)
    duplicate_text = " ".join(generate_words(rng, 30))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "two words"),
        (5, "Two  words"),
        (6, "two"),
        (None, "no id"),
    ]
    rows += [
        (7, " ".join(long_doc)),
        (8, " ".join(replace_random_words(rng, long_doc, 500))),
        (9, duplicate_text),
        (9, duplicate_text),
        (None, duplicate_text),
    ]
    rows += [(9, "another text under a repeated id")]
    docs_df = with_conflicting_columns(table(spark, rows))
    result_df = find_near_duplicates(docs_df)
    assert collect_row_counts(result_df, *RESULT_COLUMNS) == expected_rows(rows)
    assert_other_columns_preserved(result_df)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (1, 4, 6, None, 7, 9, 9)
    )
    assert deduplicated_df.columns == docs_df.columns


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    density = grid**20 * (1 - grid) ** 12
    assert posterior_match_probability(0.8, 20, 32) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum(), rel=1e-3
    )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    rng = random.Random(12)
    config = SimilarityConfig()
    originals = [generate_words(rng, 104) for _ in range(500)]
    texts = [
        " ".join(words[:length]) for length in (104, 84, 44) for words in originals
    ]
    packed = b"".join(config.signatures(pa.array(texts)).to_pylist())
    signatures = np.frombuffer(packed, SIGNATURE_DTYPE).reshape(len(texts), -1)
    left = np.arange(500)
    rounds = config.pruning_rounds()
    assert (signatures[left] == signatures[left + 500]).mean() == pytest.approx(
        0.8, abs=0.01
    )
    assert len(prune_candidate_pairs(signatures, left, left + 500, rounds)[0]) == 500
    assert len(prune_candidate_pairs(signatures, left, left + 1000, rounds)[0]) == 0
