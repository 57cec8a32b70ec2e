"""Tests comparing distributed algorithms to brute force, with limits low enough to force partitioning."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from tests.support import session_settings, values
from tickerloom.analytics.indicators import compute_smoothed_indicators
from tickerloom.operators import similarity
from tickerloom.operators.clipping import sigma_clip
from tickerloom.operators.components import connected_components
from tickerloom.operators.ordering import with_row_index, with_lag
from tickerloom.sources.tables import read_table

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def arrow_batch_config(size):
    return {"spark.sql.execution.arrow.maxRecordsPerBatch": str(size)}


def make_key_value_df(spark, groups):
    rows = [(key, float(value)) for key, group in groups.items() for value in group]
    return spark.createDataFrame(pd.DataFrame(rows, columns=["key", "value"]))


def test_row_index_is_contiguous_across_partitions(spark):
    keys = random.Random(1).sample(range(-(10**12), 10**12), 500)
    with session_settings(spark, NO_COALESCE_CONFIG):
        indexed_df = with_row_index(
            spark.createDataFrame(pd.DataFrame({"key": keys})), ["key"]
        )
        assert values(indexed_df, "position", "key") == list(enumerate(sorted(keys)))


def test_lag_crosses_partition_boundaries_for_hot_key(spark):
    rng = random.Random(2)
    input_pdf = pd.DataFrame({"key": rng.choices("ahhhhhhz", k=400), "at": range(400)})
    input_pdf["value"] = input_pdf["at"].map(str)
    expected = (
        input_pdf.groupby("key")["value"].shift().replace({np.nan: None}).tolist()
    )
    with session_settings(spark, NO_COALESCE_CONFIG):
        lagged_df = with_lag(
            spark.createDataFrame(input_pdf), "key", ["at"], "value", "previous"
        )
        assert values(lagged_df, "at", "previous") == list(enumerate(expected))


def test_sigma_clip_iterates_until_convergence(spark):
    rng = np.random.default_rng(4)
    groups = {
        "one": [5],
        "flat after one": [0.1] * 40 + [1e15],
        "heavy tails": rng.standard_t(1.5, size=600).round(1),
        "far from zero": 1e9 + np.r_[rng.normal(size=200), 50],
    }
    clipped_df = sigma_clip(make_key_value_df(spark, groups), "key", 3)
    assert values(clipped_df, "key") == sorted(groups)
    for key, *row in values(clipped_df, *clipped_df.columns):
        inliers = np.array(groups[key], dtype=float)
        passes = 0
        while (
            np.ptp(inliers)
            and (
                is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
            ).any()
        ):
            inliers, passes = inliers[~is_outlier], passes + 1
        stddev = inliers.std(ddof=1) if len(inliers) > 1 else None
        statistics = [inliers.mean(), stddev, inliers.min(), inliers.max()]
        assert row == pytest.approx(
            [len(groups[key]), len(inliers), passes, *statistics], abs=1e-6
        )


def components_by_search(nodes, edges):
    neighbours = {node: set() for node in nodes}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    roots = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack.extend(neighbours[node])
    return sorted(roots.items())


def test_connected_components_handles_long_chains_and_star_graph(spark):
    nodes = [f"n{n:03}" for n in range(400)] + ["é", "Ｚ", "😀", ""]
    shuffled = random.Random(5).sample(nodes[100:], 304)
    edges = list(zip(nodes[:99], nodes[1:100])) + list(
        zip(shuffled[:149], shuffled[1:150])
    )
    edges += [(shuffled[150], other) for other in shuffled[150:290]] * 2
    with session_settings(spark, arrow_batch_config(3)):
        components_df = connected_components(
            spark.createDataFrame(pd.DataFrame({"node": nodes})),
            spark.createDataFrame(pd.DataFrame(edges, columns=["a", "b"])),
            "node",
            "root",
        )
        assert values(components_df, "node", "root") == components_by_search(
            nodes, edges
        )


@pytest.fixture(scope="module")
def crowd():
    """Return loosely clustered unit vectors, a third of them identical, and their expected matching pairs."""
    rng = np.random.default_rng(6)
    matrix = (
        np.repeat(rng.normal(size=(100, 24)), 4, axis=0)
        + rng.normal(size=(400, 24)) / 3
    )
    matrix = np.r_[matrix, np.repeat(matrix[:1], 200, axis=0)]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    ids = [f"t{n:03}" for n in range(len(matrix))]
    dot_products = matrix @ matrix.T
    pairs = {
        (ids[a], ids[b]): dot_products[a, b]
        for a, b in np.argwhere(dot_products >= 0.9)
        if a < b
    }
    return pd.DataFrame({"id": ids, "vector": matrix.tolist()}), pairs


def test_angular_cells_and_tiling_find_all_matching_pairs(spark, crowd):
    vectors, pairs = crowd
    pivot = np.array(vectors["vector"][7])
    cells_df = similarity.assign_angular_cells(
        spark.createDataFrame(vectors), 0.9, pivot
    )
    matches_pdf = similarity.find_matching_pairs(
        cells_df, 0.9, block_size=100
    ).toPandas()
    assert len(matches_pdf) == len(pairs)
    assert dict(
        zip(zip(matches_pdf["a"], matches_pdf["b"]), matches_pdf["product"])
    ) == pytest.approx(pairs)

    edges = values(
        similarity.find_spanning_edges(cells_df, 0.9, block_size=100), "a", "b"
    )
    assert components_by_search(vectors["id"], edges) == components_by_search(
        vectors["id"], pairs
    )
    assert len(edges) < len(pairs) / 5


def test_lsh_has_high_recall_on_borderline_pairs_and_no_false_positives(
    spark, crowd, monkeypatch
):
    vectors, pairs = crowd
    monkeypatch.setattr(similarity, "BUCKET_SIZE", 4)
    cells_df = similarity.assign_lsh_cells(
        spark.createDataFrame(vectors[:400]), 0.9, miss_chance=0.01
    )
    actual_pairs = values(similarity.find_matching_pairs(cells_df, 0.9), "a", "b")
    expected_pairs = {pair for pair in pairs if pair[1] < "t400"}
    assert len(expected_pairs) > 200
    assert set(actual_pairs) <= expected_pairs
    assert len(set(actual_pairs)) == len(actual_pairs) >= 0.97 * len(expected_pairs)
