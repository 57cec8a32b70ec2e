"""Ticker co-movement analysis based on the correlation of daily changes.

Each ticker's series covers every day on which any ticker has a change, with missing days filled
with 0. A ticker is eligible if it has enough observations and its series is not constant.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.calendars import build_calendar
from tickerloom.operators.components import connected_components
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.series import daily_changes
from tickerloom.operators.similarity import (
    assign_angular_cells,
    dot,
    deduplicate_vectors,
    assign_lsh_cells,
    find_spanning_edges,
    find_matching_pairs,
)
from tickerloom.workspace import materialize

MIN_CHANGES = 20
MIN_CORRELATION = 0.9


def build_change_vectors(stock: DataFrame, min_changes: int = MIN_CHANGES) -> DataFrame:
    """Return each eligible ticker (``id``) with its mean-centred, L2-normalised series (``vector``).

    The dot product of two such vectors is the Pearson correlation of their series.
    """
    changes = materialize(daily_changes(stock), "changes")
    series = (
        changes.join(build_calendar(changes, "day_key"), "day_key")
        .groupBy("ticker", "last_step")
        .agg(
            F.collect_list("step").alias("steps"),
            F.collect_list("day_change").alias("changes"),
        )
        .where(F.size("steps") >= min_changes)
    )
    vectors = series.mapInPandas(_standardize, "id string, vector array<double>")
    return materialize(vectors, "vectors")


def _standardize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        matrix = np.zeros((len(batch), batch["last_step"].iat[0] + 1))
        row_indices = np.repeat(np.arange(len(batch)), batch["steps"].map(len))
        matrix[row_indices, np.concatenate(batch["steps"])] = np.concatenate(
            batch["changes"]
        )
        non_constant = matrix.max(axis=1) > matrix.min(axis=1)
        if non_constant.any():
            # Scale first to avoid overflow when squaring very large changes.
            matrix = matrix[non_constant] / np.abs(matrix[non_constant]).max(
                axis=1, keepdims=True
            )
            matrix -= matrix.mean(axis=1, keepdims=True)
            matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
            yield pd.DataFrame(
                {"id": batch["ticker"][non_constant].to_numpy(), "vector": list(matrix)}
            )


def first_principal_component(vectors: DataFrame) -> np.ndarray:
    """Return the unit vector that maximises the sum of squared dot products with ``vectors``.

    Only an aggregated days-by-days matrix is collected to the driver, and its size is independent
    of the number of tickers. The sign is chosen so that the sum of dot products is positive.
    """

    def compute_partial_moments(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            matrix = np.stack(batch["vector"])
            total = total + np.vstack([matrix.T @ matrix, matrix.sum(axis=0)])
        if np.ndim(total):
            yield pd.DataFrame({"row": np.arange(len(total)), "part": list(total)})

    def sum_partials(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {"row": group["row"][:1], "part": [np.stack(group["part"]).sum(axis=0)]}
        )

    schema = "row bigint, part array<double>"
    partials = vectors.select("vector").mapInPandas(compute_partial_moments, schema)
    moments = (
        partials.groupBy("row")
        .applyInPandas(sum_partials, schema)
        .toArrow()
        .sort_by("row")
    )
    if not moments.num_rows:
        return np.zeros(1)
    totals = np.stack(moments["part"].to_numpy())
    num_days = moments.num_rows - 1
    component = np.linalg.eigh(totals[:num_days]).eigenvectors[:, -1]
    return component if component @ totals[num_days] >= 0 else -component


def market_factor(stock: DataFrame) -> DataFrame:
    """Compute each ticker's loading on the first principal component of all daily changes."""
    vectors = build_change_vectors(stock)
    loading = dot("vector", first_principal_component(vectors))
    return vectors.select(
        F.col("id").alias("ticker"), loading.alias("loading")
    ).withColumn("explained", F.col("loading") * F.col("loading"))


def find_similar_tickers(
    stock: DataFrame,
    min_correlation: float = MIN_CORRELATION,
    false_negative_rate: float = 0.002,
) -> DataFrame:
    """Find highly correlated pairs using LSH. May miss a few, but returns no false positives."""
    cells = assign_lsh_cells(
        build_change_vectors(stock), min_correlation, false_negative_rate
    )
    return find_matching_pairs(cells, min_correlation).toDF(
        "ticker_a", "ticker_b", "correlation"
    )


def comovement_groups(
    stock: DataFrame,
    min_correlation: float = MIN_CORRELATION,
    false_negative_rate: float = 0.0,
) -> DataFrame:
    """Group tickers into connected components, using highly correlated pairs as edges.

    The default search is exact. It deduplicates identical series and prunes only pairs whose angles
    to the market factor rule out an edge, so its cost is still quadratic in the number of distinct
    series. For many millions of series, set a tiny ``false_negative_rate`` such as 1e-9 to switch
    to locality-sensitive hashing (LSH), which scales better.
    """
    vectors = build_change_vectors(stock)
    distinct, duplicate_edges = deduplicate_vectors(vectors)
    if false_negative_rate:
        cells = assign_lsh_cells(distinct, min_correlation, false_negative_rate)
    else:
        cells = assign_angular_cells(
            distinct, min_correlation, first_principal_component(distinct)
        )
    edges = find_spanning_edges(cells, min_correlation).unionByName(duplicate_edges)
    tickers = vectors.select(F.col("id").alias("ticker"))
    members = connected_components(tickers, edges, "ticker", "group_ticker")
    group_sizes = members.groupBy("group_ticker").agg(F.count("*").alias("group_size"))
    return lookup_join(
        members, group_sizes, ["group_ticker"], ["ticker"], "inner"
    ).select("ticker", "group_ticker", "group_size")
