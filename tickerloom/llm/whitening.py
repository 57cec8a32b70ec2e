"""Whiten embeddings with PCA, so that their components are uncorrelated and have unit variance.

The centred vectors form a distributed MLlib ``BlockMatrix``. Its transpose times itself gives the
covariance matrix, whose size depends only on the vector dimension and which is decomposed on the
driver. A second block multiplication with the whitening matrix then projects every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.columns import column, columns_except
from tickerloom.llm.row_blocks import BLOCK_BYTES, RowBlocks

# Components with less than this fraction of the largest variance are treated as rounding noise.
MIN_VARIANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """The ``count``, element-wise ``sums`` and population ``covariance`` of a set of vectors.

    The sums of integer vectors are exact integers.
    """

    count: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        """Return the mean vector."""
        return self.sums / max(self.count, 1)


@dataclass(frozen=True)
class Whitening:
    """Principal ``axes`` as unit columns, their descending ``variances``, and the source ``moments``."""

    moments: Moments
    axes: np.ndarray
    variances: np.ndarray

    @classmethod
    def of(cls, moments: Moments, num_components: int) -> Whitening:
        """Select the top axes with non-zero variance, each with its largest-magnitude entry positive."""
        if not moments.count:
            return cls(moments, np.zeros((0, 0)), np.zeros(0))
        variances, axes = np.linalg.eigh(moments.covariance)
        # Even identical vectors differ from their floating-point mean by a few ULPs.
        noise_floor = max(
            MIN_VARIANCE * variances[-1], (1e-12 * np.linalg.norm(moments.mean)) ** 2
        )
        top_indices = np.flatnonzero(variances > noise_floor)[::-1][:num_components]
        variances = variances[top_indices]
        axes = axes[:, top_indices]
        largest_entries = axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))]
        return cls(moments, axes * np.sign(largest_entries), variances)

    @property
    def explained(self) -> np.ndarray:
        """Return the explained variance ratio of each axis."""
        return self.variances / np.trace(self.moments.covariance)


def whiten(
    df: DataFrame,
    num_components: int,
    *,
    vector: str = "embedding",
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, Whitening]:
    """Fit a whitening transform to all valid vectors, and add a ``whitened`` column to their rows.

    A row is dropped if its vector is null or empty, has a null or non-finite entry, or does not have
    the most common dimension (ties go to the largest). Duplicate rows are all counted. If the centred
    data has rank below ``num_components``, the whitened vectors are shorter, and empty for a single
    input vector. Axes with equal variance are only determined up to rotation.
    """
    if num_components < 1:
        raise ValueError(f"at least one component is needed, not {num_components}")
    moments, blocks = _compute_moments(df, vector, block_bytes)
    whitening = Whitening.of(moments, num_components)
    return _project(df, vector, whitening, blocks), whitening


def apply_whitening(
    df: DataFrame, whitening: Whitening, *, vector: str = "embedding"
) -> DataFrame:
    """Add ``whitened`` to new rows using a fitted transform, dropping invalid rows as ``whiten`` does."""
    mean = whitening.moments.mean
    blocks = (
        _centre(df, vector, mean, BLOCK_BYTES) if len(whitening.variances) else None
    )
    return _project(df, vector, whitening, blocks)


def identity_error(df: DataFrame, *, vector: str = "whitened") -> float:
    """Return the maximum absolute difference between the valid vectors' covariance and the identity.

    Each task computes the scatter matrix of its centred rows, and only these partial sums are
    shuffled, so the check is independent of the block multiplications it validates. Returns 0 if
    there are no valid vectors.
    """
    count, sums = _count_and_sum_vectors(df, vector)
    if not count:
        return 0.0
    mean, dim = sums / count, len(sums)

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((dim, dim))
        for batch in batches:
            centred = batch[0].flatten().to_numpy().reshape(-1, dim) - mean
            scatter += centred.T @ centred
        yield pa.record_batch(
            [np.arange(scatter.size), scatter.ravel()], ["cell", "part"]
        )

    valid_df = _filter_valid_vectors(df, vector, dim)
    vectors = valid_df.select(
        column(valid_df, vector).cast("array<double>").alias("vector")
    )
    partial_sums = vectors.mapInArrow(compute_partial_scatter, "cell long, part double")
    covariance_df = partial_sums.groupBy("cell").agg(
        (F.sum("part") / count).alias("covariance")
    )
    identity = (F.col("cell") % (dim + 1) == 0).cast("double")
    return covariance_df.agg(F.max(F.abs(F.col("covariance") - identity))).first()[0]


def is_finite_vector(vector: Column) -> Column:
    """Check that all entries of a vector are finite; a null vector evaluates to null.

    A null entry makes ``arrays_overlap`` return null, so the check does not pass. Unlike a
    higher-order function, this expression supports whole-stage code generation.
    """
    non_finite_values = F.lit([float(name) for name in ("nan", "inf", "-inf")])
    return ~F.arrays_overlap(vector.cast("array<double>"), non_finite_values)


def _compute_moments(
    df: DataFrame, vector: str, block_bytes: int
) -> tuple[Moments, RowBlocks | None]:
    """Sum the valid vectors in one pass, then centre them and compute their covariance in a second."""
    count, sums = _count_and_sum_vectors(df, vector)
    if not count:
        return Moments(0, sums, np.zeros((0, 0))), None
    blocks = _centre(df, vector, sums / count, block_bytes)
    return Moments(count, sums, blocks.scatter() / count), blocks


def _count_and_sum_vectors(df: DataFrame, vector: str) -> tuple[int, np.ndarray]:
    """Return the count and element-wise sum of the finite vectors with the most common dimension."""
    values = column(df, vector)
    entries = df.filter(is_finite_vector(values)).select(
        F.size(values).alias("width"), F.posexplode(values).alias("place", "entry")
    )
    largest_group = (
        entries.groupBy("width", "place")
        .agg(F.count("*").alias("vectors"), F.sum("entry").alias("sum"))
        .groupBy("width", "vectors")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "sum")))["sum"].alias("sums")
        )
        .orderBy(F.desc("vectors"), F.desc("width"))
        .first()
    )
    return (
        (largest_group.vectors, np.array(largest_group.sums))
        if largest_group
        else (0, np.zeros(0))
    )


def _filter_valid_vectors(df: DataFrame, vector: str, dim: int) -> DataFrame:
    values = column(df, vector)
    return df.filter(
        F.lit(dim > 0) & (F.size(values) == dim) & is_finite_vector(values)
    )


def _centre(
    df: DataFrame, vector: str, mean: np.ndarray, block_bytes: int
) -> RowBlocks:
    return RowBlocks.centre(
        _filter_valid_vectors(df, vector, len(mean)), vector, mean, block_bytes
    )


def _project(
    df: DataFrame, vector: str, whitening: Whitening, blocks: RowBlocks | None
) -> DataFrame:
    if len(whitening.variances):
        return blocks.project(whitening.axes / np.sqrt(whitening.variances), "whitened")
    valid_df = _filter_valid_vectors(df, vector, len(whitening.moments.sums))
    empty_vector = F.array().cast("array<double>").alias("whitened")
    return valid_df.select(*columns_except(valid_df, ["whitened"]), empty_vector)
