"""Find pairs of unit vectors whose cosine similarity meets a threshold, without a cross join.

Input rows are ``(id, vector)``. Each vector is replicated to a few tiles, and a task compares the
vectors in a tile by matrix multiplication. A tile holds two blocks of bounded size, even in dense
regions, and emits only matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickerloom.operators.components import find_component_roots, star_edges
from tickerloom.operators.joins import broadcast_if_small, lookup_join
from tickerloom.workspace import materialize

# Larger blocks reduce vector replication, but a tile's pairs must fit in memory.
LINK_BLOCK_SIZE = 8192
PAIR_BLOCK_SIZE = 2048
STRIPE_SIZE = 256
BUCKET_SIZE = 1024
SEED = 20240115

# Floating-point tolerance, so that pairs exactly at the threshold still match.
_TOLERANCE = 1e-12


def dot(vector: str, other: np.ndarray) -> Column:
    """Compute the dot product of an array column and a constant vector."""
    products = F.zip_with(vector, F.lit(other.tolist()), lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct vectors and edges ``(a, b)`` from each duplicate to the retained ID."""
    vector_counts = vectors.groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    vector_counts = materialize(vector_counts, "distinct")
    canonical_ids = vector_counts.where("copies > 1").select(
        "vector", F.col("id").alias("b")
    )
    edges = lookup_join(
        vectors, canonical_ids, ["vector"], spread_by=["id"], how="inner"
    )
    return vector_counts.select("id", "vector"), edges.select(
        F.col("id").alias("a"), "b"
    )


def assign_lsh_cells(
    vectors: DataFrame, threshold: float, miss_chance: float
) -> DataFrame:
    """Assign each vector to one cell per LSH table, so matches collide with high probability.

    Each table uses enough random hyperplanes (Charikar, 2002) to leave about ``BUCKET_SIZE``
    vectors per cell. The number of tables limits the false negative probability to ``miss_chance``
    for a pair exactly at the threshold; it is lower for more similar pairs.
    """
    num_planes = max(1, math.ceil(math.log2(max(vectors.count(), 1) / BUCKET_SIZE)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_planes
    num_tables = (
        math.ceil(math.log(miss_chance) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )

    @F.pandas_udf("array<bigint>")
    def hash_to_cells(vector: pd.Series) -> pd.Series:
        matrix = np.stack(vector.to_numpy())
        normals = np.random.default_rng(SEED).standard_normal(
            (matrix.shape[1], num_tables * num_planes)
        )
        hash_bits = (matrix @ normals > 0).reshape(len(matrix), num_tables, num_planes)
        return pd.Series(
            list(
                hash_bits @ (1 << np.arange(num_planes)) * num_tables
                + np.arange(num_tables)
            )
        )

    return (
        materialize(vectors.withColumn("cells", hash_to_cells("vector")), "hashed")
        .select("*", F.posexplode("cells").alias("table", "cell"))
        .select(
            "id",
            "vector",
            "cell",
            F.lit(True).alias("at_home"),
            F.slice("cells", 1, F.col("table")).alias("earlier_cells"),
        )
    )


def assign_angular_cells(
    vectors: DataFrame, threshold: float, pivot: np.ndarray
) -> DataFrame:
    """Assign vectors to cells so that every matching pair is guaranteed to share a cell.

    By the triangle inequality, the angles from two matching vectors to the unit vector ``pivot``
    differ by at most the threshold angle. Cells are rings of that width around the pivot. Each
    vector is assigned to its primary ring (``at_home``) and replicated to the next, so non-adjacent
    rings are never compared.
    """
    ring_width = math.acos(threshold - _TOLERANCE) + 1e-6
    cosine = F.least(F.greatest(dot("vector", pivot), F.lit(-1.0)), F.lit(1.0))
    ring = F.col("ring")
    assignments = F.array(
        F.struct(ring.alias("cell"), F.lit(True).alias("at_home")),
        F.struct((ring + 1).alias("cell"), F.lit(False).alias("at_home")),
    )
    with_rings = materialize(
        vectors.withColumn("ring", F.floor(F.acos(cosine) / ring_width)), "rings"
    )
    return with_rings.select(
        "id",
        "vector",
        F.inline(assignments),
        F.array().cast("array<bigint>").alias("earlier_cells"),
    )


def find_matching_pairs(
    cells: DataFrame, threshold: float, block_size: int = PAIR_BLOCK_SIZE
) -> DataFrame:
    """Return each matching pair that shares a cell, as ``a`` < ``b`` with its dot ``product``.

    A pair is emitted only from its first shared cell, which avoids a shuffle to deduplicate.
    """

    def find_tile_pairs(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("id")
        ids = tile["id"].to_numpy()
        left, right, products = map(
            np.concatenate, zip(*_find_tile_matches(tile, threshold))
        )
        for cell_ids in np.stack(tile["earlier_cells"].to_numpy()).T:
            cells_differ = cell_ids[left] != cell_ids[right]
            left = left[cells_differ]
            right = right[cells_differ]
            products = products[cells_differ]
        return pd.DataFrame({"a": ids[left], "b": ids[right], "product": products})

    return _group_into_tiles(cells, block_size).applyInPandas(
        find_tile_pairs, "a string, b string, product double"
    )


def find_spanning_edges(
    cells: DataFrame, threshold: float, block_size: int = LINK_BLOCK_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` that form the same connected components as the matching pairs.

    Each tile emits at most one edge per vector, so dense clusters are never expanded into all pairs.
    """

    def find_tile_edges(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("id")
        roots = np.arange(len(tile))
        for left, right, _ in _find_tile_matches(tile, threshold):
            roots = find_component_roots(len(tile), roots[left], roots[right])[roots]
        return star_edges(tile["id"].to_numpy(), roots)

    tiles = _group_into_tiles(cells.drop("earlier_cells"), block_size)
    return tiles.applyInPandas(find_tile_edges, "a string, b string")


def _group_into_tiles(cells: DataFrame, block_size: int) -> GroupedData:
    """Split each cell into blocks and group the vectors by the block pairs to compare.

    Replica blocks (``guests``) have negative IDs. They are paired with every primary block
    (``homes``) but not with each other.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.count_if(condition) / block_size)

    is_primary, primary_blocks, replica_blocks, block = map(
        F.col, ("at_home", "homes", "guests", "block")
    )
    block_counts = cells.groupBy("cell").agg(
        count_blocks(is_primary).alias("homes"),
        count_blocks(~is_primary).alias("guests"),
    )
    assigned_block = F.when(
        is_primary, F.pmod(F.xxhash64("id"), primary_blocks)
    ).otherwise(-1 - F.pmod(F.xxhash64("id"), replica_blocks))
    first_partner = F.when(is_primary, -replica_blocks).otherwise(0)
    return (
        cells.join(broadcast_if_small(block_counts.where(primary_blocks > 0)), "cell")
        .withColumn("block", assigned_block)
        .withColumn("partner", F.explode(F.sequence(first_partner, primary_blocks - 1)))
        .select(
            *cells.drop("at_home").columns,
            "block",
            F.least(block, "partner").alias("low_block"),
            F.greatest(block, "partner").alias("high_block"),
        )
        .groupBy("cell", "low_block", "high_block")
    )


def _find_tile_matches(
    tile: pd.DataFrame, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices of a tile's matching pairs, smaller first, and their dot products.

    The low block is processed one stripe of rows at a time to keep the product matrix small.
    """
    matrix = np.stack(tile["vector"].to_numpy())
    low_indices = np.flatnonzero(tile["block"] == tile["low_block"])
    high_indices = np.flatnonzero(tile["block"] == tile["high_block"])
    high_transposed = np.ascontiguousarray(matrix[high_indices].T)
    is_same_block = tile["low_block"].iat[0] == tile["high_block"].iat[0]
    for stripe in np.array_split(low_indices, len(low_indices) // STRIPE_SIZE + 1):
        products = matrix[stripe] @ high_transposed
        match_indices = np.flatnonzero(products >= threshold - _TOLERANCE)
        rows, cols = np.unravel_index(match_indices, products.shape)
        left = stripe[rows]
        right = high_indices[cols]
        scores = products.ravel()[match_indices]
        if is_same_block:
            upper_triangle = left < right
            left = left[upper_triangle]
            right = right[upper_triangle]
            scores = scores[upper_triangle]
        yield np.minimum(left, right), np.maximum(left, right), np.clip(
            scores, threshold, 1.0
        )
