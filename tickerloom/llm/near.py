"""Find near-duplicates with a self-join on the Jaccard similarity of word shingles.

1. Exact duplicates are collapsed into one text with a MinHash signature.
2. Texts that share an LSH band are candidates. Bayesian pruning drops unlikely pairs using only
   signatures, and the remaining pairs connect texts into candidate groups. A skewed bucket is first
   compared with one pivot, which connects many near-duplicates without an all-pairs comparison.
3. Only texts in candidate groups are fetched and verified exactly. A text is sent only to the tiles
   where it may have a candidate pair, so the cost of a long chain is bounded by its number of links.
4. The verified links are counted, and their connected components are the duplicate classes.

Pairs exist only inside tasks. A bucket or candidate group of any size is split into blocks. A task
compares one tile (a pair of blocks) and emits one row per text: a count and a spanning link. Compute
cost is still quadratic in the size of a near-duplicate cluster, as is its number of links.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.columns import (
    column,
    columns_except,
    get_shuffle_partitions,
    text_or_empty,
)
from tickerloom.llm.minhash import (
    SIGNATURE_DTYPE,
    SimilarityConfig,
    prune_candidate_pairs,
)
from tickerloom.llm.words import annotate
from tickerloom.operators.components import connected_components, find_component_roots
from tickerloom.operators.joins import broadcast_if_small
from tickerloom.workspace import materialize

BLOCK_TEXTS, LEAST_BLOCK_TEXTS = 512, 96
BLOCK_BYTES = 2 << 20
PACK_LINKS = 1_000_000
_BATCH_SIZE = 32
_ADDED_COLUMNS = ("class_id", "n_links", "n_copies", "n_linked_texts")


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_texts: int = BLOCK_TEXTS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Annotate each row with its duplicate class and its number of links to similar rows.

    A class is a connected component of similar rows. ``class_id`` is its smallest id, and is null only
    if all its ids are null. ``n_links`` counts the other similar rows. Of those, ``n_copies`` have
    identical text, and the rest have ``n_linked_texts`` distinct texts.

    A text shorter than a shingle counts as one shingle, so null, empty and blank texts form one class.
    Repeated rows are exact duplicates. A task compares two blocks of about ``block_texts`` texts at a time.
    """
    classes = _build_duplicate_classes(docs, similarity, block_texts, doc_id, text)
    lookup = broadcast_if_small(classes.select("digest", *_ADDED_COLUMNS))
    return docs.join(lookup, _hash_text(docs, text) == lookup["digest"], "left").select(
        *columns_except(docs, _ADDED_COLUMNS),
        F.coalesce(lookup["class_id"], column(docs, doc_id)).alias("class_id"),
        *(
            F.coalesce(lookup[name], F.lit(0)).alias(name)
            for name in _ADDED_COLUMNS[1:]
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per ``find_near_duplicates`` class, keeping the smallest id."""
    classes = _build_duplicate_classes(docs, similarity, BLOCK_TEXTS, doc_id, text)
    duplicate_digests = broadcast_if_small(classes.select("digest"))
    unique_docs = docs.join(
        duplicate_digests,
        _hash_text(docs, text) == duplicate_digests["digest"],
        "left_anti",
    )
    return unique_docs.union(
        _fetch_representative_rows(docs, classes.filter("leads"), doc_id, text).select(
            "row.*"
        )
    )


def _hash_text(docs: DataFrame, text: str) -> Column:
    return F.unhex(F.sha2(text_or_empty(docs, text), 256))


def _fetch_representative_rows(
    docs: DataFrame, texts: DataFrame, doc_id: str, text: str
) -> DataFrame:
    """Fetch one full ``row`` per text. Including the id in the join key reduces skew from duplicates."""
    lookup = broadcast_if_small(texts.select("digest", "first_id", "node"))
    is_first = (_hash_text(docs, text) == lookup["digest"]) & column(
        docs, doc_id
    ).eqNullSafe(lookup["first_id"])
    rows = docs.join(lookup, is_first).select(
        lookup["node"], F.struct(*columns_except(docs, [])).alias("row")
    )
    return rows.dropDuplicates(["node"])


def _build_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig,
    block_texts: int,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Return the class and counts of each text with duplicates or links; ``leads`` flags the representative."""
    rows = docs.select(
        column(docs, doc_id).alias("doc_id"), text_or_empty(docs, text).alias("text")
    )
    texts = _build_text_signatures(rows, similarity)
    candidate_links = _find_candidate_links(texts, similarity, block_texts)
    verified_links = materialize(
        _verify_candidates(rows, texts, candidate_links, similarity, block_texts),
        "links",
    )

    link_counts = verified_links.groupBy("node").agg(
        F.sum("rows").alias("linked_rows"), F.sum("texts").alias("n_linked_texts")
    )
    linked_nodes = link_counts.join(
        _find_connected_components(verified_links.select("node", "root")), "node"
    )
    members = texts.drop("signature").join(linked_nodes, "node", "left")
    members = members.fillna(0, ["linked_rows", "n_linked_texts"])
    members = members.filter((F.col("copies") > 1) | F.col("root").isNotNull())
    members = materialize(
        members.withColumn("root", F.coalesce("root", "node")), "members"
    )

    sort_key = F.struct(
        F.col("first_id").isNull().alias("unnamed"), "first_id", "digest"
    )
    representatives = materialize(
        members.groupBy("root").agg(F.min(sort_key).alias("leader")), "leaders"
    )
    classes = members.join(representatives, "root").select(
        "node",
        "digest",
        "first_id",
        (F.col("digest") == F.col("leader.digest")).alias("leads"),
        F.col("leader.first_id").alias("class_id"),
        (F.col("linked_rows") + F.col("copies") - 1).alias("n_links"),
        (F.col("copies") - 1).alias("n_copies"),
        "n_linked_texts",
    )
    return materialize(classes, "classes")


def _build_text_signatures(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize one ``node`` and signature per distinct text. Duplicates are aggregated map-side."""
    hashed_rows = annotate(
        rows, "text", "signature binary", lambda texts: [similarity.signatures(texts)]
    )
    texts = (
        hashed_rows.select(
            "doc_id",
            "signature",
            _hash_text(hashed_rows, "text").alias("digest"),
            F.octet_length("text").alias("bytes"),
        )
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("bytes").alias("bytes"),
            F.first("signature").alias("signature"),
        )
    )
    return materialize(
        texts.withColumn("node", F.monotonically_increasing_id()), "texts"
    )


def _find_candidate_links(
    texts: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return ``node``-to-``root`` links such that every pair that passes pruning shares a root."""
    band_bytes = similarity.band_values * SIGNATURE_DTYPE.itemsize
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(similarity.bands)
    ]
    members = texts.select(
        "node", "signature", F.explode(F.array(*bucket_keys)).alias("group")
    )
    # Near-duplicates collide in most bands, so deduplicate buckets that have the same members.
    buckets = (
        members.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64("node")).alias("roster"),
            F.min("node").alias("pivot"),
        )
        .filter("size > 1")
        .groupBy("roster", "size", "pivot")
        .agg(F.min("group").alias("group"))
    )
    buckets = materialize(buckets.drop("roster"), "buckets")
    rounds = similarity.pruning_rounds()
    is_skewed = F.col("size") > min(block_texts, LEAST_BLOCK_TEXTS)
    skewed_members = _compare_with_pivots(
        members, texts, buckets.filter(is_skewed), rounds
    )

    small_buckets = broadcast_if_small(buckets.filter(~is_skewed).select("group"))
    unsplit = (
        members.drop("signature")
        .join(small_buckets, "group")
        .withColumns({"block": F.lit(0), "reach": F.lit(1)})
    )
    candidates = unsplit.unionByName(_split_skewed_buckets(skewed_members, block_texts))

    def prune_tile(tile: pa.Table) -> pa.Table:
        signatures = _unpack_signatures(tile["signature"])
        pair_mask = _tile_pair_mask(tile)
        roots = np.arange(len(tile))
        for start in range(0, len(tile), _BATCH_SIZE):
            chunk = slice(start, start + _BATCH_SIZE)
            # Skip pairs that are already connected, which keeps large near-duplicate clusters cheap.
            left, right = np.nonzero(pair_mask[chunk] & (roots[chunk, None] != roots))
            left, right = prune_candidate_pairs(signatures, left + start, right, rounds)
            roots = find_component_roots(len(tile), roots[left], roots[right])[roots]
        nodes = tile["node"].to_numpy()
        is_non_root = roots != np.arange(len(tile))
        return pa.table({"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]})

    tile_input = candidates.join(texts.select("node", "signature"), "node")
    tile_input = tile_input.withColumn(
        "others", F.sequence(F.lit(0), F.col("reach") - 1)
    ).drop("reach")
    pivot_links = skewed_members.filter("held").select(
        "node", F.col("pivot").alias("root")
    )
    return materialize(
        _over_tiles(tile_input, prune_tile, "node long, root long")
        .union(pivot_links)
        .distinct(),
        "links",
    )


def _unpack_signatures(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    packed = b"".join(signatures.to_numpy(zero_copy_only=False))
    return np.frombuffer(packed, SIGNATURE_DTYPE).reshape(len(signatures), -1)


def _compare_with_pivots(
    members: DataFrame,
    texts: DataFrame,
    skewed_buckets: DataFrame,
    rounds: list[tuple[slice, int]],
) -> DataFrame:
    """Materialize the members of skewed buckets; ``held`` flags those that pass pruning against the pivot."""
    pivot_signatures = texts.select(
        F.col("node").alias("pivot"), F.col("signature").alias("pivot_signature")
    )
    pivots = broadcast_if_small(
        skewed_buckets.select("group", "pivot").join(pivot_signatures, "pivot")
    )

    def flag_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            signatures = np.vstack(
                [
                    _unpack_signatures(batch["signature"]),
                    _unpack_signatures(batch["pivot_signature"]),
                ]
            )
            indices = np.arange(len(batch))
            is_match = np.isin(
                indices,
                prune_candidate_pairs(
                    signatures, indices, indices + len(batch), rounds
                )[0],
            )
            yield batch.select(["node", "group", "pivot"]).append_column(
                "held", pa.array(is_match)
            )

    flagged = members.join(pivots, "group").mapInArrow(
        flag_matches, "node long, group long, pivot long, held boolean"
    )
    return materialize(flagged, "crowds")


def _split_skewed_buckets(skewed_members: DataFrame, block_texts: int) -> DataFrame:
    """Split skewed buckets into blocks, placing members that did not match the pivot first.

    Matched members are already connected through the pivot, so they are only compared with unmatched ones.
    """
    matches_pivot = F.col("held")
    block_counts = skewed_members.groupBy("group").agg(
        _num_blocks(skewed_members, F.count_if(~matches_pivot), block_texts).alias(
            "loose_blocks"
        ),
        _num_blocks(skewed_members, F.count_if(matches_pivot), block_texts).alias(
            "held_blocks"
        ),
    )
    unmatched_blocks = F.col("loose_blocks")
    matched_blocks = F.col("held_blocks")
    node_hash = F.xxhash64("node")
    return skewed_members.join(
        broadcast_if_small(block_counts.filter(unmatched_blocks > 0)), "group"
    ).select(
        "group",
        "node",
        F.when(matches_pivot, unmatched_blocks + F.pmod(node_hash, matched_blocks))
        .otherwise(F.pmod(node_hash, unmatched_blocks))
        .alias("block"),
        F.when(matches_pivot, unmatched_blocks)
        .otherwise(unmatched_blocks + matched_blocks)
        .alias("reach"),
    )


def _num_blocks(df: DataFrame, size: Column, block_texts: int) -> Column:
    """Return enough blocks to hold ``size`` texts and to spread a large group across all partitions."""
    blocks_for_parallelism = F.lit(math.isqrt(2 * get_shuffle_partitions(df)))
    return F.greatest(
        F.ceil(size / block_texts),
        F.least(F.ceil(size / LEAST_BLOCK_TEXTS), blocks_for_parallelism),
    )


def _verify_candidates(
    rows: DataFrame,
    texts: DataFrame,
    candidate_links: DataFrame,
    similarity: SimilarityConfig,
    block_texts: int,
) -> DataFrame:
    """Verify candidates exactly, returning a ``root`` and ``rows``/``texts`` counts per tile and linked ``node``."""
    candidate_groups = _find_connected_components(candidate_links).withColumnRenamed(
        "root", "group"
    )
    members = materialize(
        texts.drop("signature").join(candidate_groups, "node"), "neighbours"
    )
    blocks_by_bytes = F.ceil(F.sum(F.least("bytes", F.lit(BLOCK_BYTES))) / BLOCK_BYTES)
    num_blocks = F.greatest(
        _num_blocks(members, F.count("*"), block_texts), blocks_by_bytes
    )
    block_counts = broadcast_if_small(
        members.groupBy("group").agg(num_blocks.alias("reach"))
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        adjacency = _tile_pair_mask(tile) & similarity.similar_pairs(
            tile["text"].combine_chunks()
        )
        roots = find_component_roots(len(tile), *np.nonzero(adjacency))
        adjacency = adjacency | adjacency.T
        nodes = tile["node"].to_numpy()
        counts = {
            "rows": adjacency @ tile["copies"].to_numpy(),
            "texts": adjacency.sum(axis=1),
        }
        return pa.table({"node": nodes, "root": nodes[roots], **counts}).filter(
            adjacency.any(axis=1)
        )

    node_texts = _fetch_representative_rows(rows, members, "doc_id", "text").select(
        "node", "row.text"
    )
    node_blocks = members.join(block_counts, "group").select(
        "node", "copies", "group", "reach", _block_id().alias("block")
    )
    partners = _find_partner_blocks(
        candidate_links,
        node_blocks.filter("reach > 1").selectExpr("node AS root", "reach"),
    )
    node_blocks = node_blocks.drop("reach").join(partners, "node", "left")
    node_blocks = node_blocks.withColumn(
        "others", F.coalesce("others", F.array("block"))
    )
    return _over_tiles(
        node_texts.join(node_blocks, "node"),
        verify_tile,
        "node long, root long, rows long, texts long",
    )


def _block_id() -> Column:
    """Hash a ``node`` into one of the ``reach`` blocks of its candidate group."""
    return F.pmod(F.xxhash64("node"), "reach")


def _find_partner_blocks(
    candidate_links: DataFrame, block_counts: DataFrame
) -> DataFrame:
    """Collect as ``others`` the blocks of all nodes that share a root in ``block_counts`` with each ``node``."""
    roots = broadcast_if_small(
        block_counts.join(
            candidate_links.select("root").distinct(), "root", "left_semi"
        )
    )
    members = candidate_links.union(roots.select("root", "root"))
    root_blocks = (
        members.join(roots, "root")
        .groupBy("root")
        .agg(F.collect_set(_block_id()).alias("blocks"))
    )
    partner_blocks = F.array_distinct(F.flatten(F.collect_set(F.sort_array("blocks"))))
    return (
        members.join(broadcast_if_small(root_blocks), "root")
        .groupBy("node")
        .agg(partner_blocks.alias("others"))
    )


def _over_tiles(
    members: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``compare`` to the tiles of each ``group``, pairing a member's ``block`` with each of its ``others``.

    A group's tiles are partitioned round-robin, since hash partitioning would put several in one task.
    """
    num_partitions = get_shuffle_partitions(members)
    low, high = F.col("low"), F.col("high")
    tile_index = (
        F.pmod(F.xxhash64("group"), F.lit(num_partitions))
        + F.shiftright(high * (high + 1), 1)
        + low
    )
    tiles = (
        members.withColumn("other", F.explode("others"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .withColumn("task", (tile_index % num_partitions).cast("int"))
        .drop("other", "others")
    )
    partitioned_tiles = tiles.repartitionById(num_partitions, "task")
    return partitioned_tiles.groupBy("task", "group", "low", "high").applyInArrow(
        compare, schema
    )


def _tile_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a boolean mask of the row pairs to compare in this tile, with each pair appearing once."""
    if tile["low"][0] == tile["high"][0]:
        return ~np.tri(len(tile), dtype=bool)
    blocks = tile["block"].to_numpy()
    return blocks[:, None] < blocks


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Label each endpoint of the materialized ``links`` with the ``root`` of its connected component.

    Bounded-size chunks of links are contracted locally first, to save distributed iterations.
    """
    num_chunks = max(math.ceil(links.count() / PACK_LINKS), 1)

    def contract_chunk(chunk: pa.Table) -> pa.Table:
        endpoints = np.concatenate([chunk["node"].to_numpy(), chunk["root"].to_numpy()])
        node_ids, endpoints = np.unique(endpoints, return_inverse=True)
        return pa.table(
            {
                "a": node_ids,
                "b": node_ids[
                    find_component_roots(len(node_ids), *np.split(endpoints, 2))
                ],
            }
        )

    chunked_links = links.distinct().withColumn(
        "pack", F.pmod(F.xxhash64("node"), F.lit(num_chunks))
    )
    star_links = materialize(
        chunked_links.groupBy("pack").applyInArrow(contract_chunk, "a long, b long"),
        "stars",
    )
    return connected_components(
        star_links.select(F.col("a").alias("node")).distinct(),
        star_links,
        "node",
        "root",
    )
