"""Assign records to weighted shards by rendezvous hashing (Thaler and Ravishankar, 1998).

Each (key, shard) pair is hashed to a score, and the key goes to the highest-scoring shard. A score
does not depend on the other shards, so adding a shard moves only the keys newly assigned to it, and
removing one moves only the keys it held.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.columns import (
    column,
    columns_except,
    get_shuffle_partitions,
    hash_to_uniform,
)

_SHUFFLE_SALT = "slot"


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the zero-based shard ID for ``key``, with probability proportional to ``weights``.

    A weight of 0 disables a shard without renumbering the others. Keys are hashed as strings, so
    changing their type does not reassign them. Null is treated like any other key.
    """
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError("weights must not be negative, and one must be positive")

    def score_shard(weight: Column, shard: Column) -> Column:
        score = F.try_divide(F.log(hash_to_uniform(key.cast("string"), shard)), weight)
        return F.struct(score.alias("height"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    records: DataFrame,
    weights: Sequence[float],
    *,
    key: str = "doc_id",
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Add each record's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key and the ``order_by`` columns, which gives each shard a
    deterministic pseudorandom order. Records with the same key, including null, share a shard and
    get distinct slots. Pass tiebreaker columns in ``order_by`` to spread such records across the
    shard and across tasks; otherwise their relative order is undefined. No other column is used.

    Each shard is split into hash ranges that are numbered in parallel, offset by the row count of
    the preceding ranges. Records are shuffled once, and no single task processes a whole shard.
    """
    sort_cols = [column(records, name) for name in (key, *order_by)]
    sort_hash = hash_to_uniform(F.lit(_SHUFFLE_SALT), *sort_cols)
    num_ranges = 4 * get_shuffle_partitions(records)
    partition_key = F.struct(
        rendezvous_shard(column(records, key), weights).alias("shard"),
        F.floor(sort_hash * num_ranges).alias("range"),
    )
    # The intermediate structs reuse the names of the output columns that replace them.
    sort_key = F.struct(
        sort_hash.alias("draw"),
        *(col.alias(f"tie_{n}") for n, col in enumerate(sort_cols)),
    )
    keyed = records.select(
        *columns_except(records, ["shard", "slot"]),
        partition_key.alias("shard"),
        sort_key.alias("slot"),
    )

    cumulative_window = Window.partitionBy("place.shard").orderBy("place.range")
    counts = records.groupBy(partition_key.alias("place")).agg(
        F.count("*").alias("size")
    )
    offsets = counts.select(
        "place", (F.sum("size").over(cumulative_window) - F.col("size")).alias("start")
    )
    row_number = F.row_number().over(
        Window.partitionBy(keyed["shard"]).orderBy(keyed["slot"])
    )
    return keyed.join(offsets, keyed["shard"] == offsets["place"]).select(
        *columns_except(keyed, ["shard", "slot"]),
        keyed["shard"]["shard"].alias("shard"),
        (offsets["start"] + row_number - 1).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot.

    Each range of ``rows_per_file`` slots goes to one task, so large shards are written in parallel.
    """
    slot_range = F.floor(F.col("slot") / rows_per_file)
    sorted_df = sharded.repartition(F.col("shard"), slot_range).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
