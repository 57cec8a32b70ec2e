"""Tests for rendezvous sharding: balance, stability and slot assignment."""

from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_other_columns_preserved,
    collect_row_counts,
    table,
    with_conflicting_columns,
)
from tickerloom.llm.sharding import assign_shards, rendezvous_shard, write_shards


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_follow_weights_and_resharding_moves_minimal_keys(spark):
    layouts = {"before": [1, 2, 1], "grown": [1, 2, 1, 4], "retired": [1, 0, 1]}
    shard_columns = (
        rendezvous_shard(F.col("id"), weights).alias(name)
        for name, weights in layouts.items()
    )
    rows = spark.range(20_000).select(*shard_columns).collect()
    shard_sizes = Counter(row.grown for row in rows)
    assert [shard_sizes[shard] / len(rows) for shard in range(4)] == pytest.approx(
        [1 / 8, 1 / 4, 1 / 8, 1 / 2], abs=0.01
    )
    assert all(row.grown in (row.before, 3) for row in rows)
    assert all(
        row.retired == row.before if row.before != 1 else row.retired != 1
        for row in rows
    )


def test_shards_and_slots_match_local_reference_implementation(spark):
    def uniform_hash(text, number, num_bytes):
        seed = xxhash.xxh64_intdigest(text.encode(), seed=42)
        return (
            (
                xxhash.xxh64_intdigest(number.to_bytes(num_bytes, "little"), seed=seed)
                >> 12
            )
            + 0.5
        ) / 2**52

    weights = [1, 2.5, 1]
    keys_by_shard = defaultdict(list)
    for key in sorted(range(500), key=lambda key: uniform_hash("slot", key, 8)):
        keys_by_shard[
            max(
                range(3),
                key=lambda shard: uniform_hash(str(key), shard, 4)
                ** (1 / weights[shard]),
            )
        ].append(key)
    expected = [
        (key, shard, slot)
        for shard, keys in keys_by_shard.items()
        for slot, key in enumerate(keys)
    ]
    assert collect_row_counts(
        assign_shards(spark.range(500), weights, key="id")
    ) == Counter(expected)


def test_slots_are_contiguous_and_independent_of_partitioning(spark, tmp_path):
    docs_df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id", "string(id) AS text"
    )
    sharded_df = assign_shards(docs_df, [1] * 8, order_by=["text"])
    assert_contiguous_slots(sharded_df.collect())
    assert collect_row_counts(
        assign_shards(docs_df.repartition(7), [1] * 8, order_by=["text"])
    ) == collect_row_counts(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=100)
    assert collect_row_counts(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == collect_row_counts(sharded_df)


def test_handles_edge_case_rows(spark):
    rows = [(None, None), (None, ""), (1, "x" * 1_000_000), (2, "same"), (2, "same")]
    sharded_df = assign_shards(with_conflicting_columns(table(spark, rows)), [1, 1])
    assert collect_row_counts(sharded_df, "doc_id", "text") == Counter(rows)
    assert len(collect_row_counts(sharded_df, "doc_id", "shard")) == 3
    assert_contiguous_slots(sharded_df.collect())
    assert_other_columns_preserved(sharded_df, "shard", "slot")


@pytest.mark.parametrize("weights", [[], [0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard(F.lit(1), weights)
