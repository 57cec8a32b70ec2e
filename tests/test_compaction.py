"""Test that small-file compaction preserves all rows and rewrites only fragmented partitions."""

from pathlib import Path
from unittest import mock

import pytest

from tests.support import (
    H0,
    H1,
    H2,
    Stop,
    list_parquet_files,
    get_query_plan,
    corrupt_parquet_files,
    make_stock_df,
    values,
)
from tickerloom import cli
from tickerloom.plans.maintenance import compact_table
from tickerloom.sinks.key_buckets import KeyBuckets
from tickerloom.sinks.ranges import KeyRanges
from tickerloom.sinks.store import QuoteStore
from tickerloom.sinks.table import PartitionedTable


def file_counts(table):
    return {hour: len(file_names) for hour, file_names in table.data_files().items()}


def test_compaction_reads_only_fragmented_range_and_skips_large_files(spark, store):
    table = QuoteStore(spark, store.root, KeyRanges("ticker", ("B",))).stock
    table.append(make_stock_df(spark, ("A", H0, 1.0), ("B", H0, 1.0), ("A", H1, 1.0)))
    table.upsert_by_key(make_stock_df(spark, ("C", H0, 2.0)))
    for range_dir in Path(table.path).glob("*/key_range=0"):
        corrupt_parquet_files(range_dir)
    assert (
        compact_table(store.stock, small_bytes=100)
        == compact_table(store.stock, since=H1)
        == {}
    )
    assert compact_table(store.stock) == {H0: [1]}
    compacted_dir = Path(table.path, f"hour_key={H0}", "key_range=1")
    assert len(list_parquet_files(compacted_dir)) == 1 and values(
        spark.read.parquet(str(compacted_dir)), "ticker"
    ) == ["B", "C"]
    assert compact_table(store.stock) == {}


def test_compaction_preserves_bucketing(spark, store):
    table = QuoteStore(spark, store.root, KeyBuckets("ticker", 2)).stock
    for _ in range(2):
        table.append(make_stock_df(spark, *((ticker, H0, 1.0) for ticker in "ABCDEF")))
    cli.main(["compact", "--store", store.root])
    counts_df = table.read_colocated().groupBy("ticker").count()
    assert file_counts(table) == {H0: 2} and "Exchange" not in get_query_plan(counts_df)
    assert values(counts_df, "ticker", "count") == [(ticker, 2) for ticker in "ABCDEF"]


def test_restart_completes_interrupted_compaction_batch(spark, store):
    table, hours = store.stock, ["", H1, H2]
    assert compact_table(table) == {} and not table.exists()
    for _ in range(2):
        table.append(make_stock_df(spark, *(("A", hour, 1.0) for hour in hours)))
    with mock.patch.object(
        PartitionedTable, "_overwrite", side_effect=Stop
    ), pytest.raises(Stop):
        compact_table(table, partitions_per_wave=2)
    assert values(table.read(), "hour_key") == sorted(hours * 2)
    assert compact_table(table, partitions_per_wave=2) == {H2: None}
    assert file_counts(table) == dict.fromkeys(hours, 1)
    assert values(table.read(), "hour_key") == sorted(hours * 2)
