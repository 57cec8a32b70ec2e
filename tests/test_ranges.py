"""Tests for hourly tables sub-partitioned by ticker range: partition pruning and crash recovery."""

from pathlib import Path
from unittest import mock

import pytest

from tests.support import (
    H0,
    H1,
    Stop,
    body,
    list_parquet_files,
    make_dataframe,
    quote,
    make_response,
    run,
    corrupt_parquet_files,
    make_stock_df,
    values,
)
from tickerloom.plans.maintenance import dedupe_stock
from tickerloom.quality.footprint import upsert_footprint
from tickerloom.schema import RAW_QUOTES, RESPONSES, RUNS
from tickerloom.sinks import stock
from tickerloom.sinks.ranges import KeyRanges
from tickerloom.sinks.stock import StockTable
from tickerloom.sinks.store import QuoteStore
from tickerloom.sinks.table import PartitionedTable
from tickerloom.sources.tables import read_table
from tickerloom.streaming.feed import Feed
from tickerloom.streaming.loads import stream_cleansed_quotes, stream_snapshots

RANGES = KeyRanges("ticker", ("C", "E"))


@pytest.fixture
def table(spark, store):
    """Create a range-partitioned table and open it without passing the ranges, as later jobs do."""
    rows = [(ticker, H0, 1.0) for ticker in "ABCDEF"] + [("A", H1, 2.0)]
    QuoteStore(spark, store.root, RANGES).stock.append(make_stock_df(spark, *rows))
    return store.stock


def folder(table, range_id):
    return Path(table.path, f"hour_key={H0}", f"key_range={range_id}")


def first_hour(table):
    return "".join(
        f"{ticker}{price:.0f}"
        for ticker, price in values(table.read([H0]), "ticker", "price")
    )


def test_ranges_are_balanced_and_isolate_hot_key(spark):
    skewed_df = make_stock_df(
        spark, *((ticker, H0, 1.0) for ticker in [*"ABCDEFGHI", *"E" * 9, None])
    )
    ranges = KeyRanges.covering(skewed_df, "ticker", 3)
    assert ranges.bounds == ("D", "E", "E\0", "G")
    keys_df = make_stock_df(
        spark, *((ticker, H0, 1.0) for ticker in ["", "D", "E", "E ", "G", "é"])
    )
    assert values(keys_df.select(ranges.number().alias("number")), "number") == [
        0,
        1,
        2,
        3,
        4,
        4,
    ]
    assert KeyRanges.covering(skewed_df.limit(0), "ticker", 3).bounds == ()


@pytest.mark.parametrize("job", ["snapshots", "cleansed"])
def test_first_micro_batch_range_partitions_table(
    spark, store, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(stock, "TICKERS_PER_RANGE", 2)
    feed = Feed(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))
    runs_path = str(tmp_path / "runs")
    if job == "snapshots":
        make_dataframe(
            spark, [make_response(1, 0, body(*map(quote, "ABCDEF")))], RESPONSES
        ).write.parquet(feed.landing)
        make_dataframe(spark, [run(1, 10)], RUNS).write.parquet(runs_path)
        stream_snapshots(spark, feed, runs_path, store).awaitTermination()
    else:
        quotes = [
            quote(ticker, hour_key=H0, arrival_seq=n)
            for n, ticker in enumerate("ABCDEF")
        ]
        make_dataframe(spark, quotes, RAW_QUOTES).write.parquet(feed.landing)
        stream_cleansed_quotes(spark, feed, store).awaitTermination()
    assert store.stock.ranges == RANGES and len(store.stock.data_files()[H0]) == 3


def test_upsert_rewrites_only_ranges_with_matching_keys(spark, store, table):
    before = [list_parquet_files(folder(table, n)) for n in range(3)]
    updates_df = make_stock_df(spark, ("C", H0, 9.0), ("Z", H0, 9.0))
    planned_actions = values(
        upsert_footprint(updates_df, table.read(), RANGES), "key_range", "action"
    )
    assert planned_actions == [(0, "none"), (1, "rewrite"), (2, "append")]

    table.upsert_by_key(updates_df)
    after = [list_parquet_files(folder(table, n)) for n in range(3)]
    assert (
        after[0] == before[0]
        and after[1].isdisjoint(before[1])
        and after[2] > before[2]
    )
    table.upsert_by_key(updates_df)
    assert first_hour(table) == "A1B1C9D1E1F1Z9"
    assert read_table(spark, store.root, "stock").count() == 8


def test_single_key_upsert_does_not_read_other_ranges(spark, table):
    for range_id in (0, 2):
        corrupt_parquet_files(folder(table, range_id))
    table.upsert_by_key(make_stock_df(spark, ("D", H0, 9.0)))
    assert values(spark.read.parquet(str(folder(table, 1))), "ticker", "price") == [
        ("C", 1.0),
        ("D", 9.0),
    ]


def test_cleansing_stream_reads_only_affected_ranges(spark, store, table, tmp_path):
    for range_id in (0, 2):
        corrupt_parquet_files(folder(table, range_id))
    feed = Feed(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))
    make_dataframe(
        spark, [quote("D", 9.0, hour_key=H0, arrival_seq=1)], RAW_QUOTES
    ).write.parquet(feed.landing)
    stream_cleansed_quotes(spark, feed, store).awaitTermination()
    assert values(spark.read.parquet(str(folder(table, 1))), "ticker", "price") == [
        ("C", 1.0),
        ("D", 9.0),
    ]


def test_replace_dedupe_and_delete_apply_to_all_ranges_in_hour(spark, table):
    table.replace_hours(make_stock_df(spark, ("D", H0, 8.0), ("D", H0, 9.0)))
    assert dedupe_stock(table) == [H0]
    assert first_hour(table) == "D9"
    table.delete_hours([H0])
    assert values(table.read(), "hour_key") == list(table.data_files()) == [H1]


def test_constraint_violation_leaves_all_ranges_unchanged(spark, table):
    with pytest.raises(Exception, match="breaks the table's constraints"):
        table.upsert_by_key(
            make_stock_df(spark, ("AA", H0, 9.0), ("E", H0, 9.0), ("X" * 11, H0, 9.0))
        )
    assert first_hour(table) == "A1B1C1D1E1F1"


def test_crash_during_range_swap_causes_no_data_loss(spark, table):
    def delete_range_and_crash(*_, **__):
        for file in folder(table, 1).glob("*.parquet"):
            file.unlink()
        raise Stop

    updates_df = make_stock_df(spark, ("C", H0, 9.0), ("Z", H0, 9.0))
    with mock.patch.object(
        PartitionedTable, "_overwrite", delete_range_and_crash
    ), pytest.raises(Stop):
        table.upsert_by_key(updates_df)
    reopened = StockTable(spark, table.path)
    assert first_hour(reopened) == "A1B1C9D1E1F1Z9"
    reopened.upsert_by_key(updates_df)
    assert first_hour(reopened) == "A1B1C9D1E1F1Z9"
    assert spark.read.parquet(table.path).count() == 8
