"""Tests for the catalog table bucketed by ticker and the queries that benefit from bucketing."""

import math
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    H0,
    H1,
    H2,
    Stop,
    assert_same_rows,
    list_parquet_files,
    make_dataframe,
    get_query_plan,
    session_settings,
    corrupt_parquet_files,
    make_stock_df,
    stopping_after,
    values,
)
from tickerloom.analytics.history import find_record_breaking_prices, ticker_summary
from tickerloom.analytics.indicators import max_drawdown
from tickerloom.analytics.prices import daily_bars, snapshot_returns
from tickerloom.catalog import find_queries
from tickerloom.operators.constraints import ConstraintError
from tickerloom.operators.convert import conform_to_table
from tickerloom.schema import STOCK
from tickerloom.sinks.bucketed import BucketedStockTable
from tickerloom.sinks.stock import write_clustered
from tickerloom.sources.tables import read_table

TICKERS = "ABCDEFGH"


def snapshot(spark, hour, price):
    return make_stock_df(spark, *((ticker, hour, price) for ticker in TICKERS * 2))


@pytest.fixture
def table(spark, tmp_path):
    yield BucketedStockTable(
        spark, "history", str(tmp_path / "it's 100% history"), buckets=4
    )
    spark.sql("DROP TABLE IF EXISTS history")


@pytest.fixture
def folder(table):
    return Path(table.location.removeprefix("file:"))


def test_append_adds_only_new_hours_without_reading_existing_files(
    spark, table, folder
):
    assert table.append_new_hours(snapshot(spark, H0, 1.0)) == [H0]
    existing_files = list_parquet_files(folder)
    batch_df = snapshot(spark, H0, 9.0).union(snapshot(spark, "a/b,c", 2.0))
    assert [table.append_new_hours(batch_df) for _ in range(2)] == [["a/b,c"], []]
    assert (
        values(spark.sql("SELECT price FROM history"), "price")
        == [1.0] * 16 + [2.0] * 16
    )
    assert existing_files < list_parquet_files(folder) and len(existing_files) <= 4

    corrupt_parquet_files(folder)
    assert table.append_new_hours(batch_df.union(snapshot(spark, H2, 3.0))) == [H2]


def test_retry_after_partial_commit_appends_only_missing_rows(spark, table, folder):
    with stopping_after(BucketedStockTable, "_insert"), pytest.raises(Stop):
        table.append_new_hours(snapshot(spark, H0, 1.0))
    (folder / min(list_parquet_files(folder))).unlink()
    assert table.append_new_hours(snapshot(spark, H0, 1.0)) == [H0]
    assert_same_rows(table.read(), snapshot(spark, H0, 1.0))


def test_dropped_table_is_reregistered_with_original_bucket_count(
    spark, table, tmp_path
):
    table.append_new_hours(snapshot(spark, H0, 1.0))
    spark.sql("DROP TABLE history")
    ticker_df = (
        BucketedStockTable(spark, "history", table.location, buckets=7)
        .read()
        .filter("ticker = 'C'")
    )
    assert "SelectedBucketsCount: 1 out of 4" in get_query_plan(
        ticker_df.groupBy("ticker").count()
    )
    assert ticker_df.count() == 2


def test_rejects_invalid_rows_and_conflicting_tables(spark, table, store, tmp_path):
    with pytest.raises(ConstraintError):
        table.append_new_hours(make_stock_df(spark, ("A", H0, 1.0), (None, H1, 1.0)))
    assert table.read().isEmpty()
    with pytest.raises(ValueError, match="another table named"):
        BucketedStockTable(spark, "history", str(tmp_path / "elsewhere")).ensure()
    store.stock.append(snapshot(spark, H0, 1.0))
    with pytest.raises(ValueError, match="files of another table"):
        BucketedStockTable(spark, "other", store.stock.path).ensure()


def test_queries_by_ticker_do_not_shuffle_bucketed_table(spark, table):
    for hour in (H0, H1):
        table.append_new_hours(snapshot(spark, hour, 2.0))
    for query in (ticker_summary, daily_bars, snapshot_returns, max_drawdown):
        assert "Exchange" not in get_query_plan(
            query(spark.table("history"))
        ), query.__name__

    staged_df = make_stock_df(
        spark, ("A", H2, 1.0), ("A", H2, 3.0), ("B", H2, 2.0), ("NEW", H2, 5.0)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        record_prices_df = find_record_breaking_prices(staged_df, table.read())
        assert (
            "Exchange" not in get_query_plan(record_prices_df).partition("FileScan")[0]
        )
        assert values(record_prices_df, "ticker", "side", "price", "record") == [
            ("A", "high", 3, 2),
            ("A", "low", 1, 2),
        ]


def test_skewed_bucket_is_written_by_multiple_tasks(spark, table, folder):
    skewed_df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 'HOT', string(id)) AS ticker",
        f"'{H0}' AS hour_key",
        "sha1(string(id)) AS name",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        table.append_new_hours(conform_to_table(skewed_df))
    tickers_per_file = [
        pq.read_table(path)["ticker"].to_pylist() for path in folder.glob("*.parquet")
    ]
    assert max(map(len, tickers_per_file)) < 10_000 and all(
        tickers == sorted(tickers) for tickers in tickers_per_file
    )
    assert table.read().filter("ticker = 'HOT'").groupBy("ticker").count().first() == (
        "HOT",
        20_000,
    )


def test_highly_compressible_hot_ticker_is_split_across_write_tasks(
    spark, table, folder
):
    skewed_df = spark.range(0, 1_000_000, numPartitions=8).selectExpr(
        "IF(id < 100, string(id), 'HOT') AS ticker", "string(id % 10) AS hour_key"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table.append_new_hours(conform_to_table(skewed_df))
    row_counts = sorted(
        pq.read_metadata(path).num_rows for path in folder.glob("*.parquet")
    )
    assert (
        row_counts[-1] < 600_000
        and sum(row_counts) == 1_000_000
        and len(row_counts) <= 4 + 4
    )
    assert table.read().filter("ticker = 'HOT'").groupBy("ticker").count().first() == (
        "HOT",
        999_900,
    )


def test_rebuild_compacts_files_replaces_hours_and_keeps_table_name(
    spark, table, folder, tmp_path
):
    for hour in (H0, H1):
        table.append_new_hours(snapshot(spark, hour, 1.0))
    old_files = list_parquet_files(folder)
    corrected_df = make_stock_df(spark, ("A", H1, 9.0))
    rebuilt_table = table.rebuild(
        str(tmp_path / "merged"), buckets=2, replacing=corrected_df
    )
    assert_same_rows(
        spark.table("history"), snapshot(spark, H0, 1.0).union(corrected_df)
    )
    assert (
        len(list_parquet_files(tmp_path / "merged")),
        list_parquet_files(folder),
    ) == (2, old_files)
    assert rebuilt_table.new_hours([H0, H1, H2]) == [H2]


def test_write_clustered_with_buckets_overwrites_previous_output(spark, tmp_path):
    for hour, price in ((H0, 1.0), (H0, 2.0), (H1, 3.0)):
        clustered_df = write_clustered(
            snapshot(spark, hour, price), str(tmp_path), buckets=3
        )
        assert_same_rows(clustered_df, snapshot(spark, hour, price))
    assert "Exchange" not in get_query_plan(
        clustered_df.selectExpr(
            "lag(price) OVER (PARTITION BY ticker ORDER BY hour_key)"
        )
    )


def test_ticker_summary_matches_hand_computed_values(spark):
    noon = datetime(2024, 1, 2, 12)
    trades = [(H0, None, -1.0), (H1, noon, 3.0), (H1, None, 5.0), (H1, noon, 3.0)]
    trades += [(H1, noon, 5.0), (H2, noon, math.nan)]
    rows = [
        {"ticker": "A", "hour_key": hour, "last_trade_time": trade_time, "price": price}
        for hour, trade_time, price in trades
    ]
    summary_df = ticker_summary(
        make_dataframe(spark, [*rows, {"ticker": "a", "hour_key": H0}], STOCK)
    )
    assert values(summary_df, *summary_df.columns) == [
        ("A", 6, 3, H0, H2, 5.0, 5.0, 3.0, 5.0, 2),
        ("a", 1, 1, H0, H0, None, None, None, None, 0),
    ]


def test_ticker_summary_sorts_once_and_avoids_hash_aggregation(spark, table):
    trades = [(H0, 2.0), (H1, -1.0), (H1, 2.0), (H1, 2.0), (H2, None), (H2, 3.0)]
    table.append_new_hours(
        make_stock_df(spark, *(("A", *trade) for trade in trades), ("B", H2, 4.0))
    )
    summary_df = ticker_summary(table.read())
    plan = get_query_plan(summary_df)
    assert plan.count("Sort [") == 1 and "HashAggregate" not in plan
    assert values(summary_df, *summary_df.columns) == [
        ("A", 6, 3, H0, H2, 2.0, 3.0, 2.0, 3.0, 1),
        ("B", 1, 1, H2, H2, 4.0, 4.0, 4.0, 4.0, 0),
    ]


def test_ticker_summary_is_unchanged_when_hot_ticker_is_split_across_tasks(
    spark, awkward_dir
):
    stock_df = read_table(spark, awkward_dir, "stock")
    split_summary_df = ticker_summary(stock_df, max_rows_in_one_task=200)
    assert "Union" in get_query_plan(split_summary_df)
    assert_same_rows(split_summary_df, ticker_summary(stock_df))
