"""Test that loads into a live table bucketed by ticker preserve co-location and touch only affected buckets."""

import re
from pathlib import Path
from unittest import mock

import pytest

from tests.support import (
    H0,
    H1,
    Stop,
    make_dataframe,
    get_query_plan,
    quote,
    corrupt_parquet_files,
    make_stock_df,
    values,
)
from tickerloom import cli
from tickerloom.analytics.prices import snapshot_returns
from tickerloom.plans.maintenance import dedupe_stock
from tickerloom.schema import RAW_QUOTES
from tickerloom.sinks.key_buckets import KeyBuckets
from tickerloom.sinks.stock import StockTable
from tickerloom.sinks.table import PartitionedTable
from tickerloom.sources.tables import read_table
from tickerloom.streaming.feed import Feed
from tickerloom.streaming.loads import stream_cleansed_quotes

BUCKETS = KeyBuckets("ticker", 3)


@pytest.fixture
def table(spark, store):
    """Create an empty bucketed table, then open and seed it without a bucket spec, as later jobs would."""
    cli.main(["create", "--store", store.root, "--buckets", "3"])
    assert store.stock.read_colocated().isEmpty()
    store.stock.append(
        make_stock_df(
            spark, *((ticker, hour, 1.0) for ticker in "ABCDEF" for hour in (H0, H1))
        )
    )
    return store.stock


def sum_prices_by_ticker(df):
    """Return per-ticker price totals as a string. A ticker split across two buckets would appear twice."""
    return " ".join(
        f"{ticker}{total:.0f}"
        for ticker, total in sorted(df.groupBy("ticker").sum("price").collect())
    )


def test_all_write_operations_preserve_colocation(spark, store, table):
    table.replace_hours(
        make_stock_df(spark, ("A", H1, 2.0), ("A", H1, 2.0), ("G", H1, 3.0))
    )
    assert sum_prices_by_ticker(table.read_colocated()) == "A5 B1 C1 D1 E1 F1 G3"
    table.upsert_by_key(make_stock_df(spark, ("B", H0, 7.0), ("B", H1, 1.0)))
    dedupe_stock(table)
    assert sum_prices_by_ticker(table.read_colocated()) == "A3 B8 C1 D1 E1 F1 G3"
    table.delete_hours([H0])

    stock_df = read_table(spark, store.root, "stock")
    assert sum_prices_by_ticker(stock_df) == "A2 B1 G3"
    assert "Exchange" not in get_query_plan(snapshot_returns(stock_df))
    assert "Exchange" not in get_query_plan(
        stock_df.join(stock_df.hint("merge"), "ticker")
    )
    ticker_count_df = (
        stock_df.filter(f"ticker = 'G' AND hour_key = '{H1}'").groupBy("ticker").count()
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*hour_key.*SelectedBucketsCount: 1 out of 3",
        get_query_plan(ticker_count_df),
    )
    assert not [
        catalog_table.name
        for catalog_table in spark.catalog.listTables(pattern="load_*")
    ]


def test_stream_reads_and_rewrites_only_affected_bucket(spark, store, table, tmp_path):
    bucket_id = make_stock_df(spark, ("D", H0, 9.0)).select(BUCKETS.number()).first()[0]
    for bucket_dir in Path(table.path).glob(f"*/key_range=[!{bucket_id}]"):
        corrupt_parquet_files(bucket_dir)
    source = Feed(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))
    make_dataframe(
        spark, [quote("D", 9.0, hour_key=H0, arrival_seq=1)], RAW_QUOTES
    ).write.parquet(source.landing)
    stream_cleansed_quotes(spark, source, store).awaitTermination()
    assert sum_prices_by_ticker(table.read_colocated().filter("ticker = 'D'")) == "D10"


def test_invalid_batch_is_rejected_and_interrupted_overwrite_loses_no_data(
    spark, table
):
    with pytest.raises(Exception, match="breaks the table's constraints"):
        table.replace_hours(make_stock_df(spark, ("A", H0, 5.0), ("X" * 11, H0, 5.0)))
    with mock.patch.object(
        PartitionedTable, "_overwrite", side_effect=Stop
    ), pytest.raises(Stop):
        table.upsert_by_key(make_stock_df(spark, ("C", H0, 8.0)))
    reopened = StockTable(spark, table.path)
    for _ in range(2):
        assert sum_prices_by_ticker(reopened.read_colocated()) == "A2 B2 C9 D2 E2 F2"
        reopened.ensure()


def test_edge_case_hours_and_paths_round_trip_and_registered_table_is_queryable(
    spark, store, table, tmp_path
):
    edge_case_table = StockTable(spark, str(tmp_path / "it's 100% odd"), BUCKETS)
    hours = ["", "007", "a/b=c"]
    for hour in hours[1], hours[0], hours[2]:
        edge_case_table.replace_hours(make_stock_df(spark, ("A", hour, 1.0)))
        assert hour in values(edge_case_table.read_colocated(), "hour_key")

    cli.main(["register", "--store", store.root, "--name", "live_stock"])
    assert (
        sum_prices_by_ticker(spark.sql("SELECT * FROM live_stock WHERE ticker < 'C'"))
        == "A2 B2"
    )
    with pytest.raises(ValueError, match="another table named"):
        edge_case_table.read_colocated("live_stock")
    spark.sql("DROP TABLE live_stock")
    assert table.read().count() == 12
    with pytest.raises(ValueError, match="no table with buckets"):
        store.alerts.read_colocated()
