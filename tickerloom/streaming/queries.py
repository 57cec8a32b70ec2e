"""Queries that run a streaming job to completion on a data directory and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.files import exists, table_path
from tickerloom.sinks.store import scratch_store
from tickerloom.sources.tables import read_table, table_pattern
from tickerloom.streaming import alerts, loads, quotes, service
from tickerloom.streaming.feed import Feed
from tickerloom.workspace import new_scratch_path


def incremental_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available responses into an empty stock table and return the result."""
    store = scratch_store(spark)
    feed = _create_stream_source(spark, data_dir, "api_responses")
    loads.stream_snapshots(
        spark, feed, table_path(data_dir, "load_runs"), store
    ).awaitTermination()
    return store.stock.read()


def stream_cleansing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock table after upserting the earliest raw quote for each ticker and hour."""
    store = scratch_store(spark, read_table(spark, data_dir, "stock"))
    feed = _create_stream_source(spark, data_dir, "raw_quotes")
    loads.stream_cleansed_quotes(spark, feed, store).awaitTermination()
    return store.stock.read()


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sell and buy alerts for each hour."""
    feed = _create_stream_source(spark, data_dir, "raw_quotes")
    target = new_scratch_path(spark, "alerts")
    alerts.stream_price_alerts(spark, feed, target).awaitTermination()
    return alerts.alerts_table(spark, target).read()


def stream_threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes at which a ticker crossed the price ceiling or floor in either direction."""
    feed = _create_stream_source(spark, data_dir, "raw_quotes")
    target = new_scratch_path(spark, "crossings")
    alerts.stream_threshold_crossings(spark, feed, target).awaitTermination()
    return alerts.crossings_table(spark, target).read()


def stream_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes deduplicated within each hour."""
    feed = _create_stream_source(spark, data_dir, "raw_quotes")
    target = new_scratch_path(spark, "distinct")
    quotes.stream_distinct_quotes(spark, feed, target).awaitTermination()
    return quotes.distinct_quotes_table(spark, target).read().drop("batch")


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest trade for each ticker."""
    feed = _create_stream_source(spark, data_dir, "raw_quotes")
    target = new_scratch_path(spark, "board")
    quotes.stream_latest_quotes(spark, feed, target).awaitTermination()
    return quotes.board_table(spark, target).read().drop("bucket")


def stream_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four-hour OHLC bars per ticker, windowed by trade time."""
    feed = _create_stream_source(spark, data_dir, "raw_quotes")
    target = new_scratch_path(spark, "bars")
    quotes.stream_trade_bars(spark, feed, target).awaitTermination()
    return quotes.bars_table(spark, target).read().drop("window_key")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service's volume, failure and rate-limit metrics over sliding one-hour windows."""
    feed = _create_stream_source(spark, data_dir, "api_responses")
    target = new_scratch_path(spark, "health")
    service.stream_feed_health(spark, feed, target).awaitTermination()
    return service.health_table(spark, target).read().drop("day")


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service's failed responses, grouped into outages."""
    feed = _create_stream_source(spark, data_dir, "api_responses")
    target = new_scratch_path(spark, "outages")
    service.stream_feed_outages(spark, feed, target).awaitTermination()
    return service.outages_table(spark, target).read().drop("day")


def _create_stream_source(spark: SparkSession, data_dir: str, table: str) -> Feed:
    if not exists(spark, path := table_path(data_dir, table)):
        raise FileNotFoundError(path)
    return Feed(table_pattern(data_dir, table), new_scratch_path(spark, "checkpoint"))
