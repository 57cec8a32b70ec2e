"""Streaming jobs that derive distinct quotes, latest trades and OHLC bars from raw quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom import files
from tickerloom.functions.numbers import is_positive
from tickerloom.functions.times import hour_key, parse_hour_key, parse_quote_time
from tickerloom.operators.ordering import last_per_key
from tickerloom.schema import (
    BIGINT,
    DOUBLE,
    INT,
    QUOTE,
    RAW_QUOTES,
    TEXT,
    TIMESTAMP,
    columns,
)
from tickerloom.sinks.table import PartitionedTable
from tickerloom.streaming.feed import Feed, PartitionedStateStore

BOARD_BUCKETS = 16
BAR_HOURS = 4

DISTINCT_QUOTES = columns(columns(hour_key=TEXT), QUOTE)
BOARD = columns(
    ticker=TEXT,
    arrival_seq=BIGINT,
    hour_key=TEXT,
    last_trade_time=TIMESTAMP,
    price=DOUBLE,
    volume=BIGINT,
    bucket=INT,
)
TRADES = columns(ticker=TEXT, last_trade_time=TIMESTAMP, price=DOUBLE, window_key=TEXT)
BARS = columns(
    ticker=TEXT,
    window_start=TIMESTAMP,
    **dict.fromkeys(("open_price", "high_price", "low_price", "close_price"), DOUBLE),
    trades=BIGINT,
    window_key=TEXT,
)


def distinct_quotes_table(spark: SparkSession, path: str) -> PartitionedStateStore:
    """Open the append-only output table of ``stream_distinct_quotes``."""
    return PartitionedStateStore(spark, path, DISTINCT_QUOTES, "hour_key")


def board_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the output table of ``stream_latest_quotes``."""
    return PartitionedTable(spark, path, BOARD, "bucket")


def bars_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the output table of ``stream_trade_bars``."""
    return PartitionedTable(spark, path, BARS, "window_key")


def stream_distinct_quotes(
    spark: SparkSession, feed: Feed, target: str
) -> StreamingQuery:
    """Append each hour's distinct quotes exactly once, regardless of duplicates or late arrivals.

    The output table also serves as the deduplication state, so it is tied to one checkpoint.
    Consumers can read it incrementally using the ``batch`` column.
    """
    quotes = feed.read(spark, RAW_QUOTES).select(*DISTINCT_QUOTES.names)
    return feed.start(quotes, distinct_quotes_table(spark, target).record_unseen)


def _filter_valid_trades(quotes: DataFrame) -> DataFrame:
    """Filter to quotes with a ticker, a positive price and a valid trade time."""
    return (
        quotes.filter(F.col("ticker").isNotNull() & is_positive("price"))
        .withColumn("last_trade_time", parse_quote_time(F.col("last_trade_time")))
        .filter(F.col("last_trade_time").isNotNull())
    )


def stream_latest_quotes(
    spark: SparkSession, feed: Feed, target: str, buckets: int = BOARD_BUCKETS
) -> StreamingQuery:
    """Upsert each ticker's latest trade, ignoring trades timestamped after they were received.

    The state is only one row per ticker, so it is held in Spark's state store. A micro-batch
    rewrites every bucket with an updated ticker, so set ``buckets`` above the typical number of
    updates per batch. The bucket count cannot be changed after the table is created.
    """
    table = board_table(spark, target)
    marker_path = f"{target}/_buckets"
    if not files.exists(spark, marker_path):
        files.write_text(spark, marker_path, str(buckets))
    elif (stored_buckets := files.read_text(spark, marker_path)) != str(buckets):
        raise ValueError(f"{target} has {stored_buckets} buckets")
    trades = (
        _filter_valid_trades(feed.read(spark, RAW_QUOTES))
        .filter(F.col("last_trade_time") <= F.col("received_at"))
        .select(*BOARD.names[:-1])
    )
    latest_trades = last_per_key(
        trades, ["ticker"], ["last_trade_time", "arrival_seq"]
    ).withColumn("bucket", F.pmod(F.hash("ticker"), F.lit(buckets)))
    return feed.start(
        latest_trades, lambda batch_df, _: table.upsert(batch_df, ["ticker"])
    )


def _window_key(hours: int) -> Column:
    """Return the start hour key of a trade's window. Windows align to midnight; ``hours`` must divide 24."""
    if hours < 1 or 24 % hours:
        raise ValueError(f"bars of {hours} hours do not fill a day")
    trade_time = F.col("last_trade_time")
    return hour_key(trade_time - F.make_dt_interval(hours=F.hour(trade_time) % hours))


def build_trade_bars(trades: DataFrame) -> DataFrame:
    """Aggregate distinct trades into one OHLC bar per ticker and ``window_key``."""
    trade = F.struct("last_trade_time", "price")
    return (
        trades.groupBy("ticker", "window_key")
        .agg(
            F.min(trade)["price"].alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max(trade)["price"].alias("close_price"),
            F.count("*").alias("trades"),
        )
        .withColumn("window_start", parse_hour_key(F.col("window_key")))
        .select(*BARS.names)
    )


def stream_trade_bars(
    spark: SparkSession, feed: Feed, target: str, hours: int = BAR_HOURS
) -> StreamingQuery:
    """Maintain OHLC bars windowed by trade time, deduplicating trades on ticker, time and price.

    Each micro-batch reads only the windows it affects and recomputes those with new trades.
    """
    bars = bars_table(spark, target)
    trade_state = feed.ledger(spark, "trades", TRADES, "window_key")

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        bars.replace(
            build_trade_bars(
                trade_state.read(trade_state.record_unseen(batch_df, batch_number))
            )
        )

    trades = _filter_valid_trades(feed.read(spark, RAW_QUOTES)).withColumn(
        "window_key", _window_key(hours)
    )
    return feed.start(trades.select(*TRADES.names), process_batch)
