"""Streaming jobs that maintain price alerts from raw quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.operators.alerts import BUY, SELL, Thresholds, extreme_breaches
from tickerloom.operators.joins import broadcast_if_small
from tickerloom.operators.ordering import last_per_key, with_lag
from tickerloom.schema import BIGINT, DOUBLE, RAW_QUOTES, STOCK_KEY, TEXT, columns
from tickerloom.sinks.table import PartitionedTable
from tickerloom.streaming.feed import Feed

NORMAL_ZONE = "normal"

HOURLY_ALERTS = columns(hour_key=TEXT, side=TEXT, ticker=TEXT, price=DOUBLE)
PRICES = columns(arrival_seq=BIGINT, ticker=TEXT, hour_key=TEXT, price=DOUBLE)
CROSSINGS = columns(PRICES, from_zone=TEXT, to_zone=TEXT)

_QUOTE_ORDER = ("hour_key", "arrival_seq")


def alerts_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the output table of ``stream_price_alerts``."""
    return PartitionedTable(spark, path, HOURLY_ALERTS, "hour_key")


def crossings_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the output table of ``stream_threshold_crossings``."""
    return PartitionedTable(spark, path, CROSSINGS, "hour_key")


def _read_prices(spark: SparkSession, feed: Feed) -> DataFrame:
    return (
        feed.read(spark, RAW_QUOTES)
        .select(*PRICES.names)
        .dropna(subset=["ticker", "price"])
    )


def stream_price_alerts(
    spark: SparkSession, feed: Feed, target: str, thresholds: Thresholds = Thresholds()
) -> StreamingQuery:
    """Upsert each hour's highest quote above the ceiling and lowest quote below the floor.

    The state is only two rows per hour, so it is held in Spark's state store.
    """
    table = alerts_table(spark, target)
    alerts = extreme_breaches(
        _read_prices(spark, feed).drop("arrival_seq"), thresholds, ["hour_key"]
    )
    return feed.start(
        alerts, lambda batch_df, _: table.upsert(batch_df, ["hour_key", "side"])
    )


def _price_zone(thresholds: Thresholds) -> Column:
    side = thresholds.side()
    return (
        F.when(side == SELL, "high")
        .when(side == BUY, "low")
        .otherwise(NORMAL_ZONE)
        .alias("to_zone")
    )


def find_threshold_crossings(
    prices: DataFrame, prior_zones: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Find the quotes whose zone differs from that of their ticker's previous quote.

    A ticker's initial zone is the ``to_zone`` of its last row in ``prior_zones``, or 'normal' if none.
    """
    initial_zones = last_per_key(
        prior_zones.select(*PRICES.names, "to_zone"), ["ticker"], _QUOTE_ORDER
    )
    zones = prices.select(
        *PRICES.names, _price_zone(thresholds), F.lit(True).alias("is_new")
    )
    zones = zones.unionByName(initial_zones.withColumn("is_new", F.lit(False)))
    return (
        with_lag(zones, "ticker", _QUOTE_ORDER, "to_zone", "from_zone")
        .fillna(NORMAL_ZONE, ["from_zone"])
        .filter(F.col("is_new") & (F.col("from_zone") != F.col("to_zone")))
        .select(*CROSSINGS.names)
    )


def stream_threshold_crossings(
    spark: SparkSession, feed: Feed, target: str, thresholds: Thresholds = Thresholds()
) -> StreamingQuery:
    """Maintain one row per ticker transition between the 'high', 'low' and 'normal' price zones.

    A late quote can also add or retract a crossing at its ticker's next quote, but not beyond it.
    Each micro-batch therefore recomputes only its own tickers, from its earliest hour through their
    first quotes after its latest hour. Initial zones come from the preceding hour partition; older
    crossings are read only if a ticker has no quote in that partition.
    """
    crossings = crossings_table(spark, target)
    price_state = feed.ledger(spark, "prices", PRICES, "hour_key")

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        min_hour, max_hour = batch_df.agg(F.min("hour_key"), F.max("hour_key")).first()
        if min_hour is None:
            return
        price_state.record(batch_df, batch_number)
        tickers = broadcast_if_small(batch_df.select("ticker").distinct())
        all_hours = sorted(price_state.partitions())
        prior_hours = [h for h in all_hours if h < min_hour]
        later_hours = [h for h in all_hours if h > max_hour]

        def covers_all_tickers(hours: list[str]) -> bool:
            return tickers.join(
                price_state.read(hours).select("ticker").distinct(),
                "ticker",
                "left_anti",
            ).isEmpty()

        lookahead = 1
        while lookahead < len(later_hours) and not covers_all_tickers(
            later_hours[:lookahead]
        ):
            lookahead *= 2
        hours = [h for h in all_hours if min_hour <= h <= max_hour] + later_hours[
            :lookahead
        ]
        prior_zones = price_state.read(prior_hours[-1:]).select(
            *PRICES.names, _price_zone(thresholds)
        )
        if len(prior_hours) > 1 and not covers_all_tickers(prior_hours[-1:]):
            prior_zones = prior_zones.unionByName(
                crossings.read(prior_hours[:-1]).drop("from_zone")
            )

        prices, prior_zones = (
            df.join(tickers, "ticker", "left_semi")
            for df in (price_state.read(hours), prior_zones)
        )
        crossings.upsert(
            find_threshold_crossings(prices, prior_zones, thresholds),
            STOCK_KEY,
            dropping=prices,
        )

    return feed.start(_read_prices(spark, feed), process_batch)
