"""Price series per ticker: OHLCV bars, returns, and forward-filled or split-adjusted prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.numbers import is_positive
from tickerloom.functions.times import day_key
from tickerloom.operators.calendars import build_calendar
from tickerloom.operators.series import (
    TRADE_ORDER,
    hourly_window,
    closes_with_after_hours,
    hourly_prices,
    in_session,
    last_of_hour,
    reported_closes,
    within_day_range,
)

# A ratio of reported to stored previous close outside this range is too extreme for a normal
# trading day and indicates a stock split.
SPLIT_LOWER_RATIO = 0.7
SPLIT_UPPER_RATIO = 1.4


def daily_bars(stock: DataFrame) -> DataFrame:
    """Aggregate regular-session snapshots into OHLCV bars per ticker and day."""
    trade = F.struct(*TRADE_ORDER)
    return (
        stock.filter(is_positive("price") & in_session())
        .groupBy("ticker", day_key().alias("day_key"))
        .agg(
            F.min(trade)["price"].alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max(trade)["price"].alias("close_price"),
            # Volume is cumulative within a day, so the maximum is the daily total.
            F.max(F.when(F.col("volume") >= 0, F.col("volume"))).alias("volume"),
            # A day has at most 24 hours, and a distinct count would cost a second shuffle.
            F.size(F.collect_set("hour_key")).cast("bigint").alias("snapshots"),
        )
    )


def snapshot_returns(stock: DataFrame) -> DataFrame:
    """Compute each ticker's return since its previous hourly price, regardless of the time gap."""
    ratio = F.col("price") / F.col("previous_price")
    return (
        hourly_prices(stock)
        .withColumns(
            {
                "previous_hour_key": F.lag("hour_key").over(hourly_window()),
                "previous_price": F.lag("price").over(hourly_window()),
            }
        )
        .withColumns({"simple_return": ratio - 1, "log_return": F.log(ratio)})
    )


def filled_price_grid(stock: DataFrame) -> DataFrame:
    """Forward-fill each ticker's price across all stored hours, starting from its first price.

    Each price is exploded over the calendar steps up to the next price, which avoids a cross join
    of tickers and hours.
    """
    calendar = build_calendar(stock, "hour_key")
    fill_end_step = F.coalesce(
        F.lead("step").over(hourly_window()) - 1, F.col("last_step")
    )
    return (
        hourly_prices(stock)
        .join(calendar, "hour_key")
        .withColumn("oldest_age", fill_end_step - F.col("step"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), "oldest_age")))
        .select(
            "ticker",
            "price",
            F.col("hour_key").alias("source_hour_key"),
            "age",
            (F.col("step") + F.col("age")).alias("step"),
        )
        .join(calendar, "step")
        .select("ticker", "hour_key", "price", "source_hour_key", "age")
    )


def split_adjusted_closes(stock: DataFrame) -> DataFrame:
    """Back-adjust each close by the cumulative ratio of all later stock splits.

    A split is detected when the reported previous close differs sharply from the stored close.
    """
    ratio = F.col("reported_close") / F.col("stored_close")
    is_split = F.coalesce(
        ~ratio.between(SPLIT_LOWER_RATIO, SPLIT_UPPER_RATIO), F.lit(False)
    )
    later_days_window = (
        Window.partitionBy("ticker")
        .orderBy(F.desc("day_key"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    factor = F.coalesce(
        F.product(F.when(is_split, ratio)).over(later_days_window), F.lit(1.0)
    )
    return (
        reported_closes(stock.filter(within_day_range()))
        .select(
            "ticker",
            "day_key",
            "close_price",
            is_split.alias("is_split"),
            factor.alias("factor"),
        )
        .withColumn("adjusted_close", F.col("close_price") * F.col("factor"))
    )


def daily_weighted_price(stock: DataFrame) -> DataFrame:
    """Estimate the daily VWAP, weighting each snapshot's price by its incremental volume."""
    valid_rows = stock.filter(
        is_positive("price") & (F.col("volume") >= 0) & in_session()
    )
    preceding_window = (
        Window.partitionBy("ticker", "day_key")
        .orderBy("hour_key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    volume_delta = F.col("volume") - F.coalesce(
        F.max("volume").over(preceding_window), F.lit(0)
    )
    return (
        last_of_hour(valid_rows, ["volume", "price"])
        .withColumn("day_key", day_key())
        .withColumn("weight", F.greatest(volume_delta, F.lit(0)))
        .groupBy("ticker", "day_key")
        .agg(
            F.sum("weight").alias("traded"),
            F.try_divide(
                F.sum(F.col("price") * F.col("weight")), F.sum("weight")
            ).alias("weighted_price"),
        )
    )


def after_hours_moves(stock: DataFrame) -> DataFrame:
    """Compute each ticker's return from its close to the day's last after-hours quote."""
    return (
        closes_with_after_hours(stock)
        .filter(F.col("after_price").isNotNull())
        .withColumn("move", F.col("after_price") / F.col("close_price") - 1)
    )
