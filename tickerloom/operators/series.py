"""Aggregate the stock table into hourly or daily time series per ticker.

The data is skewed: a ticker can have any number of rows per hour, and one ticker may account for a
third of the table. Every analysis starts with one of these aggregations, which combine map-side
before the shuffle. That leaves at most one row per ticker and period, so per-ticker windows are
bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions.numbers import is_finite, is_positive
from tickerloom.functions.times import day_key
from tickerloom.operators.calendars import build_calendar
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.ordering import last_per_key
from tickerloom.schema import STOCK_KEY

TRADE_ORDER = ("hour_key", "last_trade_time", "price")


def in_session() -> Column:
    """Return a predicate for regular-session quotes, treating a null flag as regular session."""
    is_extended_hours = F.col("is_extended_hours_price")
    return is_extended_hours.isNull() | ~is_extended_hours


def within_day_range() -> Column:
    """Check that the price is between a finite daily low and high, as a valid session price must be."""
    price = F.col("price")
    low = F.col("day_low")
    high = F.col("day_high")
    return is_finite(low) & is_finite(high) & price.between(low, high)


def hourly_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by hour."""
    return Window.partitionBy("ticker").orderBy("hour_key")


def daily_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by day."""
    return Window.partitionBy("ticker").orderBy("day_key")


def last_of_hour(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return ``value_cols`` from the last trade per ticker and hour.

    Ties are broken by ``value_cols``, in order.
    """
    projected = df.select(*STOCK_KEY, "last_trade_time", *value_cols)
    return last_per_key(projected, STOCK_KEY, ["last_trade_time"]).drop(
        "last_trade_time"
    )


def last_of_day(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return ``value_cols`` from the last regular-session row per ticker and day.

    Ties are broken by ``value_cols``, in order.
    """
    order_cols = ["hour_key", "last_trade_time"]
    projected = df.filter(in_session()).select(
        "ticker", day_key().alias("day_key"), *order_cols, *value_cols
    )
    return last_per_key(projected, ["ticker", "day_key"], order_cols).drop(*order_cols)


def hourly_prices(stock: DataFrame) -> DataFrame:
    """Return the last positive ``price`` per ticker and hour, including extended hours."""
    return last_of_hour(stock.filter(is_positive("price")), ["price"])


def daily_closes(stock: DataFrame) -> DataFrame:
    """Return the last positive regular-session price per ticker and day as ``close_price``."""
    closes = last_of_day(stock.filter(is_positive("price")), ["price"])
    return closes.withColumnRenamed("price", "close_price")


def closes_with_after_hours(stock: DataFrame) -> DataFrame:
    """Return each ``close_price`` with the day's last extended-hours price from a later hour, if any."""
    trade = F.struct(*TRADE_ORDER)
    after_hours_trade = F.when(
        F.col("after.hour_key") > F.col("close.hour_key"), F.col("after")
    )
    return (
        stock.filter(is_positive("price"))
        .groupBy("ticker", day_key().alias("day_key"))
        .agg(
            F.max(F.when(in_session(), trade)).alias("close"),
            F.max(F.when(~in_session(), trade)).alias("after"),
        )
        .filter(F.col("close").isNotNull())
        .select(
            "ticker",
            "day_key",
            F.col("close.price").alias("close_price"),
            after_hours_trade["hour_key"].alias("after_hour_key"),
            after_hours_trade["price"].alias("after_price"),
        )
    )


def daily_changes(stock: DataFrame) -> DataFrame:
    """Return the last finite ``day_change`` per ticker and day."""
    return last_of_day(stock.filter(is_finite("day_change")), ["day_change"])


def reported_closes(stock: DataFrame) -> DataFrame:
    """Return each daily close with the previous close from both the quote service and the table.

    ``reported_close`` is the service's split-adjusted previous close. ``stored_close`` is the
    ticker's stored close on ``previous_day_key``, the preceding day in the calendar, or null if
    the ticker has no close on that day.
    """
    valid_rows = stock.filter(
        is_positive("price") & is_positive("previous_close_price") & in_session()
    )
    calendar = build_calendar(valid_rows.select(day_key().alias("day_key")), "day_key")
    is_consecutive_day = F.lag("day_key").over(daily_window()) == F.col(
        "previous_day_key"
    )
    return (
        last_of_day(valid_rows, ["price", "previous_close_price"])
        .join(calendar, "day_key")
        .select(
            "ticker",
            "day_key",
            "previous_day_key",
            F.col("price").alias("close_price"),
            F.col("previous_close_price").alias("reported_close"),
            F.when(is_consecutive_day, F.lag("price").over(daily_window())).alias(
                "stored_close"
            ),
        )
    )


def with_stored_price(quotes: DataFrame, stock: DataFrame) -> DataFrame:
    """As-of join each quote to its ticker's latest stored price from an earlier hour.

    Adds ``stored_price`` and ``stored_hour_key``, both null if there is no earlier price. Distinct
    quote keys are unioned with the stored hourly prices, so window size depends on the calendar
    rather than the number of quotes. The join back to the quotes is salted.
    """
    quote_keys = (
        quotes.filter(F.col("ticker").isNotNull()).select(*STOCK_KEY).distinct()
    )
    stored_prices = hourly_prices(stock).select(
        *STOCK_KEY, F.struct("hour_key", "price").alias("stored")
    )
    # Sort the stored price last within its hour so that it only matches quotes from later hours.
    as_of_window = (
        Window.partitionBy("ticker")
        .orderBy("hour_key", F.col("stored").isNotNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    price_lookup = (
        quote_keys.unionByName(stored_prices, allowMissingColumns=True)
        .withColumn("latest", F.last("stored", ignorenulls=True).over(as_of_window))
        .filter(F.col("stored").isNull())
        .select(
            *STOCK_KEY,
            F.col("latest.hour_key").alias("stored_hour_key"),
            F.col("latest.price").alias("stored_price"),
        )
    )
    return lookup_join(quotes, price_lookup, STOCK_KEY, spread_by=["arrival_seq"])
