"""Consistency checks that detect incorrect prices by comparing related values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import finite_or_null, is_positive
from tickerloom.operators.series import reported_closes, with_stored_price
from tickerloom.schema import STOCK_KEY

DERIVED_TOLERANCE = 1e-6


def _differs(stored: Column, expected: Column) -> Column:
    expected = finite_or_null(expected)
    return (stored.isNull() != expected.isNull()) | (
        F.abs(stored - expected) > DERIVED_TOLERANCE
    )


def quote_sanity_checks(stock: DataFrame) -> DataFrame:
    """Count the rows that violate a consistency rule, per hour and rule.

    NaN and infinite values are treated as null.
    """
    price, low, high = (
        finite_or_null(name) for name in ("price", "day_low", "day_high")
    )
    rules = {
        "price_not_positive": price <= 0,
        "range_inverted": low > high,
        "price_outside_range": ~F.col("is_extended_hours_price")
        & ((price < low) | (price > high)),
        "negative_volume": F.col("volume") < 0,
        "trade_after_load": F.col("last_trade_time") > F.col("insertion_date"),
        "day_avg_wrong": _differs(finite_or_null("day_avg"), (high + low) / 2),
        "price_percentage_wrong": _differs(
            finite_or_null("price_percentage"), price * 100
        ),
    }
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return (
        stock.select(*STOCK_KEY, F.explode(violations).alias("rule"))
        .filter(F.col("rule").isNotNull())
        .groupBy("hour_key", "rule")
        .agg(
            F.count("*").alias("row_count"), F.count_distinct("ticker").alias("tickers")
        )
    )


def previous_close_check(
    stock: DataFrame, min_ratio: float = 0.99, max_ratio: float = 1.01
) -> DataFrame:
    """Find the days whose reported previous close does not match the stored close.

    Possible causes are a stock split, a missed closing snapshot or a bad price.
    """
    return (
        reported_closes(stock)
        .select(
            "ticker",
            "day_key",
            "previous_day_key",
            "reported_close",
            "stored_close",
            (F.col("stored_close") / F.col("reported_close")).alias("ratio"),
        )
        .filter(~F.col("ratio").between(min_ratio, max_ratio))
    )


def price_jump_check(
    raw: DataFrame, stock: DataFrame, min_ratio: float = 0.9, max_ratio: float = 1.1
) -> DataFrame:
    """Flag incoming quotes whose ratio to the ticker's last stored price is out of bounds."""
    quotes = raw.filter(is_positive("price")).select("arrival_seq", *STOCK_KEY, "price")
    return (
        with_stored_price(quotes, stock)
        .select(
            *quotes.columns,
            "stored_hour_key",
            "stored_price",
            (F.col("price") / F.col("stored_price")).alias("ratio"),
        )
        .filter(~F.col("ratio").between(min_ratio, max_ratio))
    )
