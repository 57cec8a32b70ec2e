"""Market-wide analytics: top movers, breadth, exchange rollups, indexes and beta."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions.numbers import is_finite, is_positive
from tickerloom.operators.joins import broadcast_if_small
from tickerloom.operators.series import daily_changes, last_of_day
from tickerloom.workspace import materialize

# Relative tolerance for floating-point differences between means caused by summation order.
SUMMATION_TOLERANCE = 1e-13


def _cumulative_daily_window(key: str) -> WindowSpec:
    return (
        Window.partitionBy(key)
        .orderBy("day_key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def top_movers(stock: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` gainers and losers, breaking ties by ascending ticker.

    Spark applies the limit in every task before the shuffle, avoiding a full sort of each day.
    """
    change = F.col("day_change")
    rank_window = Window.partitionBy("day_key", "side").orderBy(
        F.abs(change).desc(), "ticker"
    )
    return (
        daily_changes(stock)
        .filter(change != 0)
        .withColumn("side", F.when(change > 0, "gainer").otherwise("loser"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("day_key", "side", "place", "ticker", "day_change")
    )


def market_breadth(stock: DataFrame) -> DataFrame:
    """Count advancing and declining tickers per exchange and day, with the advance-decline line."""
    change = F.col("day_change")
    valid_rows = stock.filter(is_finite(change) & F.col("exchange_short").isNotNull())
    ad_line = F.sum(F.col("advancers") - F.col("decliners")).over(
        _cumulative_daily_window("exchange_short")
    )
    return (
        last_of_day(valid_rows, ["day_change", "exchange_short"])
        .groupBy("exchange_short", "day_key")
        .agg(
            F.count_if(change > 0).alias("advancers"),
            F.count_if(change < 0).alias("decliners"),
            F.count_if(change == 0).alias("unchanged"),
        )
        .withColumn("advance_decline", ad_line)
    )


def exchange_rollup(stock: DataFrame) -> DataFrame:
    """Sum market cap and turnover per day, currency and exchange, with currency subtotals."""
    valid_rows = stock.filter(is_positive("price") & F.col("currency").isNotNull())
    closes = last_of_day(
        valid_rows, ["price", "volume", "market_cap", "currency", "exchange_short"]
    )
    by_currency = ["day_key", "currency"]
    by_exchange = [*by_currency, "exchange_short"]
    level = F.when(F.grouping("exchange_short") == 1, "currency").otherwise("exchange")
    market_cap = F.greatest("market_cap", F.lit(0)).cast("decimal(38,0)")
    return (
        closes.groupingSets([by_exchange, by_currency], *by_exchange)
        .agg(
            level.alias("level"),
            F.count("*").alias("tickers"),
            F.sum(market_cap).alias("total_market_cap"),
            F.sum(F.col("price") * F.greatest("volume", F.lit(0))).alias("turnover"),
        )
        .select(
            *by_currency,
            "level",
            "exchange_short",
            "tickers",
            "total_market_cap",
            "turnover",
        )
    )


def cap_weighted_index(stock: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Build a daily index per currency by compounding its constituents' cap-weighted changes."""
    change = F.col("day_change")
    weight = F.col("market_cap").cast("double")
    valid_rows = stock.filter(
        is_finite(change) & (change > -100) & (F.col("market_cap") > 0)
    )
    valid_rows = valid_rows.filter(F.col("currency").isNotNull())
    growth = F.product(1 + F.col("index_change") / 100).over(
        _cumulative_daily_window("currency")
    )
    return (
        last_of_day(valid_rows, ["day_change", "market_cap", "currency"])
        .groupBy("currency", "day_key")
        .agg(
            F.count("*").alias("members"),
            (F.sum(change * weight) / F.sum(weight)).alias("index_change"),
        )
        .withColumn("index_level", base_level * growth)
    )


def market_beta(stock: DataFrame, min_days: int = 10) -> DataFrame:
    """Regress each ticker's daily change on the equal-weighted mean change of all tickers.

    If the market series is constant, beta, alpha and correlation are null. Otherwise, a ticker
    with a constant series has a beta of 0 and a null correlation.
    """
    changes = materialize(daily_changes(stock), "changes")
    market_changes = changes.groupBy("day_key").agg(F.avg("day_change").alias("market"))
    regression_stats = (
        changes.join(broadcast_if_small(market_changes), "day_key")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("day_count"),
            F.avg("day_change").alias("own_mean"),
            F.avg("market").alias("market_mean"),
            F.covar_pop("day_change", "market").alias("covariance"),
            F.var_pop("day_change").alias("own_variance"),
            F.var_pop("market").alias("market_variance"),
            (F.max("day_change") > F.min("day_change")).alias("own_varies"),
            (
                F.max("market") - F.min("market")
                > SUMMATION_TOLERANCE * F.max(F.abs("market"))
            ).alias("market_varies"),
        )
        .filter(F.col("day_count") >= min_days)
    )
    ticker_varies = F.col("own_varies")
    market_varies = F.col("market_varies")
    slope = F.when(
        ticker_varies, F.try_divide("covariance", "market_variance")
    ).otherwise(0.0)
    beta = F.when(market_varies, slope)
    correlation = F.try_divide(
        "covariance", F.sqrt("own_variance") * F.sqrt("market_variance")
    )
    return regression_stats.select(
        "ticker",
        "day_count",
        beta.alias("beta"),
        (F.col("own_mean") - beta * F.col("market_mean")).alias("alpha"),
        F.when(ticker_varies & market_varies, correlation).alias("correlation"),
    )
