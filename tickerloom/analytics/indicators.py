"""Technical indicators and screens per ticker. Prices are not adjusted for splits."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.numbers import finite_or_null, is_positive
from tickerloom.functions.times import day_key
from tickerloom.operators.series import (
    daily_window,
    daily_closes,
    hourly_prices,
    in_session,
)

TRADING_DAYS_PER_YEAR = 252

# Averages that differ only by floating-point error must not count as a crossover.
CROSSING_MARGIN = 1.000000001

EMA_SPANS = (12, 26)
RSI_PERIOD = 14


def moving_average_signals(
    stock: DataFrame, fast_days: int = 5, slow_days: int = 20
) -> DataFrame:
    """Compute fast and slow simple moving averages of the close, with crossover signals."""

    def moving_average(days: int) -> Column:
        mean = F.avg("close_price").over(daily_window().rowsBetween(1 - days, 0))
        return F.when(F.row_number().over(daily_window()) >= days, mean)

    is_above = F.col(f"sma_{fast_days}") > F.col(f"sma_{slow_days}") * CROSSING_MARGIN
    was_above = F.lag(is_above).over(daily_window())
    return (
        daily_closes(stock)
        .withColumns(
            {f"sma_{days}": moving_average(days) for days in (fast_days, slow_days)}
        )
        .withColumn(
            "signal",
            F.when(is_above & ~was_above, "buy").when(~is_above & was_above, "sell"),
        )
    )


def rolling_volatility(stock: DataFrame, days: int = 20) -> DataFrame:
    """Annualise the sample standard deviation of each ticker's last ``days`` daily log returns."""
    log_return = F.log(F.col("close_price") / F.lag("close_price").over(daily_window()))
    rolling_window = daily_window().rowsBetween(1 - days, 0)
    stddev = F.stddev_samp("log_return").over(rolling_window)
    return (
        daily_closes(stock)
        .withColumn("log_return", log_return)
        .where(F.col("log_return").isNotNull())
        .select(
            "ticker",
            "day_key",
            F.count("*").over(rolling_window).cast("int").alias("n"),
            (stddev * math.sqrt(TRADING_DAYS_PER_YEAR)).alias("volatility"),
        )
    )


def compute_smoothed_indicators(stock: DataFrame) -> DataFrame:
    """Compute exponential moving averages and the relative strength index (RSI) of hourly prices.

    These indicators are recursive, so window functions cannot express them. Prices are sorted by
    ticker and hour within each partition, then smoothed one batch at a time.
    """
    ema_fields = ", ".join(f"ema_{span} double" for span in EMA_SPANS)
    return (
        hourly_prices(stock)
        .repartition("ticker")
        .sortWithinPartitions("ticker", "hour_key")
        .mapInPandas(
            _smooth,
            f"ticker string, hour_key string, price double, {ema_fields}, rsi double",
        )
    )


def _smooth(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Smooth sorted batches, prepending each batch's last row to the next to carry state over."""
    alphas = {f"ema_{span}": 2 / (span + 1) for span in EMA_SPANS}
    alphas |= {"gain": 1 / RSI_PERIOD, "loss": 1 / RSI_PERIOD}
    previous_row = None
    for batch in batches:
        rows = pd.concat([previous_row, batch], ignore_index=True)
        group_ids = rows["ticker"].ne(rows["ticker"].shift()).cumsum()
        price_change = rows["price"].groupby(group_ids).diff()
        inputs = pd.DataFrame({f"ema_{span}": rows["price"] for span in EMA_SPANS})
        inputs["gain"], inputs["loss"] = np.maximum(price_change, 0), np.maximum(
            -price_change, 0
        )
        if previous_row is not None:
            inputs.iloc[0] = previous_row[inputs.columns].iloc[0]
        for name, alpha in alphas.items():
            smoothed = (
                inputs[name].groupby(group_ids).ewm(alpha=alpha, adjust=False).mean()
            )
            rows[name] = smoothed.to_numpy()
        rows["rsi"] = 100 * (rows["gain"] / (rows["gain"] + rows["loss"]))
        yield rows.drop(columns=["gain", "loss"]).tail(len(batch))
        previous_row = rows.tail(1)


def max_drawdown(stock: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown of the close, with peak, trough and recovery days."""
    close = F.col("close_price")
    day = F.col("day_key")
    trough = F.col("worst")
    running_peak = F.max(close).over(
        daily_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    drawdown = F.struct((close / F.col("peak")).alias("ratio"), "day_key", "peak")
    has_drawdown = trough["ratio"] < 1
    is_recovered = (day > trough["day_key"]) & (close >= trough["peak"])
    return (
        daily_closes(stock)
        .withColumn("peak", running_peak)
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy("ticker")))
        .groupBy("ticker")
        .agg(
            (1 - F.min(trough["ratio"])).alias("drawdown"),
            F.min(F.when(has_drawdown & (close == trough["peak"]), day)).alias(
                "peak_day"
            ),
            F.min(F.when(has_drawdown, trough["day_key"])).alias("trough_day"),
            F.min(F.when(has_drawdown & is_recovered, day)).alias("recovery_day"),
        )
    )


def volume_spikes(stock: DataFrame, days: int = 10, factor: float = 3) -> DataFrame:
    """Find days whose volume exceeds ``factor`` times the median of the preceding ``days`` days."""
    prior_volumes = F.sort_array(
        F.collect_list("volume").over(daily_window().rowsBetween(-days, -1))
    )
    median_indices = ((days - 1) // 2, days // 2)
    lower, upper = (F.get("earlier", index).cast("double") for index in median_indices)
    return (
        stock.where((F.col("volume") >= 0) & in_session())
        .groupBy("ticker", day_key().alias("day_key"))
        .agg(F.max("volume").alias("volume"))
        .withColumn("earlier", prior_volumes)
        .where(F.size("earlier") == days)
        .select("ticker", "day_key", "volume", ((lower + upper) / 2).alias("baseline"))
        .where((F.col("baseline") > 0) & (F.col("volume") > factor * F.col("baseline")))
        .withColumn("ratio", F.col("volume") / F.col("baseline"))
    )


def year_range_breakouts(stock: DataFrame) -> DataFrame:
    """Screen for days on which a ticker traded above its 52-week high or below its 52-week low."""
    price = F.col("price")
    is_high = price > finite_or_null("week_52_high")
    is_low = price < finite_or_null("week_52_low")
    return (
        stock.where(is_positive(price) & (is_high | is_low))
        .withColumn(
            "side", F.explode(F.array(F.when(is_high, "high"), F.when(is_low, "low")))
        )
        .where(F.col("side").isNotNull())
        .groupBy("ticker", day_key().alias("day_key"), "side")
        .agg(
            F.min("hour_key").alias("first_hour_key"),
            F.count_distinct("hour_key").alias("hour_count"),
            F.when(F.col("side") == "high", F.max(price))
            .otherwise(F.min(price))
            .alias("extreme_price"),
        )
    )
