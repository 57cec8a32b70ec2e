"""Alert rule backtesting and threshold calibration on the stored price history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import is_finite
from tickerloom.functions.times import day_key
from tickerloom.operators.alerts import BUY, SELL, Thresholds, extreme_breaches
from tickerloom.operators.clipping import sigma_clip
from tickerloom.operators.joins import broadcast_if_small
from tickerloom.operators.ordering import first_per_key
from tickerloom.operators.series import (
    daily_window,
    hourly_window,
    daily_closes,
    hourly_prices,
)

CANDIDATE_CEILINGS = (10, 20, 50, 100, 200, 500, 1000)
CANDIDATE_FLOORS = (0.1, 0.5, 1, 2, 5)

# Converts median absolute deviation (MAD) to standard deviation for normally distributed values.
MAD_TO_STDDEV = 1.4826


def breach_episodes(
    stock: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Group a ticker's consecutive hourly prices that breach the same threshold into episodes."""
    side = F.col("side")
    changed = ~side.eqNullSafe(F.lag(side).over(hourly_window()))
    return (
        hourly_prices(stock)
        .withColumn("side", thresholds.side())
        .withColumns(
            {
                "turns": changed,
                "is_last": F.lead("hour_key").over(hourly_window()).isNull(),
            }
        )
        .withColumn("episode", F.count_if("turns").over(hourly_window()))
        .filter(side.isNotNull())
        .groupBy("ticker", "episode", "side")
        .agg(
            F.min("hour_key").alias("first_hour_key"),
            F.max("hour_key").alias("last_hour_key"),
            F.count("*").alias("hour_count"),
            F.when(side == SELL, F.max("price"))
            .otherwise(F.min("price"))
            .alias("extreme_price"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .select(
            "ticker",
            "first_hour_key",
            "last_hour_key",
            "side",
            "hour_count",
            "extreme_price",
            "ongoing",
        )
    )


def alert_outcomes(
    stock: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Replay hourly alerts and compare each with the ticker's first price on its next day with data.

    There are at most two alerts per hour, and only the alerted tickers' histories are read again.
    """
    alerts = broadcast_if_small(
        extreme_breaches(hourly_prices(stock), thresholds, ["hour_key"])
    )
    alerted_history = stock.join(alerts.select("ticker"), "ticker", "left_semi")
    prices = hourly_prices(alerted_history).withColumn("day_key", day_key())
    next_opens = first_per_key(prices, ["ticker", "day_key"], ["hour_key"]).select(
        "ticker",
        "day_key",
        F.lead("hour_key").over(daily_window()).alias("outcome_hour_key"),
        F.lead("price").over(daily_window()).alias("outcome_price"),
    )
    price = F.col("price")
    next_price = F.col("outcome_price")
    is_profitable = F.when(F.col("side") == SELL, next_price < price).otherwise(
        next_price > price
    )
    outcomes = next_opens.join(
        alerts.withColumn("day_key", day_key()), ["ticker", "day_key"]
    )
    return outcomes.select(
        *alerts.columns,
        "outcome_hour_key",
        "outcome_price",
        (next_price / price - 1).alias("move"),
        is_profitable.alias("paid_off"),
    )


def band_alerts(
    stock: DataFrame, days: int = 20, num_stddevs: float = 3.0
) -> DataFrame:
    """Alert on closes outside a rolling per-ticker band, since fixed thresholds suit few tickers.

    The band is centred on the median of the preceding ``days`` closes, and its width is based on
    their median absolute deviation. Both are robust to an earlier outlier price.
    """
    prior_closes = F.sort_array(
        F.collect_list("close_price").over(daily_window().rowsBetween(-days, -1))
    )
    close = F.col("close_price")
    centre = F.col("centre")

    def median(sorted_values: Column | str) -> Column:
        return (
            F.get(sorted_values, (days - 1) // 2) / 2
            + F.get(sorted_values, days // 2) / 2
        )

    abs_deviations = F.sort_array(
        F.transform("earlier", lambda price: F.abs(price - centre))
    )
    half_width = num_stddevs * MAD_TO_STDDEV * median("distances")
    side = F.when(close > F.col("ceiling"), SELL).when(close < F.col("floor"), BUY)
    return (
        daily_closes(stock)
        .withColumn("earlier", prior_closes)
        .filter(F.size("earlier") == days)
        .withColumn("centre", median("earlier"))
        .withColumn("distances", abs_deviations)
        .withColumns({"floor": centre - half_width, "ceiling": centre + half_width})
        .select(
            "ticker", "day_key", side.alias("side"), "close_price", "floor", "ceiling"
        )
        .filter(F.col("side").isNotNull())
    )


def threshold_sweep(
    stock: DataFrame,
    ceilings: Sequence[float] = CANDIDATE_CEILINGS,
    floors: Sequence[float] = CANDIDATE_FLOORS,
) -> DataFrame:
    """Count the hours, tickers and ticker-hours that would have breached each candidate threshold.

    A group breaches a threshold if and only if its minimum or maximum price does, so a single pass
    evaluates any number of candidates.
    """
    levels = {
        "alert_hours": ["hour_key"],
        "tickers": ["ticker"],
        "ticker_hours": ["ticker", "hour_key"],
    }
    level = (
        F.when(F.grouping("ticker") == 1, "alert_hours")
        .when(F.grouping("hour_key") == 1, "tickers")
        .otherwise("ticker_hours")
    )
    extremes = (
        stock.filter(F.col("price").isNotNull() & ~F.isnan("price"))
        .groupingSets(list(levels.values()), "ticker", "hour_key")
        .agg(
            level.alias("level"),
            F.max("price").alias("highest"),
            F.min("price").alias("lowest"),
        )
    )

    def count_breaches(side: str, threshold: float, is_breach: Column) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            F.lit(float(threshold)).alias("threshold"),
            *(
                F.count_if(is_breach & (F.col("level") == name)).alias(name)
                for name in levels
            ),
        )

    breach_counts = [
        count_breaches(SELL, high, F.col("highest") > high) for high in ceilings
    ]
    breach_counts += [count_breaches(BUY, low, F.col("lowest") < low) for low in floors]
    return extremes.agg(F.array(*breach_counts).alias("tallies")).select(
        F.inline("tallies")
    )


def clipped_change_stats(stock: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute daily change statistics per exchange, sigma-clipping until no outliers remain.

    Input rows are not deduplicated.
    """
    valid_rows = stock.filter(
        is_finite("day_change") & F.col("exchange_short").isNotNull()
    )
    changes = valid_rows.select("exchange_short", F.col("day_change").alias("value"))
    return sigma_clip(changes, "exchange_short", num_stddevs)
