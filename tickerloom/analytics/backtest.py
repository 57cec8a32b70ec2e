"""Backtest a Bollinger Band mean-reversion strategy for each ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.numbers import is_finite, is_positive
from tickerloom.functions.times import day_key, hour_key
from tickerloom.operators.alerts import BUY, SELL
from tickerloom.operators.series import daily_window, last_of_day, within_day_range

# Widen the band by this fraction of the mean so that rounding error never triggers a signal.
MARGIN = 1e-9


def trade_backtest(
    stock: DataFrame, lookback_days: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Return the trades from buying below the lower band and selling above the upper band.

    The bands are ``num_stddevs`` standard deviations from the mean ``level`` over the preceding
    ``lookback_days``. ``level`` is a split-adjusted price index: the cumulative product of each
    day's last valid, non-stale session price divided by the reported previous close.

    A signal is executed on the ticker's next day with data, and consecutive duplicate signals are
    ignored. ``growth`` is the gross return from ``buy_day`` to ``sell_day``, or to the ticker's
    last day if the position is still open (``sell_day`` is null).
    """
    if lookback_days < 2:
        raise ValueError("a band needs two days at least")
    is_same_day_trade = day_key(hour_key(F.col("last_trade_time"))) == day_key()
    has_valid_prices = (
        is_positive("day_low")
        & within_day_range()
        & is_positive("previous_close_price")
    )
    daily_df = last_of_day(
        stock.filter(has_valid_prices & is_same_day_trade),
        ["price", "previous_close_price"],
    )

    cumulative_window = daily_window().rowsBetween(Window.unboundedPreceding, 0)
    lookback_window = daily_window().rowsBetween(-lookback_days, -1)
    level = F.col("level")
    moving_avg = F.avg("level").over(lookback_window)
    half_width = (
        num_stddevs * F.stddev_samp("level").over(lookback_window) + MARGIN * moving_avg
    )
    side = F.when(level < moving_avg - half_width, BUY).when(
        level > moving_avg + half_width, SELL
    )
    unbounded_window = daily_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    signals_df = (
        daily_df.withColumn(
            "level",
            F.product(F.col("price") / F.col("previous_close_price")).over(
                cumulative_window
            ),
        )
        .withColumns(
            {
                "signal": F.when(
                    (F.count("level").over(lookback_window) == lookback_days)
                    & is_finite(half_width),
                    side,
                ),
                "trade": F.lead(F.struct("day_key", "level")).over(daily_window()),
                "last_level": F.last("level").over(unbounded_window),
            }
        )
        .filter(F.col("signal").isNotNull())
    )
    # Default the previous signal to SELL because each ticker starts with no open position.
    signal_changes_df = signals_df.withColumn(
        "before", F.lag("signal", 1, SELL).over(daily_window())
    ).filter("signal != before")
    return (
        signal_changes_df.withColumn("sale", F.lead("trade").over(daily_window()))
        .filter((F.col("signal") == BUY) & F.col("trade").isNotNull())
        .select(
            "ticker",
            F.col("trade.day_key").alias("buy_day"),
            F.col("sale.day_key").alias("sell_day"),
            F.try_divide(F.coalesce("sale.level", "last_level"), "trade.level").alias(
                "growth"
            ),
        )
    )
