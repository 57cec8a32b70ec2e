"""Next-day forecasts, evaluated on a time-based holdout set.

Each model is trained on the days before the last ``test_days`` and returns its predictions for
the holdout days alongside the actual values. Features use only past data to avoid leakage.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions.numbers import clamp, is_positive
from tickerloom.models.linear import LinearModel, fit_classifier, fit_regression
from tickerloom.operators.alerts import Thresholds
from tickerloom.operators.series import (
    daily_window,
    closes_with_after_hours,
    last_of_day,
    within_day_range,
)
from tickerloom.workspace import materialize

TEST_DAYS = 5

# Added to relative ranges and returns, which can be zero on a day with no price movement.
VOLATILITY_FLOOR = 1e-3
# Only guards against overflow in a range and its forecast.
MAX_MAGNITUDE = 1e300


def _lookback_window(days: int | None = None) -> WindowSpec:
    return daily_window().rowsBetween(
        Window.unboundedPreceding if days is None else -days, -1
    )


def _first_test_day(daily: DataFrame, test_days: int) -> str:
    last_days = (
        daily.select("day_key").distinct().orderBy(F.desc("day_key")).take(test_days)
    )
    return min((row.day_key for row in last_days), default="")


def day_range_forecast(stock: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Forecast the width of a ticker's trading range, as a fraction of the day's low.

    The log range is regressed on its previous value, trailing weekly mean and expanding mean.
    The back-transformed prediction estimates the median, which suits an absolute error metric.
    """
    low, high = F.col("day_low"), F.col("day_high")
    valid_rows = stock.filter(is_positive(low) & is_positive(high) & (high >= low))
    log_range = F.col("level")
    features = {
        "last_level": F.lag(log_range).over(daily_window()),
        "week_level": F.avg(log_range).over(_lookback_window(5)),
        "usual_level": F.avg(log_range).over(_lookback_window()),
    }
    daily = materialize(
        last_of_day(valid_rows, ["day_high", "day_low"])
        .withColumn("actual", (high - low) / low)
        .withColumn(
            "level", F.log(F.least("actual", F.lit(MAX_MAGNITUDE)) + VOLATILITY_FLOOR)
        )
        .withColumns({"previous": F.lag("actual").over(daily_window()), **features}),
        "ranges",
    )
    is_test = F.col("day_key") >= _first_test_day(daily, test_days)
    samples = daily.filter(F.col("previous").isNotNull())
    fallback = LinearModel(weights={"week_level": 1.0})
    model = fit_regression(samples.filter(~is_test), list(features), "level", fallback)
    predicted_log_range = F.least(model.value(), F.lit(math.log(MAX_MAGNITUDE)))
    predicted = F.greatest(F.exp(predicted_log_range) - VOLATILITY_FLOOR, F.lit(0.0))
    return samples.filter(is_test).select(
        "ticker", "day_key", "actual", "previous", predicted.alias("predicted")
    )


def breach_forecast(
    stock: DataFrame, thresholds: Thresholds = Thresholds(), test_days: int = TEST_DAYS
) -> DataFrame:
    """Predict the probability that a close within the thresholds is followed by one outside them.

    The only feature is the distance to the nearest threshold, scaled by the average daily range.
    """
    valid_rows = stock.filter(is_positive("day_low") & within_day_range())
    previous_close = F.col("previous_close")
    threshold_distance = F.least(
        F.log(F.lit(thresholds.high)) - F.log(previous_close),
        F.log(previous_close) - F.log(F.lit(thresholds.low)),
    )
    day_range = F.log("day_high") - F.log("day_low")
    daily = materialize(
        last_of_day(valid_rows, ["price", "day_high", "day_low"])
        .withColumns(
            {
                "previous_close": F.lag("price").over(daily_window()),
                "usual_range": F.avg(day_range).over(_lookback_window(20)),
                "breached": thresholds.side().isNotNull(),
            }
        )
        .withColumn(
            "distance",
            F.log1p(threshold_distance / (F.col("usual_range") + VOLATILITY_FLOOR)),
        ),
        "closes",
    )
    is_test = F.col("day_key") >= _first_test_day(daily, test_days)
    samples = daily.filter(previous_close.between(thresholds.low, thresholds.high))
    model = fit_classifier(samples.filter(~is_test), ["distance"], "breached")
    return samples.filter(is_test).select(
        "ticker",
        "day_key",
        "previous_close",
        "breached",
        model.probability().alias("probability"),
    )


def price_direction_forecast(stock: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Predict the probability that a ticker's next close is higher, as of each day's evening.

    The features are the after-hours, daily and weekly returns, each scaled by the ticker's mean
    absolute daily return. The label ``rose`` is null for a ticker's latest close, so those rows
    are the live forecast.
    """
    close = F.col("close_price")
    returns = F.col("day_return")
    volatility = F.avg(clamp(F.abs(returns), 0.0, 0.1)).over(
        daily_window().rowsBetween(-19, 0)
    )

    def normalize_return(log_return: Column) -> Column:
        return F.coalesce(
            clamp(log_return / (volatility + VOLATILITY_FLOOR), -3, 3), F.lit(0.0)
        )

    features = {
        "evening": normalize_return(F.log("after_price") - F.log(close)),
        "day": normalize_return(returns),
        "week": normalize_return(
            F.avg(returns).over(daily_window().rowsBetween(-4, 0))
        ),
    }
    daily = materialize(
        closes_with_after_hours(stock)
        .withColumn(
            "day_return", F.log(close) - F.log(F.lag(close).over(daily_window()))
        )
        .select(
            "ticker",
            "day_key",
            "close_price",
            F.lead("day_key").over(daily_window()).alias("next_day_key"),
            (F.lead(close).over(daily_window()) > close).alias("rose"),
            *(feature.alias(name) for name, feature in features.items()),
        ),
        "closes",
    )
    first_test_day = _first_test_day(daily, test_days)
    train_df = daily.filter(F.col("next_day_key") < first_test_day)
    probability = fit_classifier(train_df, list(features), "rose").probability()
    return daily.filter(F.col("day_key") >= first_test_day).select(
        "ticker",
        "day_key",
        "close_price",
        probability.alias("probability"),
        F.when(probability > 0.5, "rise").otherwise("fall").alias("direction"),
        "rose",
    )
