"""Anomaly scoring of incoming prices against a per-ticker baseline.

Each price is compared with three reference prices: the reported previous close, the midpoint of
the day's range, and the last stored price. Each distance is scaled by the ticker's historical
baseline, and the score is the median of the scaled distances. One bad reference, such as a
pre-split stored price, therefore does not flag a valid price, while a wrong price is far from all.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import is_positive
from tickerloom.operators.alerts import Thresholds
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.series import hourly_window, last_of_hour, with_stored_price
from tickerloom.schema import STOCK_KEY
from tickerloom.workspace import materialize

DISTANCE_COLUMNS = ("from_close", "from_range", "from_stored")

# Weight of the global prior, in hours of data, when smoothing each ticker's baseline.
PRIOR_HOURS = 10
# Floor for baseline distances. Without it, a halted stock's first tick would be an anomaly.
MIN_BASELINE_DISTANCE = 1e-3
# The cutoff lies this many interquartile ranges above the upper quartile of the log scores.
CUTOFF_MULTIPLIER = 4.0

_PRICE_COLUMNS = ("price", "previous_close_price", "day_high", "day_low")


@dataclass(frozen=True)
class QuoteBaseline:
    """Fitted per-ticker (``usual``) and global (``overall``) distances, and the score ``cutoff``."""

    usual: DataFrame
    overall: dict[str, float]
    cutoff: float = math.inf


def _with_distances(quotes: DataFrame) -> DataFrame:
    """Add the log distance from the price to each reference price; null if either is invalid."""

    def log_distance(reference: Column) -> Column:
        is_valid = is_positive("price") & is_positive(reference)
        return F.when(is_valid, F.abs(F.log("price") - F.log(reference)))

    midpoint = F.col("day_high") / 2 + F.col("day_low") / 2
    references = (F.col("previous_close_price"), midpoint, F.col("stored_price"))
    return quotes.withColumns(
        {name: log_distance(ref) for name, ref in zip(DISTANCE_COLUMNS, references)}
    )


def _anomaly_score(global_baseline: dict[str, float]) -> Column:
    """Return the median scaled distance, the minimum if any is null, or 0 if all are null."""
    scaled = [
        F.col(name) / F.coalesce(f"usual_{name}", F.lit(global_baseline[name]))
        for name in DISTANCE_COLUMNS
    ]
    first, second, third = scaled
    median = F.greatest(
        F.least(first, second), F.least(F.greatest(first, second), third)
    )
    all_present = first.isNotNull() & second.isNotNull() & third.isNotNull()
    return F.coalesce(F.when(all_present, median), F.least(*scaled), F.lit(0.0))


def fit_quote_baseline(stock: DataFrame) -> QuoteBaseline:
    """Fit the baseline distances and score cutoff using quantiles, which are robust to outliers."""
    hourly = last_of_hour(stock.filter(is_positive("price")), _PRICE_COLUMNS)
    history = _with_distances(
        hourly.withColumn("stored_price", F.lag("price").over(hourly_window()))
    )
    history = materialize(history.select("ticker", *DISTANCE_COLUMNS), "distances")

    medians = history.agg(
        *(F.percentile_approx(name, 0.5) for name in DISTANCE_COLUMNS)
    ).first()
    global_baseline = {
        name: max(m or 0.0, MIN_BASELINE_DISTANCE)
        for name, m in zip(DISTANCE_COLUMNS, medians)
    }

    def baseline_distance(name: str) -> Column:
        hours = F.count(name)
        ticker_median = F.percentile_approx(name, 0.5, 100)
        smoothed = (ticker_median * hours + global_baseline[name] * PRIOR_HOURS) / (
            hours + PRIOR_HOURS
        )
        return F.greatest(
            F.coalesce(smoothed, F.lit(global_baseline[name])),
            F.lit(MIN_BASELINE_DISTANCE),
        )

    distances = (
        baseline_distance(name).alias(f"usual_{name}") for name in DISTANCE_COLUMNS
    )
    ticker_baselines = materialize(history.groupBy("ticker").agg(*distances), "usual")
    scores = history.join(ticker_baselines, "ticker").select(
        F.log1p(_anomaly_score(global_baseline)).alias("log_score")
    )
    quartiles = scores.agg(F.percentile_approx("log_score", [0.25, 0.75])).first()[0]
    if quartiles is None:
        return QuoteBaseline(ticker_baselines, global_baseline)
    q1, q3 = quartiles
    return QuoteBaseline(
        ticker_baselines,
        global_baseline,
        math.expm1(q3 + CUTOFF_MULTIPLIER * max(q3 - q1, 0.5)),
    )


def score_quotes(
    raw_quotes: DataFrame,
    stock: DataFrame,
    baseline: QuoteBaseline,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Score each incoming quote, flag anomalies and determine which alert it may raise.

    A quote without a positive, finite price has no score and is always an anomaly. ``alert_side``
    is the side of the breached threshold. ``trusted_side`` is the same, but null for anomalies.
    """
    quotes = with_stored_price(
        raw_quotes.select("arrival_seq", *STOCK_KEY, *_PRICE_COLUMNS), stock
    )
    distances = _with_distances(quotes).select(
        "arrival_seq", *STOCK_KEY, "price", *DISTANCE_COLUMNS
    )
    joined = lookup_join(
        materialize(distances), baseline.usual, ["ticker"], ["arrival_seq"]
    )
    score = F.when(is_positive("price"), _anomaly_score(baseline.overall))
    is_anomaly = F.col("score").isNull() | (F.col("score") > baseline.cutoff)
    return joined.withColumn("score", score).select(
        "arrival_seq",
        *STOCK_KEY,
        "price",
        "score",
        is_anomaly.alias("is_anomaly"),
        thresholds.side().alias("alert_side"),
        F.when(~is_anomaly, thresholds.side()).alias("trusted_side"),
    )
