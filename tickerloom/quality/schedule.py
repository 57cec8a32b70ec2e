"""Checks for missed scheduled runs and API response latency."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.times import (
    hour_key,
    parse_hour_key,
    seconds_between,
    timestamp,
)
from tickerloom.operators.joins import broadcast_if_small
from tickerloom.operators.quantiles import exact_quantiles
from tickerloom.schema import RESPONSE_KEY
from tickerloom.workspace import materialize

# Snapshot schedule: hours of the day and days of the week, where 0 is Monday.
PLANNED_HOURS = (10, 12, 14, 16, 18)
PLANNED_DAYS = (0, 1, 2, 3, 4)
SHORT_SHARE = 0.8


def missed_snapshots(
    stock: DataFrame,
    until: datetime | None,
    planned_hours: Sequence[int] = PLANNED_HOURS,
    planned_days: Sequence[int] = PLANNED_DAYS,
    min_ticker_ratio: float = SHORT_SHARE,
) -> DataFrame:
    """List the scheduled hours that need a backfill, starting from the first stored hour.

    The schedule extends to ``until``, usually now, so that a stopped feed is detected; it always
    covers the last stored hour. There is no catch-up for missed runs, so their hours stay 'missing'.
    An hour is 'short' if its ticker count is below ``min_ticker_ratio`` times ``usual_tickers``,
    the median over the preceding week of scheduled hours.
    """
    ticker_counts = stock.groupBy("hour_key").agg(
        F.count_distinct("ticker").alias("tickers")
    )
    ticker_counts = materialize(ticker_counts, "hours")
    hour_start = parse_hour_key(F.col("hour_key"))
    end = (
        F.max(hour_start)
        if until is None
        else F.greatest(F.max(hour_start), timestamp(until))
    )
    schedule = (
        ticker_counts.agg(
            F.sequence(F.min(hour_start), end, F.expr("INTERVAL 1 HOUR")).alias("hours")
        )
        .select(F.explode("hours").alias("at"))
        .filter(F.hour("at").isin(*planned_hours) & F.weekday("at").isin(*planned_days))
        .select(hour_key(F.col("at")).alias("hour_key"))
    )
    # There is only one row per hour, so an unpartitioned window is safe.
    trailing_week = Window.orderBy("hour_key").rowsBetween(
        -len(planned_days) * len(planned_hours), -1
    )
    tickers = F.col("tickers")
    baseline = F.col("usual_tickers")
    problem = F.when(tickers.isNull(), "missing").when(
        tickers < min_ticker_ratio * baseline, "short"
    )
    return (
        schedule.join(ticker_counts, "hour_key", "left")
        .withColumn("usual_tickers", F.percentile("tickers", 0.5).over(trailing_week))
        .select(
            "hour_key",
            problem.alias("problem"),
            F.coalesce(tickers, F.lit(0)).alias("tickers"),
            baseline,
        )
        .filter(F.col("problem").isNotNull())
    )


def run_latency(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute exact response latency quantiles per run, in seconds since the run started.

    ``after_hour`` counts responses received after the end of the hour in which the run started.
    """
    run_starts = broadcast_if_small(runs.select("run_id", "started_at"))
    latencies = (
        responses.select(*RESPONSE_KEY, "received_at")
        .distinct()
        .join(run_starts, "run_id")
        .select(
            "run_id",
            seconds_between(F.col("started_at"), F.col("received_at")).alias("value"),
            (hour_key(F.col("received_at")) > hour_key(F.col("started_at"))).alias(
                "is_late"
            ),
        )
    )
    latencies = materialize(latencies, "waits")
    quantiles = {"median_seconds": 0.5, "p95_seconds": 0.95, "max_seconds": 1.0}
    counts = latencies.groupBy("run_id").agg(
        F.count("*").alias("responses"), F.count_if("is_late").alias("after_hour")
    )
    return counts.join(exact_quantiles(latencies, ["run_id"], quantiles), "run_id")
