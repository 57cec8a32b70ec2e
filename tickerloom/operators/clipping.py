"""Iterative outlier removal by sigma clipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators.joins import broadcast_if_small
from tickerloom.workspace import materialize


def sigma_clip(df: DataFrame, key: str, num_stddevs: float) -> DataFrame:
    """Remove values over ``num_stddevs`` standard deviations from their key's mean until convergence.

    Returns the initial count ``n``, the number ``kept``, the ``rounds`` that removed outliers, and
    statistics of the remaining values. These always form an interval, so each group's state fits in
    one row. Each iteration scans the distinct values and their counts without shuffling them.
    """
    value_counts = materialize(
        df.groupBy(key, "value").agg(F.count("*").alias("copies")), "tallies"
    )
    initial_stats = _compute_weighted_stats(value_counts, [key]).withColumns(
        {"n": F.col("kept"), "rounds": F.lit(0)}
    )
    group_stats = materialize(initial_stats, "groups")

    mean = F.col("mean")
    max_deviation = num_stddevs * F.col("std")
    value = F.col("value")
    has_outliers = F.coalesce(
        F.greatest(F.col("max") - mean, mean - F.col("min")) > max_deviation,
        F.lit(False),
    )
    while not (unconverged := group_stats.filter(has_outliers)).isEmpty():
        inliers = (
            value_counts.join(broadcast_if_small(unconverged), key)
            .filter(
                value.between(F.col("min"), F.col("max"))
                & (F.abs(value - mean) <= max_deviation)
            )
            .withColumn("rounds", F.col("rounds") + 1)
        )
        clipped_stats = _compute_weighted_stats(inliers, [key, "n", "rounds"])
        group_stats = materialize(
            group_stats.filter(~has_outliers).unionByName(clipped_stats), "groups"
        )
    return group_stats.select(key, "n", "kept", "rounds", "mean", "std", "min", "max")


def _compute_weighted_stats(value_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max, weighted by ``copies``.

    Spark has no weighted variance, and sums of squares risk catastrophic cancellation. Values are
    bucketed by frequency, and the few resulting buckets are pooled by the law of total variance.
    """
    partial_stats = value_counts.groupBy(*keys, "copies").agg(
        F.sum("copies").alias("size"),
        F.avg("value").alias("part_mean"),
        F.var_pop("value").alias("part_variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    size = F.col("size")
    total_count = F.col("kept")
    key_window = Window.partitionBy(*keys)
    pooled_mean = F.sum(size * F.col("part_mean")).over(key_window) / F.sum(size).over(
        key_window
    )
    squared_deviations = size * (
        F.col("part_variance") + F.pow(F.col("part_mean") - F.col("overall"), 2)
    )
    is_constant = F.col("min") == F.col("max")
    variance = F.try_divide(
        F.when(is_constant, 0.0).otherwise(F.col("squares")), total_count - 1
    )
    return (
        partial_stats.withColumn("overall", pooled_mean)
        .groupBy(*keys)
        .agg(
            F.sum(size).alias("kept"),
            F.first("overall").alias("overall"),
            F.sum(squared_deviations).alias("squares"),
            F.min("low").alias("min"),
            F.max("high").alias("max"),
        )
        .select(
            *keys,
            "kept",
            F.when(is_constant, F.col("min")).otherwise(F.col("overall")).alias("mean"),
            F.sqrt(variance).alias("std"),
            "min",
            "max",
        )
    )
