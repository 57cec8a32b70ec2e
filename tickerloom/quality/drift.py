"""Distribution drift between staged hours and the stored history.

Drift is the two-sample Kolmogorov-Smirnov (KS) statistic: the maximum distance between two empirical
CDFs. It is computed exactly without sorting the history. A log-scale histogram of both samples gives
the distance at each bin's upper edge and an upper bound within the bin. Only bins whose bound exceeds
the current maximum are refined, ultimately down to individual values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators.joins import broadcast_if_small
from tickerloom.operators.profile import measure_values
from tickerloom.operators.quantiles import MAX_SORTED_VALUES, log_bin
from tickerloom.workspace import materialize

DRIFT_MEASURES = ("price", "market_cap", "day_change", "volume")
# Bins per doubling of the value at each refinement level. Powers of two make the bins nest exactly.
GRID_RESOLUTIONS = (2**4, 2**14, 2**24, 2**34)

_DRIFT_KEY = ["hour_key", "measure"]
_SIDES = ("own", "past")


def value_drift(
    staged: DataFrame,
    stock: DataFrame,
    measures: Sequence[str] = DRIFT_MEASURES,
    max_sorted_values: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Compute the KS ``distance`` (0 to 1) from the history for each staged hour and measure.

    The history is the earlier stored hours at the same time of day, since volume accumulates through
    the day. ``n`` and ``history_n`` count finite values, including duplicates; if either is 0, the
    distance is null. Staged rows with a null ``hour_key`` are excluded.
    """
    hours = (
        staged.select("hour_key")
        .dropna()
        .distinct()
        .withColumn("time", _time_of_day("hour_key"))
    )
    hours = broadcast_if_small(hours)
    samples = _unpivot_measures(staged, measures, is_own=True).union(
        _unpivot_measures(stock, measures, is_own=False)
    )

    bins = materialize(_build_coarse_histogram(samples, hours), "cells")
    max_distances = _max_cdf_distances(bins)
    for resolution, next_resolution in zip(
        GRID_RESOLUTIONS, [*GRID_RESOLUTIONS[1:], None]
    ):
        candidate_bins = broadcast_if_small(_select_candidate_bins(bins, max_distances))
        if candidate_bins.isEmpty():
            break
        sub_bin = F.col("value")
        if next_resolution:
            is_oversized = F.col("own") + F.col("past") > max_sorted_values
            sub_bin = F.when(is_oversized, log_bin(sub_bin, next_resolution)).otherwise(
                sub_bin
            )
        bins = materialize(
            _refine_bins(samples, candidate_bins, resolution, sub_bin), "cells"
        )
        max_distances = materialize(_max_cdf_distances(bins, max_distances), "gaps")

    hour_measures = hours.select(
        "hour_key", F.posexplode(F.lit(list(measures))).alias("measure", "column_name")
    )
    return hour_measures.join(max_distances, _DRIFT_KEY, "left").select(
        "hour_key",
        "column_name",
        F.coalesce("own_total", F.lit(0)).alias("n"),
        F.coalesce("past_total", F.lit(0)).alias("history_n"),
        "distance",
    )


def _time_of_day(hour_col: str) -> Column:
    return F.substring(hour_col, 12, 2)


def _unpivot_measures(
    df: DataFrame, measures: Sequence[str], is_own: bool
) -> DataFrame:
    values = (
        measure_values(df, ["hour_key"], measures)
        .dropna()
        .withColumnRenamed("hour_key", "source")
    )
    return values.withColumns({"time": _time_of_day("source"), "is_own": F.lit(is_own)})


def _is_in_hour_sample() -> Column:
    source_hour = F.col("source")
    staged_hour = F.col("hour_key")
    return F.when(F.col("is_own"), source_hour == staged_hour).otherwise(
        source_hour < staged_hour
    )


def _cdf_difference(staged_count: Column, history_count: Column) -> Column:
    """Return the absolute CDF difference for two cumulative counts; null if either sample is empty."""
    return F.abs(
        F.try_divide(staged_count, "own_total")
        - F.try_divide(history_count, "past_total")
    )


def _build_coarse_histogram(samples: DataFrame, hours: DataFrame) -> DataFrame:
    """Bin both samples at the coarsest resolution, aggregating each stored hour only once.

    For each sample, a bin holds its count, the cumulative count (``upto``) and the sample ``total``.
    """
    bin_counts = samples.groupBy(
        "source",
        "time",
        "is_own",
        "measure",
        log_bin(F.col("value"), GRID_RESOLUTIONS[0]).alias("cell"),
    ).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    size = F.col("size")
    window = Window.partitionBy(*_DRIFT_KEY)
    return (
        bin_counts.join(hours, "time")
        .filter(_is_in_hour_sample())
        .groupBy(*_DRIFT_KEY, "time", "cell")
        .agg(
            F.sum(F.when(F.col("is_own"), size).otherwise(0)).alias("own"),
            F.sum(F.when(F.col("is_own"), 0).otherwise(size)).alias("past"),
            (F.min("low") < F.max("high")).alias("varies"),
        )
        .withColumns({f"{side}_total": F.sum(side).over(window) for side in _SIDES})
        .withColumns(
            {
                f"{side}_upto": F.sum(side).over(window.orderBy("cell"))
                for side in _SIDES
            }
        )
    )


def _max_cdf_distances(
    bins: DataFrame, previous_max: DataFrame | None = None
) -> DataFrame:
    group_cols = [*_DRIFT_KEY, "own_total", "past_total"]
    distances = bins.select(
        *group_cols,
        _cdf_difference(F.col("own_upto"), F.col("past_upto")).alias("distance"),
    )
    distances = distances if previous_max is None else distances.union(previous_max)
    return distances.groupBy(*group_cols).agg(F.max("distance").alias("distance"))


def _select_candidate_bins(bins: DataFrame, max_distances: DataFrame) -> DataFrame:
    """Select bins that would exceed the current maximum if one sample's values all sorted first."""
    staged = F.col("own_upto")
    history = F.col("past_upto")
    bound = F.greatest(
        _cdf_difference(staged, history - F.col("past")),
        _cdf_difference(staged - F.col("own"), history),
    )
    mixed_bins = bins.filter("varies AND own > 0 AND past > 0")
    return mixed_bins.join(
        max_distances.select(*_DRIFT_KEY, "distance"), _DRIFT_KEY
    ).filter(bound > F.col("distance"))


def _refine_bins(
    samples: DataFrame, candidate_bins: DataFrame, resolution: int, sub_bin: Column
) -> DataFrame:
    """Split the candidate bins at ``resolution`` by ``sub_bin`` and recompute their counts."""
    binned = samples.withColumn("cell", log_bin(F.col("value"), resolution))
    candidate_values = binned.join(candidate_bins, ["time", "measure", "cell"]).filter(
        _is_in_hour_sample()
    )
    offsets = [
        (F.col(f"{side}_upto") - F.col(side)).alias(f"{side}_before") for side in _SIDES
    ]
    parent_cols = [
        *_DRIFT_KEY,
        "time",
        "own_total",
        "past_total",
        F.col("cell").alias("parent"),
        *offsets,
    ]
    refined_bins = candidate_values.groupBy(*parent_cols, sub_bin.alias("cell")).agg(
        F.count_if("is_own").alias("own"),
        F.count_if(~F.col("is_own")).alias("past"),
        (F.min("value") < F.max("value")).alias("varies"),
    )
    cumulative_window = Window.partitionBy(*_DRIFT_KEY, "parent").orderBy("cell")
    return refined_bins.withColumns(
        {
            f"{side}_upto": F.col(f"{side}_before")
            + F.sum(side).over(cumulative_window)
            for side in _SIDES
        }
    )
