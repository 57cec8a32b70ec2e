"""Profile a long history incrementally using stored hourly summaries."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import keep_matching_keys
from tickerloom.operators.profile import (
    QUARTILES,
    measure_values,
    merge_summaries,
    profile_from_summary,
    summarize,
)
from tickerloom.operators.quantiles import deciding_bins, log_bin
from tickerloom.schema import MEASURES
from tickerloom.sinks.store import QuoteStore
from tickerloom.sinks.table import partition_values
from tickerloom.workspace import materialize, scratch_scope

# Length of the hour key prefix that identifies each period.
PERIOD_PREFIX_LENGTHS = {"year": 4, "month": 7, "day": 10}
# Bins cached on each side of a quartile's bin, so the quartile can drift 9% without a cache miss.
NEIGHBOUR_BINS = 2

_BIN_KEY = ["hour_key", "measure", "bin"]


def refresh_summaries(store: QuoteStore) -> list[str]:
    """Recompute summaries for stock hours that changed since the last refresh and return their keys.

    Each summary is versioned by its source file names, so changes from any load are detected and
    unchanged hours are not rescanned.
    """
    store.stock.ensure()
    current = store.stock.versions()
    recorded = dict(
        store.hour_summaries.read().select("hour_key", "version").distinct().collect()
    )
    if stale_hours := sorted(
        hour for hour in current | recorded if current.get(hour) != recorded.get(hour)
    ):
        versions = pa.table(
            {
                "hour_key": stale_hours,
                "version": [current.get(hour, "") for hour in stale_hours],
            }
        )
        summaries = summarize(store.stock.read(stale_hours), ["hour_key"])
        versioned_summaries = summaries.join(
            store.spark.createDataFrame(versions), "hour_key"
        )
        # Invalidate cached values first, so an interruption cannot leave stale values with a new summary.
        store.hour_values.clear(stale_hours)
        store.hour_summaries.replace(versioned_summaries, stale_hours)
    return stale_hours


def profile_history(
    store: QuoteStore,
    period: str | None = None,
    since: str = "",
    before: str | None = None,
) -> DataFrame:
    """Profile the hours in ``[since, before)``, either overall or grouped by ``period``.

    Counts, means, deviations and min/max values come from the summaries alone. The summaries also
    locate each quartile to within a few percent, and each hour's values in that range are cached in
    the store. Quartiles are therefore exact, and an unchanged hour is rescanned only if a quartile
    moves outside the cached range.
    """
    refresh_summaries(store)
    hour = F.col("hour_key")
    in_range = (hour >= since) if before is None else (hour >= since) & (hour < before)
    group_cols = (
        {period: F.substring(hour, 1, PERIOD_PREFIX_LENGTHS[period])} if period else {}
    )
    hourly = store.hour_summaries.read().filter(in_range).withColumns(group_cols)
    summary = materialize(merge_summaries(hourly, list(group_cols)), "summary")
    with scratch_scope(store.spark):
        _cache_quantile_bins(store, hourly, summary, [*group_cols, "measure"])
    cached_values = store.hour_values.read().filter(in_range).withColumns(group_cols)
    return profile_from_summary(summary, cached_values, list(group_cols))


def _cache_quantile_bins(
    store: QuoteStore, hourly: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> None:
    """Rescan hours with a missing or incomplete quartile bin, and cache that bin and its neighbours.

    Previously cached bins are retained, so profiling by a different period does not evict them.
    """
    quartile_bins = materialize(
        deciding_bins(summary.filter("size > 0"), keys, QUARTILES), "bins"
    )
    cached = store.hour_values.read().groupBy(*_BIN_KEY).agg(F.count("*").alias("size"))
    missing = hourly.join(quartile_bins, [*keys, "bin"], "left_semi").join(
        cached, [*_BIN_KEY, "size"], "left_anti"
    )
    if not (hours := partition_values(missing, "hour_key")):
        return
    bin_range = F.explode(
        F.sequence(F.col("bin") - NEIGHBOUR_BINS, F.col("bin") + NEIGHBOUR_BINS)
    )
    nearby_bins = hourly.join(
        quartile_bins.withColumn("bin", bin_range), [*keys, "bin"], "left_semi"
    )
    bins_to_cache = (
        nearby_bins.select(*_BIN_KEY)
        .union(cached.select(*_BIN_KEY))
        .filter(F.col("hour_key").isin(hours))
    )
    values = measure_values(store.stock.read(hours), ["hour_key"], MEASURES).dropna(
        subset="value"
    )
    binned = values.withColumn("bin", log_bin(F.col("value")))
    store.hour_values.replace(
        keep_matching_keys(binned, bins_to_cache, _BIN_KEY), hours
    )
