"""Audits of past loads into the stock table and previews of staged loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.times import hour_key
from tickerloom.operators.calendars import build_calendar
from tickerloom.operators.joins import broadcast_if_small
from tickerloom.schema import STOCK_KEY


def _compare_prices(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compare old and new rows, as flagged by ``is_new``, per ticker and ``group_cols``.

    Returns ``old_rows``, ``new_rows`` and ``repriced``, which is true if a price occurs on one side
    only. The sets of prices are compared by grouping, so they are never collected.
    """
    is_new = F.col("is_new")
    return (
        df.groupBy(*group_cols, "ticker", "price")
        .agg(F.count_if(~is_new).alias("old"), F.count_if(is_new).alias("new"))
        .groupBy(*group_cols, "ticker")
        .agg(
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
            F.bool_or((F.col("old") == 0) | (F.col("new") == 0)).alias("repriced"),
        )
    )


def _has_old_and_new_rows() -> Column:
    return (F.col("old_rows") > 0) & (F.col("new_rows") > 0)


def load_preview(stock: DataFrame, staged: DataFrame) -> DataFrame:
    """Report what a load would insert and overwrite for each staged hour.

    ``lost_rows`` counts rows that overwriting the hour would delete but an upsert would keep.
    """
    incoming = staged.select(*STOCK_KEY, "price").dropna(subset=list(STOCK_KEY))
    hours = broadcast_if_small(incoming.select("hour_key").distinct())
    existing = stock.select(*STOCK_KEY, "price").join(hours, "hour_key", "left_semi")
    combined = existing.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    is_matched = _has_old_and_new_rows()
    return (
        _compare_prices(combined, ["hour_key"])
        .groupBy("hour_key")
        .agg(
            F.sum("old_rows").alias("stored_rows"),
            F.sum("new_rows").alias("staged_rows"),
            F.count_if(F.col("old_rows") == 0).alias("new_tickers"),
            F.count_if(is_matched).alias("matched_tickers"),
            F.count_if(is_matched & F.col("repriced")).alias("repriced_tickers"),
            F.sum(F.when(is_matched, F.col("old_rows")).otherwise(0)).alias(
                "overwritten_rows"
            ),
            F.sum(F.when(~is_matched, F.col("old_rows")).otherwise(0)).alias(
                "lost_rows"
            ),
        )
    )


def snapshot_changes(stock: DataFrame) -> DataFrame:
    """Compare consecutive stored snapshots to detect incomplete loads and a stale feed."""
    calendar = build_calendar(stock, "hour_key")
    comparison_sides = F.array(
        F.struct(F.col("step"), F.lit(True).alias("is_new")),
        F.struct((F.col("step") + 1).alias("step"), F.lit(False).alias("is_new")),
    )
    comparison_rows = (
        stock.join(calendar, "hour_key")
        .select("ticker", "price", "last_step", F.inline(comparison_sides))
        .filter(F.col("step").between(1, F.col("last_step")))
    )
    changes = (
        _compare_prices(comparison_rows, ["step"])
        .groupBy("step")
        .agg(
            F.count_if(F.col("old_rows") == 0).alias("added"),
            F.count_if(F.col("new_rows") == 0).alias("dropped"),
            F.count_if(_has_old_and_new_rows() & F.col("repriced")).alias("repriced"),
            F.count_if(~F.col("repriced")).alias("unchanged"),
        )
    )
    return changes.join(calendar, "step").select(
        "hour_key", "previous_hour_key", "added", "dropped", "repriced", "unchanged"
    )


def snapshot_gaps(stock: DataFrame) -> DataFrame:
    """Find consecutive stored hours in which a ticker is missing between two of its snapshots."""
    ticker_window = Window.partitionBy("ticker").orderBy("step")
    return (
        stock.select(*STOCK_KEY)
        .distinct()
        .join(build_calendar(stock, "hour_key"), "hour_key")
        .select(
            "ticker",
            F.lag("next_hour_key").over(ticker_window).alias("first_missing"),
            F.col("previous_hour_key").alias("last_missing"),
            (F.col("step") - F.lag("step").over(ticker_window) - 1).alias(
                "missing_hours"
            ),
        )
        .filter("missing_hours > 0")
    )


def batch_audit(stock: DataFrame) -> DataFrame:
    """Summarize each hour and batch to detect duplicate loads, reused batch IDs and late loads."""
    batch_stats = (
        stock.groupBy(*stock.columns)
        .count()
        .groupBy("hour_key", "batch_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.count_distinct("ticker").alias("tickers"),
            F.min("insertion_date").alias("first_insert"),
            F.max("insertion_date").alias("last_insert"),
        )
    )
    hours_per_batch = F.count("*").over(Window.partitionBy("batch_id"))
    is_late = hour_key(F.col("last_insert")) > F.col("hour_key")
    return batch_stats.withColumns(
        {
            "batches_in_hour": F.count("batch_id").over(Window.partitionBy("hour_key")),
            "hours_of_batch": F.when(F.col("batch_id").isNotNull(), hours_per_batch),
            "late": F.coalesce(is_late, F.lit(False)),
        }
    )
