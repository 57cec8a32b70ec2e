"""Approximate cumulative distinct counts from daily HyperLogLog sketches instead of raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tickerloom.functions.times import day_key
from tickerloom.schema import BIGINT, TEXT, columns
from tickerloom.sinks.table import PartitionedTable

# 2**14 registers use 16 KB and give a typical relative error of 0.8%.
SKETCH_PRECISION = 14

DAILY_SUMMARY_SCHEMA = columns(
    day_key=TEXT, row_count=BIGINT, tickers=BinaryType(), trades=BinaryType()
)


def open_summary_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the table of daily summaries."""
    return PartitionedTable(spark, path, DAILY_SUMMARY_SCHEMA, "day_key")


def summarize_days(stock: DataFrame, summary_table: PartitionedTable) -> None:
    """Overwrite the summary partition for each day in ``stock``, which must contain complete days.

    Other partitions are preserved, so a nightly run only needs to read the days that changed.
    """
    has_trade = F.col("last_trade_time").isNotNull()
    trade_hash = F.when(has_trade, F.xxhash64("ticker", "last_trade_time"))
    summary_table.replace(
        stock.groupBy(day_key().alias("day_key")).agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("ticker"), SKETCH_PRECISION).alias("tickers"),
            F.hll_sketch_agg(trade_hash, SKETCH_PRECISION).alias("trades"),
        )
    )


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct tickers and trades by merging the daily sketches."""
    cumulative_window = Window.orderBy("day_key").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sketch_cols = ("tickers", "trades")
    return summaries.select(
        "day_key",
        "row_count",
        *(F.hll_sketch_estimate(name).alias(name) for name in sketch_cols),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in sketch_cols
        ),
    )
