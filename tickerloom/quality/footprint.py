"""Upsert cost estimation for a table partitioned by hour and ticker range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import keep_matching_keys
from tickerloom.schema import STOCK_KEY
from tickerloom.sinks.ranges import KeyRanges


def upsert_footprint(
    updates: DataFrame, stock: DataFrame, ranges: KeyRanges
) -> DataFrame:
    """Report the impact of upserting ``updates`` into ``stock``, per affected hour and key range.

    ``action`` is 'rewrite' if any stored row is replaced, 'append' if rows are only added, and
    'none' otherwise. This is a dry run, useful for choosing key ranges before creating a table.
    """
    stored = keep_matching_keys(stock.select(*STOCK_KEY), updates, ["hour_key"])
    combined = stored.withColumn("is_new", F.lit(False)).union(
        updates.select(*STOCK_KEY, F.lit(True))
    )
    key_counts = combined.groupBy(*STOCK_KEY).agg(
        F.count_if(~F.col("is_new")).alias("stored"), F.count_if("is_new").alias("new")
    )
    action = F.when(F.col("replaced_rows") > 0, "rewrite").when(
        F.col("new_rows") > 0, "append"
    )
    return (
        key_counts.groupBy("hour_key", ranges.number().alias("key_range"))
        .agg(
            F.min("ticker").alias("first_ticker"),
            F.max("ticker").alias("last_ticker"),
            F.sum("stored").alias("stored_rows"),
            F.sum("new").alias("new_rows"),
            F.sum(F.when(F.col("new") > 0, F.col("stored")).otherwise(0)).alias(
                "replaced_rows"
            ),
        )
        .withColumn("action", action.otherwise("none"))
    )
