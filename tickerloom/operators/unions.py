"""Union DataFrames by position or by name. Both preserve duplicate rows (UNION ALL)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_position(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by position, using the first one's column names. Column counts must match."""
    column_counts = [len(df.columns) for df in dfs]
    if len(set(column_counts)) != 1:
        raise ValueError(
            f"need one or more inputs of equal width, got widths {column_counts}"
        )
    return reduce(DataFrame.union, dfs)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    if not dfs:
        raise ValueError("need one or more inputs")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def price_points(stock: DataFrame) -> DataFrame:
    """Union last trades and previous closes into one DataFrame of price observations."""
    trades = stock.select(
        "ticker",
        "hour_key",
        F.lit("trade").alias("kind"),
        F.col("last_trade_time").alias("price_time"),
        "price",
    )
    closes = stock.select(
        "ticker",
        "hour_key",
        F.lit("previous_close"),
        "previous_close_price_time",
        "previous_close_price",
    )
    return union_by_position([trades, closes])


def union_stored_and_staged(stock: DataFrame, staged: DataFrame) -> DataFrame:
    """Union stored and staged rows, recording each row's source in ``origin``."""
    return union_by_name(
        [
            stock.withColumn("origin", F.lit("stored")),
            staged.withColumn("origin", F.lit("staged")),
        ]
    )
