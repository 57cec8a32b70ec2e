"""Order-dependent operators that do not require a group to fit in a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators.joins import broadcast_if_small
from tickerloom.workspace import materialize


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("arrival_seq",)
) -> DataFrame:
    """Return the first row per key by ``order_by``. See ``last_per_key`` for the sort order."""
    return _one_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``; the other columns break ties.

    Nulls sort first and NaN last, and null keys form a group. Partial aggregation lets each
    task reduce a hot key to one row before the shuffle.
    """
    return _one_per_key(df, keys, order_by, F.max)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("picked")
    )
    return aggregated.select(*keys, "picked.*").select(*df.columns)


def sort_into_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``df``, adding a partition id ``slice`` and a row id ``serial``.

    Range boundaries are sampled, so the result is materialized to keep the ids stable across reads.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = ordered.withColumns(
        {"slice": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
    )
    return materialize(numbered, "slices")


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add a zero-based row index ordered by ``order_by``, which must uniquely identify each row.

    Only one row per partition passes through a single task, to compute the partition offsets.
    """
    partitioned = sort_into_slices(df, order_by)
    preceding_window = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("slice")
        .agg(F.count("*").alias("size"), F.min("serial").alias("first_serial"))
        .select(
            "slice",
            (
                F.coalesce(F.sum("size").over(preceding_window), F.lit(0))
                - F.col("first_serial")
            ).alias("shift"),
        )
    )
    row_index = F.col("serial") + F.col("shift")
    return partitioned.join(broadcast_if_small(offsets), "slice").select(
        *df.columns, row_index.alias(output_col)
    )


def with_lag(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``value_col`` from the key's previous row, like ``lag`` but safe for skewed keys.

    Rows are range-partitioned, so a key can span partitions. The first row of a partition takes its
    value from the last row of the previous one. ``key`` and ``value_col`` must not contain nulls.
    """
    partitioned = sort_into_slices(df, [key, *order_by])
    last_rows = partitioned.groupBy("slice").agg(
        F.max(F.struct("serial", key, value_col)).alias("last_row")
    )
    boundary_rows = last_rows.select(
        "slice", F.lag("last_row").over(Window.orderBy("slice")).alias("carried")
    )
    local_lag = F.lag(value_col).over(
        Window.partitionBy("slice", key).orderBy("serial")
    )
    boundary_lag = F.when(
        F.col("carried")[key] == F.col(key), F.col("carried")[value_col]
    )
    return partitioned.join(broadcast_if_small(boundary_rows), "slice").select(
        *df.columns, F.coalesce(local_lag, boundary_lag).alias(output_col)
    )
