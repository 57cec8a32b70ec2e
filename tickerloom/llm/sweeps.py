"""Scalable running totals and forward fills over a sorted table, using only DataFrame functions.

The input comes from ``sort_into_slices``: evenly sized ranges of the sort order, indexed by
``slice``, with rows numbered by ``serial``. Each slice is processed by its own task, starting from
an aggregate of the preceding slices. Only those aggregates are ever gathered into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _preceding_slices_window(group_cols: Sequence[str] = ()) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_slice_window(group_cols: Sequence[str] = ()) -> WindowSpec:
    window = Window.partitionBy("slice", *group_cols).orderBy("serial")
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_running_total(
    slices: DataFrame, value_col: str, output_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` per ``group_cols``, including the current row."""
    totals = slices.groupBy("slice", *group_cols).agg(F.sum(value_col).alias("total"))
    preceding_total = F.coalesce(
        F.sum("total").over(_preceding_slices_window(group_cols)), F.lit(0)
    )
    offsets = totals.select("slice", *group_cols, preceding_total.alias("total_before"))
    running_total = F.col("total_before") + F.sum(value_col).over(
        _running_slice_window(group_cols)
    )
    return slices.join(offsets, ["slice", *group_cols]).select(
        *slices.columns, running_total.alias(output_col)
    )


def forward_fill(slices: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls in ``columns`` with the last preceding non-null value."""
    last_values = slices.groupBy("slice").agg(
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), F.col("serial"))).alias(name)
            for name in columns
        )
    )
    preceding_values = last_values.select(
        "slice",
        *(
            F.last(name, True).over(_preceding_slices_window()).alias(f"{name}_before")
            for name in columns
        ),
    )
    fill_exprs = {
        name: F.coalesce(
            F.last(name, True).over(_running_slice_window()), f"{name}_before"
        )
        for name in columns
    }
    return (
        slices.join(preceding_values, "slice")
        .withColumns(fill_exprs)
        .select(*slices.columns)
    )
