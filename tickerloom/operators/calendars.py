"""Calendar lookup tables built from the hours or days present in a table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators.joins import broadcast_if_small


def build_calendar(df: DataFrame, key: str) -> DataFrame:
    """Build a lookup table of the distinct hour or day keys, to be joined back on ``key``.

    Each row has a zero-based ``step``, the calendar's ``last_step``, and the adjacent keys
    ``previous_<key>`` and ``next_<key>``. A calendar grows only with time, by at most 8,784 rows
    a year, so an unpartitioned window is safe.
    """
    ordered_window = Window.orderBy(key)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    calendar = (
        df.select(key)
        .distinct()
        .select(
            key,
            (F.row_number().over(ordered_window) - 1).cast("bigint").alias("step"),
            (F.count("*").over(full_window) - 1).alias("last_step"),
            F.lag(key).over(ordered_window).alias(f"previous_{key}"),
            F.lead(key).over(ordered_window).alias(f"next_{key}"),
        )
    )
    return broadcast_if_small(calendar)
