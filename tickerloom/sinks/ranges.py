"""Range partitioning by a string key within each table partition."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.ordering import with_row_index
from tickerloom.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class KeyRanges:
    """Ranges of ``column``. Range 0 holds values below the first bound; each bound starts the next range."""

    column: str
    bounds: tuple[str, ...]

    def __post_init__(self):
        if list(self.bounds) != sorted(set(self.bounds)):
            raise ValueError("bounds must rise")

    @classmethod
    def covering(cls, rows: DataFrame, column: str, num_ranges: int) -> KeyRanges:
        """Split the distinct keys of ``rows`` into at most ``num_ranges`` evenly sized ranges.

        A hot key (over ``1 / num_ranges`` of the rows) also gets its own range, so updating
        adjacent keys does not rewrite it. Keys added later fall into the existing ranges.
        """
        if num_ranges < 1:
            raise ValueError(f"at least one range is needed, not {num_ranges}")
        with scratch_scope(rows.sparkSession):
            key_counts = (
                rows.dropna(subset=column).groupBy(F.col(column).alias("key")).count()
            )
            key_counts = materialize(key_counts, "keys")
            num_keys, total_rows = key_counts.agg(F.count("*"), F.sum("count")).first()
            if not num_keys:
                return cls(column, ())
            position = F.col("position")
            is_hot = F.col("count") * num_ranges > total_rows
            starts_range = (position > 0) & (
                position % math.ceil(num_keys / num_ranges) == 0
            )
            boundaries_df = with_row_index(key_counts, ["key"]).filter(
                starts_range | is_hot
            )
            boundary_rows = boundaries_df.select("key", is_hot).collect()
        # Appending NUL gives the next string in sort order, so the range holds only the hot key.
        bounds = {key for key, _ in boundary_rows} | {
            f"{key}\0" for key, hot in boundary_rows if hot
        }
        return cls(column, tuple(sorted(bounds)))

    def number(self) -> Column:
        """Return each row's range ID, using a binary search over the bounds."""

        def search(low: int, high: int) -> Column:
            if low == high:
                return F.lit(low)
            middle = (low + high) // 2
            is_below = F.col(self.column) < self.bounds[middle]
            return F.when(is_below, search(low, middle)).otherwise(
                search(middle + 1, high)
            )

        return search(0, len(self.bounds))
