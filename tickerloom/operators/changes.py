"""Change detection between incoming and stored rows, and point-in-time snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.times import timestamp
from tickerloom.operators.joins import drop_matching_keys, keep_matching_keys
from tickerloom.schema import STOCK, STOCK_KEY

INSERT, UPDATE, NONE = "insert", "update", "none"
REVISION_KEY = (*STOCK_KEY, "superseded_at")

# The load time and batch id differ on every load, so they are excluded from change detection.
_COMPARED_COLUMNS = sorted(
    set(STOCK.names) - {*STOCK_KEY, "insertion_date", "batch_id"}
)


def classify_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify the ``change`` an upsert would make to ``stored`` for each incoming ticker and hour.

    It is 'insert' for a new key, 'none' if both sides have the same rows with the same counts, and
    'update' otherwise. An update's ``changed_fields`` are those that vary across the added and
    removed rows, so there are none if only one row's duplicate count changes. Null equals null and
    NaN equals NaN. Keys must not be null.

    Both sides are grouped by full row content instead of being joined row to row. This distributes
    a hot key's distinct rows across tasks and aggregates its duplicates before the shuffle.
    """

    def tag_source(df: DataFrame, is_new: bool) -> DataFrame:
        return df.select(*STOCK_KEY, *_COMPARED_COLUMNS, F.lit(is_new).alias("is_new"))

    combined = tag_source(incoming, True).union(
        tag_source(keep_matching_keys(stored, incoming, STOCK_KEY), False)
    )
    versions = combined.groupBy(*STOCK_KEY, *_COMPARED_COLUMNS).agg(
        F.count_if(~F.col("is_new")).alias("stored"), F.count_if("is_new").alias("new")
    )
    is_changed = F.col("stored") != F.col("new")
    fields = F.concat_ws(
        ",",
        *(
            F.when(_has_multiple_values(name, is_changed), name)
            for name in _COMPARED_COLUMNS
        ),
    )
    change = (
        F.when(F.sum("stored") == 0, INSERT)
        .when(F.bool_or(is_changed), UPDATE)
        .otherwise(NONE)
    )
    return versions.groupBy(*STOCK_KEY).agg(
        change.alias("change"),
        F.sum("stored").alias("stored_rows"),
        F.sum("new").alias("new_rows"),
        F.when(change == UPDATE, fields).alias("changed_fields"),
    )


def snapshot_as_of(
    stock: DataFrame, revisions: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the rows loaded at or before ``as_of``, with later corrections rolled back.

    This avoids look-ahead bias from corrected prices in backtests. ``revisions`` holds previous row
    versions with their ``superseded_at`` time. A null load time counts as earlier than any ``as_of``.
    """
    later_revisions = revisions.filter(F.col("superseded_at") > timestamp(as_of))
    first_revision_keys = later_revisions.groupBy(*STOCK_KEY).agg(
        F.min("superseded_at").alias("superseded_at")
    )
    restored = keep_matching_keys(
        later_revisions, first_revision_keys, REVISION_KEY
    ).drop("superseded_at")
    loaded_at = F.col("insertion_date")
    snapshot = drop_matching_keys(stock, first_revision_keys, STOCK_KEY).unionByName(
        restored
    )
    return snapshot.filter(loaded_at.isNull() | (loaded_at <= timestamp(as_of)))


def _has_multiple_values(name: str, condition: Column) -> Column:
    """Build an aggregate that checks whether a column varies across rows matching ``condition``."""
    value = F.when(condition, F.col(name))
    partly_null = (F.count(value) > 0) & (F.count(value) < F.count_if(condition))
    return partly_null | (F.min(value) != F.max(value))
