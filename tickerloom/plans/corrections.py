"""Apply corrections by writing only changed rows and retaining the superseded versions.

A plain upsert rewrites every ticker range that contains a matching key, even if the values are
unchanged. In a correction batch, nearly all of an hour's rows are usually unchanged.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.times import timestamp
from tickerloom.operators.changes import (
    INSERT,
    NONE,
    REVISION_KEY,
    UPDATE,
    classify_changes,
)
from tickerloom.operators.joins import keep_matching_keys
from tickerloom.plans.staged import accepted_rows
from tickerloom.schema import STOCK_KEY
from tickerloom.sinks.store import QuoteStore
from tickerloom.workspace import materialize, scratch_scope


def apply_corrections(
    staged: DataFrame, store: QuoteStore, loaded_at: datetime | None = None
) -> dict[str, int]:
    """Upsert new or changed staged rows and return the number of keys per change type.

    Unchanged keys keep their load time and batch ID, and a load with no changes writes nothing.
    An entire hour is rejected if any of its rows violates a constraint. Superseded rows are saved
    to ``store.revisions`` before the table is updated, so an interrupted load loses no history and
    is safe to rerun. ``loaded_at`` defaults to now and must be later than the previous load's.
    """
    loaded_at = loaded_at or datetime.now(timezone.utc)
    valid_rows, _ = accepted_rows(staged.drop("insertion_date"), loaded_at)
    store.stock.ensure_for(valid_rows)
    with scratch_scope(store.spark):
        stored = store.stock.read_near(valid_rows)
        changes = materialize(
            classify_changes(valid_rows, stored).select(*STOCK_KEY, "change"), "changes"
        )
        counts = {INSERT: 0, UPDATE: 0, NONE: 0} | dict(
            changes.groupBy("change").count().collect()
        )
        changed_keys = changes.filter(F.col("change") != NONE)
        if counts[UPDATE]:
            superseded = keep_matching_keys(stored, changed_keys, STOCK_KEY)
            superseded = superseded.withColumn("superseded_at", timestamp(loaded_at))
            store.revisions.upsert(materialize(superseded, "former"), REVISION_KEY)
        if counts[UPDATE] or counts[INSERT]:
            store.stock.upsert_by_key(
                materialize(
                    keep_matching_keys(valid_rows, changed_keys, STOCK_KEY), "rows"
                )
            )
    return counts


def read_row_versions(store: QuoteStore) -> DataFrame:
    """Return all current and superseded rows. ``superseded_at`` is null for current rows."""
    return store.stock.read().unionByName(
        store.revisions.read(), allowMissingColumns=True
    )
