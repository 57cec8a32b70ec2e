"""Broadcast and salted join helpers for small tables and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tickerloom.workspace import materialize

BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 32 << 20
NUM_SALTS = 256


def materialize_and_check_size(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS
) -> tuple[DataFrame, bool]:
    """Materialize ``df`` to shared storage and check whether it is small enough to broadcast."""
    materialized = materialize(df, "lookup")
    return materialized, _is_broadcastable(materialized, max_rows)


def _is_broadcastable(df: DataFrame, max_rows: int) -> bool:
    row_bytes = sum(
        (_estimate_field_bytes(field) for field in df.schema), F.lit(0).cast("long")
    )
    row_count, total_bytes = df.agg(F.count("*"), F.sum(row_bytes)).collect()[0]
    return row_count <= max_rows and (total_bytes or 0) <= BROADCAST_MAX_BYTES


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return 8 + F.coalesce(F.octet_length(field.name), F.lit(0))
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return 8 + F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return F.lit(8)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Eagerly materialize ``df`` and add a broadcast hint if it is small enough.

    Intended for calendars, run lists and other aggregates whose size the optimizer overestimates.
    Without the hint, the other side is shuffled on a few keys before Spark knows the actual size.
    A large ``df`` becomes a plain scan, which lets AQE split skewed partitions in the shuffle join.
    """
    materialized, is_small = materialize_and_check_size(df, max_rows)
    return F.broadcast(materialized) if is_small else materialized


def broadcast_materialized_if_small(df: DataFrame) -> DataFrame:
    """Like ``broadcast_if_small``, but skips the copy for already materialized or literal data."""
    return F.broadcast(df) if _is_broadcastable(df, BROADCAST_MAX_ROWS) else df


def with_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add a ``salt`` column that distributes each key's rows across partitions."""
    return rows.withColumn("salt", F.pmod(F.xxhash64(*spread_by), F.lit(NUM_SALTS)))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Perform a salted join of possibly skewed ``rows`` to a ``lookup`` with few rows per key.

    ``spread_by`` names columns that vary within a join key. Lookup rows are replicated only for the
    salts that occur with their key, so rare keys add no overhead. ``rows`` is scanned twice.
    """
    rows = with_salt(rows, spread_by)
    salted_lookup = rows.select(*keys, "salt").distinct().join(lookup, list(keys))
    return rows.join(salted_lookup, [*keys, "salt"], how).drop("salt")


def drop_matching_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove every row of ``existing`` whose key occurs in ``batch``, including duplicates."""
    return _filter_by_keys(existing, batch, keys, "left_anti")


def keep_matching_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose key occurs in ``batch``; the complement of ``drop_matching_keys``."""
    return _filter_by_keys(existing, batch, keys, "left_semi")


def _filter_by_keys(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Filter with an unsalted join, because duplicate rows would all hash to the same salt."""
    batch_keys = broadcast_if_small(batch.select(*keys).distinct())
    return rows.join(batch_keys, list(keys), how).select(*rows.columns)
