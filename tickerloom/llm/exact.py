"""Exact deduplication by Grace hashing (Kitsuregawa et al., 1983).

Records are partitioned into buckets by a hash of their text. A bucket that fits in memory is
deduplicated with an open-addressing hash table that compares full texts, so hash collisions never
cause false merges. A bucket that does not fit is spilled to files in the shared directory and
recursively repartitioned with a different hash until all buckets fit.

Rehashing cannot split the copies of a heavily duplicated text, so an oversized bucket is first
salted, and each salted partition is pre-aggregated to one record per text before spilling. A skewed
bucket that fits but has several times the average record count is handled the same way, to avoid
a straggler task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom.llm.columns import column, get_shuffle_partitions, text_or_empty
from tickerloom.workspace import materialize

# Per-record memory overhead in the hash table, excluding the text.
RECORD_BYTES = 200
# A bucket may always hold this many records, or very long duplicates could never be compared.
MIN_BUCKET_RECORDS = 8
MAX_LEVELS = 12
# A bucket is skewed if its record count exceeds CROWDED_SHARES * max(average count, LEAST_SHARE).
CROWDED_SHARES, LEAST_SHARE = 3, 64


def find_exact_duplicates(
    docs: DataFrame,
    *,
    bucket_bytes: int = 16 << 20,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group identical texts and mark the row with the largest id in each group as kept.

    Returns one row per input row: ``doc_id``, ``text``, ``keep_id`` (the id of the kept row),
    ``group_size`` and ``kept``. Other columns are ignored. Texts are compared byte for byte, with
    null treated as the empty string. Null ids rank last. Duplicate rows are each counted, and exactly
    one row per group is kept. A task holds ``bucket_bytes`` of text at a time, or a few texts
    if they are longer than that.
    """
    id_col = column(docs, doc_id)
    records = docs.select(
        id_col.alias("ref"),
        id_col.alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        text_or_empty(docs, text).alias("text"),
    )
    return _resolve_duplicate_groups(records, bucket_bytes, level=0).withColumnRenamed(
        "ref", "doc_id"
    )


def _resolve_duplicate_groups(
    records: DataFrame, bucket_bytes: int, level: int
) -> DataFrame:
    """Return each record's ``ref`` with its text, its group's aggregates and its ``kept`` flag.

    A record represents ``group_size`` input rows with the same text, whose largest id is ``keep_id``.
    """
    record_size = F.least(
        F.octet_length("text") + RECORD_BYTES, F.lit(bucket_bytes // MIN_BUCKET_RECORDS)
    )
    n_records, total_bytes = (
        value or 0 for value in records.agg(F.count("*"), F.sum(record_size)).first()
    )
    n_buckets = max(
        math.ceil(2 * total_bytes / bucket_bytes), 2 * get_shuffle_partitions(records)
    )
    bucketed = records.withColumn("hash", F.xxhash64("text")).withColumn(
        "bucket", F.pmod(F.xxhash64("hash", F.lit(level)), F.lit(n_buckets))
    )
    schema = _group_schema(records)

    def resolve_in_memory(df: DataFrame) -> DataFrame:
        return _explode_group_members(
            df.groupBy("bucket").applyInArrow(_merge_duplicates, schema)
        )

    if total_bytes <= bucket_bytes or level == MAX_LEVELS:
        return resolve_in_memory(bucketed)
    skew_ratio = F.count("*") / max(n_records / n_buckets, LEAST_SHARE)
    load_factor = F.greatest(
        F.sum(record_size) / bucket_bytes,
        F.when(skew_ratio > CROWDED_SHARES, skew_ratio),
    )
    n_salts = F.ceil(load_factor).alias("pieces")
    oversized = materialize(
        bucketed.groupBy("bucket").agg(n_salts).filter("pieces > 1"), "oversized"
    )
    if oversized.isEmpty():
        return resolve_in_memory(bucketed)

    overflow = bucketed.join(oversized, "bucket")
    overflow = overflow.repartition("bucket", F.pmod(F.xxhash64("ref"), "pieces"))
    pre_aggregated = overflow.sortWithinPartitions("hash").mapInArrow(
        _merge_duplicates_per_batch, schema
    )
    spill = materialize(
        pre_aggregated.withColumn("ref", F.monotonically_increasing_id()), "spill"
    )
    resolved = _resolve_duplicate_groups(spill.drop("members"), bucket_bytes, level + 1)
    regrouped = spill.select("ref", "members").join(resolved, "ref")
    return resolve_in_memory(
        bucketed.join(oversized, "bucket", "left_anti")
    ).unionByName(_explode_group_members(regrouped))


def _group_schema(records: DataFrame) -> StructType:
    projected = records.select(
        F.array("ref").alias("members"), "text", "keep_id", "group_size"
    )
    return projected.withColumn("kept", F.lit(True)).schema.toNullable()


def _explode_group_members(groups: DataFrame) -> DataFrame:
    """Explode groups to one row per member. Only the first, highest-ranked member can be kept."""
    members = groups.select(
        F.posexplode("members").alias("place", "ref"),
        "text",
        "keep_id",
        "group_size",
        "kept",
    )
    return members.withColumn("kept", F.col("kept") & (F.col("place") == 0)).drop(
        "place"
    )


def find_first_occurrences(hashes: list[int], texts: list[bytes]) -> np.ndarray:
    """Return the index of each text's first occurrence, using linear probing at a load factor below 0.5."""
    mask = (1 << (2 * len(texts)).bit_length()) - 1
    slots = [-1] * (mask + 1)
    first_indices = []
    for row, (text_hash, text) in enumerate(zip(hashes, texts)):
        slot = text_hash & mask
        while (stored_row := slots[slot]) >= 0 and (
            hashes[stored_row] != text_hash or texts[stored_row] != text
        ):
            slot = (slot + 1) & mask
        if stored_row < 0:
            slots[slot] = row
        first_indices.append(slots[slot])
    return np.array(first_indices, dtype=np.int64)


def _merge_duplicates(records: pa.Table) -> pa.Table:
    """Merge records with identical text into groups that list their refs by descending ``keep_id``."""
    texts = records["text"].cast(pa.large_binary()).to_numpy().tolist()
    first_indices = find_first_occurrences(records["hash"].to_numpy().tolist(), texts)
    sort_keys = pa.table({"first": first_indices, "keep_id": records["keep_id"]})
    order = pc.sort_indices(
        sort_keys, [("first", "ascending"), ("keep_id", "descending")]
    ).to_numpy()
    starts = np.flatnonzero(np.diff(first_indices[order], prepend=-1))
    offsets = np.append(starts, len(order)).astype(np.int32)
    return pa.table(
        {
            "members": pa.ListArray.from_arrays(
                offsets, records["ref"].take(order).combine_chunks()
            ),
            "text": records["text"].take(order[starts]),
            "keep_id": records["keep_id"].take(order[starts]),
            "group_size": np.add.reduceat(
                records["group_size"].to_numpy()[order], starts
            ),
            "kept": np.ones(len(starts), dtype=bool),
        }
    )


def _merge_duplicates_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _merge_duplicates(pa.Table.from_batches([batch])).to_batches()
