"""Audit formatted conversations by parsing them back from the training text alone."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.llm.chat import ChatTemplate

_BATCH_SIZE = 1000
_METRICS_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_faults long"
)


def audit_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute training-text checksums and counts for each conversation from ``format_chats``.

    ``turns_sha256`` covers each turn's role and text, as parsed from the formatted text, with a
    newline after each. ``loss_sha256`` and ``loss_chars`` cover the unescaped text under the loss
    mask. Hashing is order-dependent, so each conversation streams through one task, a batch of
    turns at a time. Conversations with a single chunk (``stretch``) are audited in the partition
    where they were formatted; only the turns of longer ones are shuffled again.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_METRICS_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (
            turn
            for batch in batches
            for start in range(0, len(batch), _BATCH_SIZE)
            for turn in batch.slice(start, _BATCH_SIZE).to_pylist()
        )
        results = (
            {"conv_id": conv_id, **_digest_conversation(conv_turns, template)}
            for conv_id, conv_turns in groupby(turns, itemgetter("conv_id"))
        )
        while rows := list(islice(results, _BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def audit_by(partition_key: str, turns: DataFrame) -> DataFrame:
        partitioned = _build_masked_texts(turns).repartition(partition_key)
        return (
            partitioned.sortWithinPartitions("conv_id", "position")
            .drop("stretch")
            .mapInArrow(audit_partition, schema)
        )

    is_single_chunk = F.col("n_stretches") == 1
    return audit_by("stretch", formatted.where(is_single_chunk)).union(
        audit_by("conv_id", formatted.where(~is_single_chunk))
    )


def _build_masked_texts(formatted: DataFrame) -> DataFrame:
    """Concatenate each turn's segments into its training text and compute the loss mask spans."""
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    return formatted.select(
        "stretch",
        "conv_id",
        "position",
        F.array_join("segments.text", "").alias("text"),
        F.transform(loss_segments, lambda segment: F.length(segment["text"])).alias(
            "loss_lengths"
        ),
        _loss_segment_offsets().alias("loss_starts"),
        "fault",
    )


def _loss_segment_offsets() -> Column:
    """Return each loss segment's offset within its turn, to avoid shuffling the text twice."""

    def start_offset(segment: Column, index: Column) -> Column:
        prefix = F.array_join(F.slice("segments.text", 1, index), "")
        return F.when(segment["loss"], F.length(prefix))

    return F.array_compact(F.transform("segments", start_offset))


def _digest_conversation(turns: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_faults"), 0)
    for turn in turns:
        for role, text in template.parse(turn["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for start, length in zip(turn["loss_starts"], turn["loss_lengths"]):
            loss_text = template.unescape(turn["text"][start : start + length])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(turn["text"])
        counts["n_faults"] += turn["fault"] is not None
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
