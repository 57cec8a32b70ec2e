"""Route small records between a job's partitions, batching them to reduce shuffled rows.

In a direct all-to-all exchange, the message count grows quadratically with the partition count,
until each message holds a single record. To avoid this, partitions are grouped when there are many.
Each partition writes one message per group, and a relay for each pair of groups repacks them into
one message per receiver. The group count is bounded, so the message count grows linearly. The
trade-off is that records are shuffled twice, each with a ``lane``: the receiver's index within its
group before the relay, and the sender's after it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "target long, source long, records binary, lanes binary"
FAN_OUT = 4096
# A second shuffle is only worth its cost if it combines at least this many messages into one.
_MIN_GROUP_SIZE = 16


@dataclass(frozen=True)
class Router:
    """Routes messages between ``parts`` zero-indexed partitions, in groups of size ``width``."""

    parts: int
    width: int

    @classmethod
    def of(cls, num_partitions: int, fan_out: int = FAN_OUT) -> Router:
        """Create a router with at most ``fan_out`` groups, or a direct one if they would be too small."""
        group_size = math.ceil(num_partitions / fan_out)
        return cls(num_partitions, group_size if group_size >= _MIN_GROUP_SIZE else 1)

    def send(self, source: int, targets: np.ndarray, records: np.ndarray) -> pa.Table:
        """Pack one partition's records into messages. ``targets`` holds each record's destination."""
        return self._pack(source, *np.divmod(targets, self.width), records)

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Route messages through the relays, after which ``target`` is the destination partition."""
        if self.width == 1:
            return messages
        with_sender_group = messages.withColumn(
            "senders", F.expr(f"source div {self.width:d}")
        )
        return with_sender_group.groupBy("target", "senders").applyInArrow(
            lambda group: self._relay(group), MESSAGE_SCHEMA
        )

    def receive(
        self, messages: pa.Table, dtype: DTypeLike
    ) -> tuple[np.ndarray, np.ndarray]:
        """Unpack delivered messages into records and each record's source partition."""
        records, sources = _unpack_messages(messages, "records", dtype)
        if self.width > 1:
            sources = sources * self.width + _concat_buffers(
                messages["lanes"], self._lane_type
            )
        return records, sources

    @property
    def _lane_type(self) -> np.dtype:
        return np.min_scalar_type(self.width - 1)

    def _relay(self, messages: pa.Table) -> pa.Table:
        lanes, sources = _unpack_messages(messages, "lanes", self._lane_type)
        records = _concat_buffers(messages["records"], np.uint8).reshape(len(lanes), -1)
        targets = messages["target"][0].as_py() * self.width + lanes.astype(np.int64)
        return self._pack(
            messages["senders"][0].as_py(), targets, sources % self.width, records
        )

    def _pack(
        self, source: int, targets: np.ndarray, lanes: np.ndarray, records: np.ndarray
    ) -> pa.Table:
        order = np.argsort(
            targets.astype(np.min_scalar_type(self.parts)), kind="stable"
        )
        targets = targets[order].astype(np.int64)
        starts = np.flatnonzero(np.diff(targets, prepend=-1))

        def serialize_by_target(values: np.ndarray) -> pa.Array:
            payloads = np.split(values.take(order, axis=0), starts)[1:]
            return pa.array([payload.tobytes() for payload in payloads], pa.binary())

        null_lanes = pa.nulls(len(starts), pa.binary())
        return pa.table(
            {
                "target": targets[starts],
                "source": np.full(len(starts), source, np.int64),
                "records": serialize_by_target(records),
                "lanes": (
                    serialize_by_target(lanes.astype(self._lane_type))
                    if self.width > 1
                    else null_lanes
                ),
            }
        )


def _concat_buffers(buffers: pa.ChunkedArray, dtype: DTypeLike) -> np.ndarray:
    return np.frombuffer(b"".join(buffers.to_numpy()), dtype)


def _unpack_messages(
    messages: pa.Table, col_name: str, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed column's concatenated values and the ``source`` of each value's message."""
    sizes = pc.binary_length(messages[col_name]).to_numpy() // np.dtype(dtype).itemsize
    return _concat_buffers(messages[col_name], dtype), np.repeat(
        messages["source"].to_numpy(), sizes
    )
