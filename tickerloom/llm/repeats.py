"""Remove duplicate passages from a corpus, using fixed-block anchors to find them.

When a text is split into blocks of half a window, every window contains a complete block. Only
these blocks are indexed, and block-sized rolling windows probe the index, so both occurrences of a
duplicate hit the same anchor. Each hit is then extended in both directions to the full windows that
contain it, and matching extensions are merged into maximal repeats. Extensions are grouped by a
127-bit fingerprint instead of compared pairwise, so a passage that occurs n times costs O(n).

Texts are partitioned into chunks once. After that, only packed hashes (four bytes per word) are
shuffled between chunks and hash buckets. A chunk sends each hash at most twice, so very common
passages cause no bucket skew, and chunk and bucket sizes stay constant at any scale. A ``Router``
keeps the message count linear in the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom.llm.columns import column, get_shuffle_partitions, text_or_empty
from tickerloom.llm.routing import FAN_OUT, MESSAGE_SCHEMA, Router
from tickerloom.llm.words import (
    TokenizedTexts,
    expand_ranges,
    to_list_array,
    prefix_sums,
    split_words,
    window_hashes,
)

_ROW_BYTES = 50
# A real fingerprint's first half is odd. A first half of 0 marks a run of confirmed duplicate
# windows beginning at ``start``, with the run length in the second half.
_EXTENSION_DTYPE = np.dtype([("fingerprint", np.uint64, 2), ("start", np.uint32)])
_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"
_HIGH_BITS_SHIFT = np.uint64(32)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    *,
    chunk_bytes: int = 4 << 20,
    fan_out: int = FAN_OUT,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. Occurrences may be in
    the same document and may overlap, and all are removed. Returns one row per input row:
    ``doc_id``, the remaining words joined by spaces as ``text``, ``n_words``, ``n_removed``, and
    the removed ``spans`` as end-exclusive word offsets. Other columns are ignored.

    A null text has no words, and a text shorter than the window loses none. Duplicate rows count as
    repeats of each other. A task holds about ``chunk_bytes`` of text, or one longer document.
    ``fan_out`` bounds the number of messages it sends; see ``Router.of``.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts_df = docs.select(
        column(docs, doc_id).alias("doc_id"), text_or_empty(docs, text).alias("text")
    )
    total_bytes = (
        texts_df.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        math.ceil(total_bytes / chunk_bytes), get_shuffle_partitions(texts_df)
    )
    router = Router.of(num_partitions, fan_out)
    finder = _RepeatFinder(window, router)
    chunk_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_partitions)).alias(
        "chunk"
    )

    def apply_to_chunks(
        replies: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to each chunk and its replies. All passes reuse one shuffle of the texts."""
        chunks = texts_df.select(chunk_id, "doc_id", "text").groupBy("chunk")
        return chunks.cogroup(router.deliver(replies).groupBy("target")).applyInArrow(
            lambda texts, chunk_replies: func(texts, chunk_replies), schema
        )

    def apply_to_buckets(messages: DataFrame, func: Callable) -> DataFrame:
        return (
            router.deliver(messages)
            .groupBy("target")
            .applyInArrow(lambda bucket: func(bucket), MESSAGE_SCHEMA)
        )

    chunks = texts_df.select(chunk_id, "doc_id", "text").groupBy("chunk")
    hits = apply_to_buckets(
        chunks.applyInArrow(lambda texts: finder.probe(texts), MESSAGE_SCHEMA),
        finder.match_anchors,
    )
    repeats = apply_to_buckets(
        apply_to_chunks(hits, finder.extend, MESSAGE_SCHEMA), finder.match_extensions
    )
    schema = StructType(
        [texts_df.schema["doc_id"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return apply_to_chunks(repeats, finder.cut, schema)


@dataclass(frozen=True)
class _RepeatFinder:
    """The three per-chunk and two per-bucket passes. Positions are word offsets within a chunk."""

    window: int
    router: Router

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probe(self, chunk: pa.Table) -> pa.Table:
        """Send rolling-window keys to their buckets. Only aligned blocks keep the low bit set."""
        words = _tokenize_chunk(chunk)[1]
        starts, keys = self._rolling_keys(words, words.hashes())
        is_aligned = (starts - words.bounds[words.owners()[starts]]) % self.block == 0
        keys = np.sort(keys - ~is_aligned)
        keys = np.append(keys[:-2][(keys[:-2] | 1) != (keys[2:] | 1)], keys[-2:])
        return self.router.send(
            chunk["chunk"][0].as_py(), keys >> _HIGH_BITS_SHIFT, keys.astype(np.uint32)
        )

    def match_anchors(self, bucket: pa.Table) -> pa.Table:
        """Reply to each chunk with its probe keys that match a block occurring more than once."""
        probes, senders = self.router.receive(bucket, np.uint32)
        sorted_probes, keys = np.sort(probes), probes | 1
        is_hit = _is_in(
            keys, sorted_probes[1:][sorted_probes[1:] == (sorted_probes[:-1] | 1)]
        )
        return self.router.send(
            bucket["target"][0].as_py(), senders[is_hit], keys[is_hit]
        )

    def extend(self, chunk: pa.Table, replies: pa.Table) -> pa.Table:
        """Send the fingerprint of each full window containing a hit to its bucket.

        Windows that repeat within the chunk are already confirmed duplicates. Their fingerprint is
        sent once, and their start offsets are run-length encoded and routed back via one bucket.
        """
        words = _tokenize_chunk(chunk)[1]
        chunk_id = chunk["chunk"][0].as_py()
        hashes = words.hashes()
        hit_hashes, buckets = self.router.receive(replies, np.uint32)
        hit_keys = buckets.astype(np.uint64) << _HIGH_BITS_SHIFT | hit_hashes
        starts, keys = self._rolling_keys(words, hashes)
        is_hit = np.zeros(len(hashes), bool)
        is_hit[starts] = _is_in(keys, hit_keys)

        hits_before = prefix_sums(is_hit)
        starts = np.flatnonzero(words.room() >= self.window)
        starts = starts[
            hits_before[starts + self.window - self.block + 1] > hits_before[starts]
        ]
        first_half, second_half = (
            window_hashes(h, self.window)[starts]
            for h in (hashes, words.hashes(seed=1))
        )
        fingerprints = np.column_stack([first_half | 1, second_half])
        is_first, is_duplicate = _mark_duplicate_fingerprints(fingerprints)

        extensions = np.empty(is_first.sum(), _EXTENSION_DTYPE)
        local_runs = _encode_runs(starts[is_duplicate])
        extensions["fingerprint"], extensions["start"] = (
            fingerprints[is_first],
            starts[is_first],
        )
        buckets = np.append(
            second_half[is_first] % self.router.parts,
            np.full(len(local_runs), chunk_id, np.uint64),
        )
        return self.router.send(
            chunk_id, buckets, np.concatenate([extensions, local_runs])
        )

    def match_extensions(self, bucket: pa.Table) -> pa.Table:
        """Reply to each chunk with the start offsets of its duplicate windows."""
        extensions, senders = self.router.receive(bucket, _EXTENSION_DTYPE)
        fingerprints = np.ascontiguousarray(extensions["fingerprint"])
        counts = np.where(
            fingerprints[:, 0] == 0,
            fingerprints[:, 1],
            _mark_duplicate_fingerprints(fingerprints)[1],
        ).astype(np.int64)
        starts = expand_ranges(extensions["start"], counts).astype(np.uint32)
        return self.router.send(
            bucket["target"][0].as_py(), np.repeat(senders, counts), starts
        )

    def cut(self, chunk: pa.Table, replies: pa.Table) -> pa.Table:
        """Merge duplicate windows into spans and return the texts with those spans removed."""
        doc_ids, words = _tokenize_chunk(chunk)
        starts = np.unique(self.router.receive(replies, np.uint32)[0]).astype(np.int64)
        coverage_deltas = np.zeros(len(words.codes) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self.window] -= 1
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0

        retained_offsets = prefix_sums(~is_removed)[words.bounds]
        retained_words = to_list_array(
            retained_offsets, words.vocabulary.take(words.codes[~is_removed])
        )
        return pa.table(
            {
                "doc_id": doc_ids,
                "text": pc.binary_join(
                    retained_words, pa.scalar(" ", words.vocabulary.type)
                ),
                "n_words": words.counts(),
                "n_removed": words.counts() - np.diff(retained_offsets),
                "spans": _build_removed_spans(words, is_removed),
            }
        )

    def _rolling_keys(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each block-sized window's start and key: bucket ID, 31 hash bits and a set low bit.

        A bucket indexes about 10,000 blocks, so collisions are rare, and extension filters them out.
        """
        starts = np.flatnonzero(words.room() >= self.block)
        rolling_hashes = window_hashes(hashes, self.block)[starts]
        return (
            starts,
            (rolling_hashes >> _HIGH_BITS_SHIFT) % self.router.parts << _HIGH_BITS_SHIFT
            | rolling_hashes.astype(np.uint32)
            | 1,
        )


def _tokenize_chunk(chunk: pa.Table) -> tuple[pa.ChunkedArray, TokenizedTexts]:
    """Sort and tokenize a chunk's texts, so that word offsets are the same in every pass."""
    sorted_chunk = chunk.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return sorted_chunk["doc_id"], split_words(sorted_chunk["text"].combine_chunks())


def _encode_runs(starts: np.ndarray) -> np.ndarray:
    """Run-length encode the ascending starts of confirmed duplicate windows, one extension per run."""
    run_offsets = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
    runs = np.zeros(len(run_offsets), _EXTENSION_DTYPE)
    runs["fingerprint"][:, 1], runs["start"] = (
        np.diff(run_offsets, append=len(starts)),
        starts[run_offsets],
    )
    return runs


def _mark_duplicate_fingerprints(
    fingerprints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for each fingerprint's first occurrence and for all occurrences of duplicates."""
    order = np.lexsort(fingerprints.T)
    equals_previous = (fingerprints[order[1:]] == fingerprints[order[:-1]]).all(axis=1)
    is_first = np.ones(len(fingerprints), bool)
    is_duplicate = np.zeros(len(fingerprints), bool)
    is_first[order[1:][equals_previous]] = False
    is_duplicate[order[1:][equals_previous]] = is_duplicate[
        order[:-1][equals_previous]
    ] = True
    return is_first, is_duplicate


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _build_removed_spans(words: TokenizedTexts, is_removed: np.ndarray) -> pa.ListArray:
    """Return the spans of consecutive removed words in each text."""
    is_last_word = words.room() == 1
    starts = np.flatnonzero(
        is_removed & (np.roll(is_last_word, 1) | ~np.roll(is_removed, 1))
    )
    ends = np.flatnonzero(is_removed & (is_last_word | ~np.roll(is_removed, -1))) + 1
    text_offsets = words.bounds[words.owners()[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    return to_list_array(np.searchsorted(starts, words.bounds), spans)
