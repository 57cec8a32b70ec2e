"""Executor-side phrase scanning: tokenize text blocks, then find and count candidate phrases."""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.words import mix64

BLOCK_BYTES = 2 << 20

# Phrases never span clause-ending punctuation or line breaks.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t" + _PHRASE_DELIMITERS,
    string.ascii_lowercase.encode() + b" " + b"\n" * len(_PHRASE_DELIMITERS),
)
_SPACE, _NEWLINE = b" \n"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_blocks(
    texts: Iterable[bytes], overlap: int, block_bytes: int
) -> Iterator[tuple[bytes, int]]:
    """Concatenate and normalize texts, yielding blocks of about ``block_bytes`` with their word counts.

    Within a block, each word is followed by one space, or by one newline at a phrase boundary.
    A block ends with the first ``overlap`` words of the next, which are excluded from its word count.
    """
    data = b"\n".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE)
    for pattern, replacement in (
        (b"  ", b" "),
        (b" \n", b"\n"),
        (b"\n ", b"\n"),
        (b"\n\n", b"\n"),
    ):
        while pattern in data:
            data = data.replace(pattern, replacement)
    word_end_pattern = re.compile(rb"[^ \n]*+[ \n]?")
    overlap_pattern = re.compile(rb"(?:[^ \n]++[ \n]){0,%d}" % overlap)
    start = 1
    while start < len(data):
        end = word_end_pattern.match(data, start + block_bytes).end()
        num_words = data.count(b" ", start, end) + data.count(b"\n", start, end)
        yield data[start : overlap_pattern.match(data, end).end()], num_words
        start = end


@dataclass(frozen=True)
class _TokenizedBlock:
    """A block's alternating words and separators, word hashes, and a mask of words followed by a space."""

    tokens: pa.Array
    hashes: np.ndarray
    goes_on: np.ndarray

    @classmethod
    def split(cls, block: bytes) -> _TokenizedBlock:
        data = np.frombuffer(block, np.uint8)
        ends = np.flatnonzero((data == _SPACE) | (data == _NEWLINE))
        starts = np.append(0, ends[:-1] + 1)
        offsets = pa.py_buffer(np.column_stack([starts, ends]).astype(np.int32))
        tokens = pa.Array.from_buffers(
            pa.binary(), 2 * len(ends) - 1, [None, offsets, pa.py_buffer(block)]
        )
        # Collisions only affect when counting starts, so hash just the length and first and last eight bytes.
        byte_windows = np.ndarray(len(block), "<u8", block + bytes(7), strides=1)
        lengths = (ends - starts).astype(np.uint64)
        excess_bits = 8 * (8 - np.minimum(lengths, 8))
        prefix = byte_windows[starts] << excess_bits
        suffix = byte_windows[np.maximum(ends - 8, starts)] << excess_bits
        return cls(
            tokens,
            _combine_hashes(mix64(prefix) + lengths, suffix),
            data[ends] == _SPACE,
        )

    def phrases(self, starts: np.ndarray, length: int) -> pa.Array:
        words = (self.tokens.take(2 * (starts + offset)) for offset in range(length))
        return pc.binary_join_element_wise(*words, b" ")


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * _HASH_MULTIPLIER + right)


class FrequentPhraseTable:
    """Hash table of the first step at which each phrase is known to be frequent, using one byte per slot.

    Slots are write-once, so all steps agree on when counting started for a phrase.
    Hash collisions only start a count earlier than necessary; they never make it incorrect.
    """

    def __init__(self, max_slots: int):
        self.since = np.zeros(1 << max_slots.bit_length() - 1, np.uint8)

    def __getstate__(self) -> bytes:
        return zlib.compress(self.since, 1)

    def __setstate__(self, state: bytes) -> None:
        self.since = np.frombuffer(zlib.decompress(state), np.uint8)

    def _slots(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (hashes.view(np.int64) ^ seeds) & len(self.since) - 1

    def unset_slots(self, phrases: list[bytes], seeds: np.ndarray) -> np.ndarray:
        """Return the unset slots that the phrases hash to. Each seed identifies a language."""
        block = _TokenizedBlock.split(b"\n".join([*phrases, b""]))
        offsets = np.append(0, np.flatnonzero(~block.goes_on) + 1)
        lengths = np.diff(offsets)
        hashes = block.hashes
        slots_by_length = []
        for length in range(1, lengths.max() + 1):
            length_mask = lengths == length
            slots_by_length.append(
                self._slots(hashes[offsets[:-1][length_mask]], seeds[length_mask])
            )
            hashes = _combine_hashes(hashes[:-1], hashes[1:])
        slots = np.concatenate(slots_by_length)
        return slots[self.since[slots] == 0]

    def tally(
        self, text: bytes, num_words: int, seed: int, max_words: int, earliest: int
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Count the phrases in a block whose counters started at step ``earliest`` or later.

        Single words are counted from step 0, and an n-gram from the step at which both of its
        (n-1)-grams are known to be frequent. Yields phrases, their first steps and their counts.
        """
        block = _TokenizedBlock.split(text)
        starts = np.arange(len(block.hashes))
        hashes = block.hashes
        counted_since = np.zeros(len(starts), np.uint8)
        for length in range(1, max_words + 1):
            if length > 1:
                frequent_since = self.since[self._slots(hashes, np.int64(seed))]
                is_adjacent = (np.diff(starts) == 1) & block.goes_on[starts[:-1]]
                pairs = np.flatnonzero(
                    is_adjacent & (frequent_since[:-1] > 0) & (frequent_since[1:] > 0)
                )
                frequent_since = np.maximum(frequent_since, counted_since)
                counted_since = np.maximum(
                    frequent_since[pairs], frequent_since[pairs + 1]
                )
                starts = starts[pairs]
                hashes = _combine_hashes(hashes[pairs], hashes[pairs + 1])
            active = np.flatnonzero((counted_since >= earliest) & (starts < num_words))
            if len(active):
                phrases = block.phrases(starts[active], length).dictionary_encode()
                phrase_ids = phrases.indices.to_numpy()
                first_steps = np.empty(len(phrases.dictionary), np.int32)
                first_steps[phrase_ids] = counted_since[active]
                yield phrases.dictionary, first_steps, np.bincount(phrase_ids)
