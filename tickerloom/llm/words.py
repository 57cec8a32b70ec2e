"""Tokenize and hash batches of texts inside tasks, without a per-token Python loop."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Bytes of text processed per chunk. The derived arrays are roughly 30 times as large.
CHUNK_BYTES = 1 << 20

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Non-ASCII punctuation, such as quotation marks and dashes.
_UNICODE_PUNCTUATION = "¡¿«»‹›„“”‚‘’…–—·•、。，！？"
# Odd 64-bit multipliers with well-distributed bits.
_JOIN = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened words of a batch of texts, dictionary-encoded as ``codes`` into a ``vocabulary``.

    Text ``i`` spans the words from ``bounds[i]`` (inclusive) to ``bounds[i + 1]`` (exclusive).
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def room(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.codes))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary, seed)[self.codes]


def split_words(
    texts: pa.Array,
    normalize: Callable[[pa.Array], pa.Array] = lambda vocabulary: vocabulary,
) -> TokenizedTexts:
    """Split on ASCII whitespace, apply ``normalize`` to the vocabulary, and drop empty words."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.values.dictionary_encode()
    vocabulary = normalize(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    is_non_empty = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
    return TokenizedTexts(
        vocabulary,
        codes[is_non_empty],
        prefix_sums(is_non_empty)[word_lists.offsets.to_numpy()],
    )


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split on whitespace and punctuation into lowercase words."""
    texts = pa.concat_arrays([texts])
    _, offsets, data = texts.buffers()
    cleaned_data = pa.py_buffer(
        (data.to_pybytes() if data else b"").translate(_PUNCTUATION_TO_SPACE)
    )
    return split_words(
        pa.Array.from_buffers(texts.type, len(texts), [None, offsets, cleaned_data]),
        lambda vocabulary: pc.utf8_lower(
            pc.utf8_trim(vocabulary, _UNICODE_PUNCTUATION)
        ),
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter(
        (digest(value, seed) for value in encoded), np.uint64, len(encoded)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values starting at each position, in about log2(width) passes.

    The input is zero-padded at the end. Callers must mask windows that cross a text boundary.
    """
    combined = np.append(hashes, np.zeros(width - 1, np.uint64))
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        combined = combined[:-shift] * _JOIN + combined[shift:]
        combined ^= combined >> np.uint64(29)
        current_width += shift
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer, so that every output bit depends on all input bits."""
    mixed = (values ^ (values >> np.uint64(32))) * _FINISH
    return mixed ^ (mixed >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of an integer array, followed by the total."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def pieces(texts: pa.Array) -> list[slice]:
    """Return slices that group whole texts into chunks of about ``CHUNK_BYTES``."""
    byte_offsets = prefix_sums(pc.binary_length(texts).to_numpy())[:-1]
    starts = np.flatnonzero(np.diff(byte_offsets // CHUNK_BYTES, prepend=-1)).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def annotate(
    docs: DataFrame,
    text: str,
    added_schema: str,
    compute_columns: Callable[[pa.Array], list],
) -> DataFrame:
    """Add the columns declared in ``added_schema`` by applying ``compute_columns`` to chunks of texts."""
    fields = StructType.fromDDL(added_schema)
    replaced_names = {name.lower() for name in fields.names}
    passthrough_indices = [
        i for i, name in enumerate(docs.columns) if name.lower() not in replaced_names
    ]
    schema = StructType([*(docs.schema[i] for i in passthrough_indices), *fields])
    text_col_index = [name.lower() for name in docs.columns].index(text.lower())
    output_names = schema.names

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = sanitize_utf8(batch.column(text_col_index))
            for chunk in pieces(texts):
                passthrough_cols = [batch.column(i)[chunk] for i in passthrough_indices]
                yield pa.record_batch(
                    [*passthrough_cols, *compute_columns(texts[chunk])], output_names
                )

    # Use positional column names: Spark resolves a Python UDF's inputs by name, which fails on dots.
    return docs.toDF(*(f"c{i}" for i in range(len(docs.columns)))).mapInArrow(
        annotate_batches, schema
    )


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the replacement character."""
    texts = (
        texts.cast(pa.string()) if pa.types.is_null(texts.type) else texts
    ).fill_null("")
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [value.decode(errors="replace") for value in encoded], texts.type
        )
    return texts


def shingle_hashes(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles, and each text's offsets into them.

    A text with fewer words, including an empty one, is zero-padded to a single shingle.
    """
    pad_lengths = np.maximum(width - words.counts(), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_lengths), 0)
    lengths = words.counts() + pad_lengths
    starts = expand_ranges(prefix_sums(lengths)[:-1], lengths - width + 1)
    return window_hashes(padded, width)[starts], prefix_sums(lengths - width + 1)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate integers. This is much faster than ``np.unique``."""
    sorted_values = np.sort(values, axis=None)
    return np.append(
        sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]
    )
