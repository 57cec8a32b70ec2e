"""Parallel splitting of files that each contain one large JSON array into many small arrays.

A task that starts mid-file does not know its nesting depth or whether it is inside a string. It
therefore scans each block of its byte range for both string states, recording the net depth change
and the offsets of the outermost commas. Prefix sums over these summaries resolve each block's actual
initial state, which identifies the commas between top-level elements. Each block is split at the
first and last of these. Only the boundary fragments, one element per block, are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType
from pyspark.sql.pandas.types import to_arrow_schema

from tickerloom.operators.joins import broadcast_if_small
from tickerloom.schema import BIGINT, INT, TEXT, columns
from tickerloom.workspace import materialize

# The record separator for JSON text sequences (RFC 7464); it never appears in valid JSON.
SEPARATOR = "\x1e"
BLOCK_BYTES = 256 << 10

# A block's net depth change, minimum comma depth, and first and last comma offsets at that depth.
_PARSE_STATE_SCHEMA = columns(shift=BIGINT, level=BIGINT, first=INT, last=INT)
_BLOCK_SCHEMA = columns(
    file=TEXT,
    start=BIGINT,
    serial=BIGINT,
    data=BinaryType(),
    quotes=BIGINT,
    views=ArrayType(_PARSE_STATE_SCHEMA),
)
_BLOCK_KEY = ["file", "start", "serial"]
_DEPTH_DELTAS = np.array([(code in b"[{") - (code in b"]}") for code in range(256)])
_IS_STRUCTURAL_CHAR = np.array([code in b'[]{},"' for code in range(256)])


def split_json_arrays(
    spark: SparkSession,
    path: str,
    min_file_bytes: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Split the UTF-8 JSON array files at ``path`` into smaller arrays, returned in a ``value`` column.

    Files are read once and may span any number of lines. Files under ``min_file_bytes`` are not
    split. Raises ``ValueError`` if a larger file has an unterminated string or unbalanced brackets;
    all other validation is left to the JSON parser.
    """
    is_large = F.col("_metadata.file_size") >= min_file_bytes
    # Hadoop's line reader can split a file into byte ranges on any delimiter.
    records = spark.read.text(path, lineSep="}").where(is_large)
    records_with_metadata = records.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").cast("binary"),
    )
    scanned = records_with_metadata.mapInArrow(
        lambda batches: _assemble_blocks(batches, block_bytes), _BLOCK_SCHEMA
    )
    blocks = materialize(scanned, "blocks", long_rows=True)
    split_points = materialize(_cuts(blocks.drop("data")), "cuts")
    if malformed := split_points.where("NOT closes").first():
        raise ValueError(f"{malformed.file} does not hold a whole JSON array")

    blocks_with_splits = blocks.join(broadcast_if_small(split_points), _BLOCK_KEY)
    small_files = spark.read.text(path, wholetext=True).where(~is_large)
    inner_arrays = blocks_with_splits.where("first < last").select(
        _slice_json_array(F.col("first") + 1, F.col("last"))
    )
    return small_files.union(inner_arrays).union(
        _merge_boundary_fragments(blocks_with_splits)
    )


def _assemble_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate the records of each byte range into blocks, restoring their delimiters."""
    schema = to_arrow_schema(_BLOCK_SCHEMA)
    prev_range = None
    block_index = 0
    for paths, starts, records in (batch.columns for batch in batches if len(batch)):
        file_ids = paths.dictionary_encode().indices.to_numpy()
        size_bins = np.cumsum(pc.binary_length(records).to_numpy()) // size
        is_block_start = np.diff(
            [file_ids, starts.to_numpy(), size_bins], prepend=-1
        ).any(axis=0)
        for first, end in pairwise([*np.flatnonzero(is_block_start), len(records)]):
            byte_range = paths[first].as_py(), starts[first].as_py()
            prev_range, block_index = byte_range, (
                block_index + 1 if byte_range == prev_range else 0
            )
            data = b"}".join(records[first:end].to_pylist())
            if byte_range[1] or block_index:
                data = b"}" + data
            row = dict(
                zip(schema.names, (*byte_range, block_index, data, *_scan_block(data)))
            )
            yield pa.RecordBatch.from_pylist([row], schema)


def _scan_block(data: bytes) -> tuple[int, list[dict]]:
    """Return a block's unescaped quote count and parse states for starting outside and inside a string."""
    codes = np.frombuffer(data.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    offsets = np.flatnonzero(_IS_STRUCTURAL_CHAR[codes])
    tokens = codes[offsets]
    is_quote, states = tokens == ord('"'), []
    for starts_in_string in (0, 1):
        is_outside_string = np.cumsum(is_quote) % 2 == starts_in_string
        depth_deltas = _DEPTH_DELTAS[tokens] * is_outside_string
        is_comma = is_outside_string & (tokens == ord(","))
        state = {"shift": depth_deltas.sum()}
        comma_depths = np.cumsum(depth_deltas)[is_comma]
        if len(comma_depths):
            outermost_commas = offsets[is_comma][comma_depths == comma_depths.min()]
            state |= {
                "level": comma_depths.min(),
                "first": outermost_commas[0],
                "last": outermost_commas[-1],
            }
        states.append(state)
    return is_quote.sum(), states


def _cuts(blocks: DataFrame) -> DataFrame:
    """Find each block's ``first`` and ``last`` top-level comma, and the ``gap`` it starts in.

    ``gap`` indexes the spans between blocks' split points. Each file's window has one small row per block.
    """
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("start", "serial").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding(column: Column | str) -> Column:
        return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))

    resolved_df = blocks.withColumn(
        "view", F.col("views")[(sum_preceding("quotes") % 2).cast("int")]
    )
    resolved_df = resolved_df.withColumn(
        "is_cut", sum_preceding("view.shift") + F.col("view.level") == 1
    )
    is_balanced = (F.sum("quotes").over(file_window) % 2 == 0) & (
        F.sum("view.shift").over(file_window) == 0
    )
    return resolved_df.select(
        *_BLOCK_KEY,
        *(
            F.when(F.col("is_cut"), F.col("view")[field]).alias(field)
            for field in ("first", "last")
        ),
        sum_preceding(F.col("is_cut").cast("int")).alias("gap"),
        is_balanced.alias("closes"),
    )


def _slice_json_array(start: Column | None, end: Column | None) -> Column:
    """Slice a block's bytes, adding an array bracket on each side that has an explicit bound."""
    offset = F.lit(0) if start is None else start
    length = (F.length("data") if end is None else end) - offset
    text = F.substring("data", offset + 1, length).cast("string")
    return F.concat(
        F.lit("" if start is None else "["), text, F.lit("" if end is None else "]")
    )


def _merge_boundary_fragments(blocks: DataFrame) -> DataFrame:
    """Concatenate the fragments between a block's last split point and the next one in a later block."""
    gap = F.col("gap")
    head = _slice_json_array(None, F.col("first"))
    tail = _slice_json_array(F.col("last") + 1, None)
    fragments = F.when(
        F.col("first").isNull(), F.array(_slice_json_array(None, None))
    ).otherwise(F.array(head, tail))
    fragments_df = blocks.select(
        *_BLOCK_KEY, gap, F.posexplode(fragments).alias("side", "text")
    )
    ordered = F.sort_array(F.collect_list(F.struct("start", "serial", "text")))
    merged_df = fragments_df.groupBy("file", gap + F.col("side")).agg(
        F.array_join(ordered["text"], "").alias("value")
    )
    return merged_df.select("value")
