"""Fixed-point embeddings, whose sums and distances are exact regardless of summation order.

Spark interprets a lambda element by element, and re-evaluates it for each filter pushed below it,
so this arithmetic is vectorised over Arrow batches instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickerloom.llm.columns import column, columns_except
from tickerloom.llm.words import to_list_array, prefix_sums


def to_fixed_point(
    df: DataFrame, scale: int, offset: int, *, vector: str = "embedding"
) -> DataFrame:
    """Quantize each vector element ``c`` to ``floor(scale * c) + offset``.

    Elements that are null, non-finite or too large for 62 bits become null. Null vectors become empty.
    """

    def quantize(vectors: pa.Array) -> pa.Array:
        values = (
            vectors.flatten()
            .cast(pa.float64(), safe=False)
            .to_numpy(zero_copy_only=False)
        )
        in_range = np.abs(values) < 2.0**62 / scale
        quantized = (
            np.floor(np.where(in_range, values, 0) * scale).astype(np.int64) + offset
        )
        bounds = prefix_sums(vectors.value_lengths().fill_null(0).to_numpy())
        return to_list_array(bounds, pa.array(quantized, mask=~in_range))

    return _with_derived_column(df, vector, vector, "array<long>", quantize)


def with_deviation(
    df: DataFrame, count: int, sums: np.ndarray, *, vector: str = "embedding"
) -> DataFrame:
    """Add an exact ``deviation`` column: the sum of ``(count * x - sums) ** 2``, null on int64 overflow.

    This is a vector's squared distance from the mean, times ``count`` squared. The vectors must have
    the same length as ``sums`` and contain only integers.
    """

    def compute_deviation(vectors: pa.Array) -> pa.Array:
        floor_mean, remainder = np.divmod(sums, count)
        centred = vectors.flatten().to_numpy().reshape(len(vectors), -1) - floor_mean
        # Integers overflow silently, so a float estimate catches results that wrap back to positive.
        exact, approx = (
            ((count * values - remainder) ** 2).sum(axis=1)
            for values in (centred, centred * 1.0)
        )
        return pa.array(exact, mask=(exact < 0) | (approx > 1.5 * 2.0**63))

    return _with_derived_column(df, vector, "deviation", "long", compute_deviation)


def _with_derived_column(
    df: DataFrame,
    input_col: str,
    output_col: str,
    data_type: str,
    compute: Callable[[pa.Array], pa.Array],
) -> DataFrame:
    """Add or replace ``output_col`` by applying ``compute`` to Arrow batches of ``input_col``."""
    passthrough_cols = columns_except(df, [output_col])
    schema = StructType(list(df.select(*passthrough_cols).schema)).add(
        output_col, StructType.fromDDL(data_type)
    )

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            *passthrough_arrays, input_array = batch.columns
            yield pa.record_batch(
                [*passthrough_arrays, compute(input_array)], schema.names
            )

    inputs = (
        col.alias(f"c{i}")
        for i, col in enumerate([*passthrough_cols, column(df, input_col)])
    )
    return df.select(*inputs).mapInArrow(transform_batches, schema)
