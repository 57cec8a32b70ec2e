"""Compute the scatter matrix and projection of centred vectors with a tall MLlib ``BlockMatrix``.

MLlib partitions a product's blocks over a square grid of tasks. By default, one task would compute
a tall matrix's entire scatter matrix, and only one grid column its projection. To parallelize them,
the scatter is split along the inner dimension, and projection blocks are spread over all grid columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from tickerloom.llm.columns import columns_except, get_shuffle_partitions
from tickerloom.llm.words import to_list_array
from tickerloom.operators.joins import broadcast_if_small
from tickerloom.workspace import materialize

BLOCK_BYTES = 4 << 20
# MLlib holds all blocks of a task in memory while it multiplies them.
BLOCKS_PER_TASK = 16

_MATRIX = to_arrow_type(MatrixUDT.sqlType())
_DENSE = 1


@dataclass(frozen=True)
class RowBlocks:
    """Materialized, zero-indexed ``blocks``, each holding a batch of input rows of ``row_type``.

    A block may have fewer than ``block_rows`` rows. It is only multiplied by itself or by a matrix
    shared by all blocks, so it needs no padding. Its ``rows`` are stored as one compressed binary
    value. MLlib reads each operand twice, and Parquet would decode a stored matrix element by
    element, so a block's matrix is rebuilt from that value by subtracting ``mean`` from the vectors
    at column index ``place``.
    """

    blocks: DataFrame
    count: int
    block_rows: int
    row_type: StructType
    place: int
    mean: np.ndarray

    @classmethod
    def centre(
        cls,
        df: DataFrame,
        vector_col: str,
        mean: np.ndarray,
        block_bytes: int = BLOCK_BYTES,
    ) -> RowBlocks:
        """Pack rows into blocks within each partition, for products with ``vector_col`` minus ``mean``."""
        block_rows = max(block_bytes // mean.nbytes, 1)
        struct_df = df.select(F.struct(*columns_except(df, [])).alias("row"))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = pa.RecordBatch.from_struct_array(batch["row"])
                for start in range(0, len(rows), block_rows):
                    yield pa.record_batch(
                        [_serialize_rows(rows.slice(start, block_rows))], ["rows"]
                    )

        packed = struct_df.mapInArrow(pack, "rows binary")
        id_cols = {
            "task": F.spark_partition_id(),
            "serial": F.monotonically_increasing_id(),
        }
        materialized = materialize(
            packed.withColumns(id_cols), "blocks", long_rows=True
        )

        partition_stats = materialized.groupBy("task").agg(
            F.count("*").alias("size"), F.max("serial").alias("last")
        )
        offset = F.sum("size").over(Window.orderBy("task")) - 1 - F.col("last")
        with_offsets = materialized.join(
            broadcast_if_small(partition_stats.select("task", offset.alias("shift"))),
            "task",
        )
        blocks = with_offsets.select(
            (F.col("serial") + F.col("shift")).alias("block"), "rows"
        )
        vector_index = [name.lower() for name in df.columns].index(vector_col.lower())
        return cls(
            blocks,
            materialized.count(),
            block_rows,
            struct_df.schema["row"].dataType,
            vector_index,
            mean,
        )

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix ``X.T @ X`` of the centred vectors."""
        matrix = self._block_matrix(lanes=1)
        product = _block_matrix_to_df(
            matrix.transpose().multiply(matrix, self._tasks())
        )
        values = product.select("values").toArrow()["values"].combine_chunks().flatten()
        return values.to_numpy().reshape(len(self.mean), -1)

    def project(self, matrix: np.ndarray, output_col: str) -> DataFrame:
        """Return the input rows with each centred vector times ``matrix`` in ``output_col``.

        Each block is assigned to one of several block columns (lanes), and the right operand repeats
        ``matrix`` along its diagonal. This gives the same result while using every task in the grid.
        """
        lanes = math.ceil(math.sqrt(self._tasks()))
        num_cols = matrix.shape[1]

        def replicate_matrix(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lane in range(len(batch)):
                    yield batch.slice(lane, 1).append_column(
                        "matrix", _to_dense_matrix_array(matrix)
                    )

        # The grid's task count is the larger of the two operands' partition counts.
        lane_ids = self.blocks.sparkSession.range(lanes, numPartitions=lanes * lanes)
        replicas = lane_ids.mapInArrow(
            replicate_matrix, StructType().add("id", "long").add("matrix", MatrixUDT())
        )
        diagonal = _create_block_matrix(
            replicas, F.col("id"), F.col("id"), matrix.shape, (lanes, lanes)
        )
        product = _block_matrix_to_df(self._block_matrix(lanes).multiply(diagonal))

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for serialized, values in zip(batch["rows"], batch["values"]):
                    rows = pa.ipc.open_stream(serialized.as_buffer()).read_next_batch()
                    row_major = values.values.to_numpy().reshape(num_cols, -1).T.ravel()
                    vectors = to_list_array(
                        np.arange(len(rows) + 1) * num_cols, row_major
                    )
                    yield pa.record_batch(
                        [rows.to_struct_array(), vectors], ["row", "vector"]
                    )

        schema = StructType().add("row", self.row_type)
        joined = self.blocks.join(product.hint("merge"), "block")
        df = joined.mapInArrow(unpack, schema.add("vector", ArrayType(DoubleType())))
        passthrough_cols = (
            name for name in self.row_type.names if name.lower() != output_col.lower()
        )
        return df.select(
            *(df["row"][name].alias(name) for name in passthrough_cols),
            F.col("vector").alias(output_col),
        )

    def _tasks(self) -> int:
        min_parallelism = min(get_shuffle_partitions(self.blocks), self.count)
        return max(math.ceil(self.count / BLOCKS_PER_TASK), min_parallelism, 1)

    def _block_matrix(self, lanes: int) -> JavaObject:
        vector_index, mean = self.place, self.mean

        def centre_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            read_options = pa.ipc.IpcReadOptions(
                included_fields=[vector_index], use_threads=False
            )
            for batch in batches:
                for block_id, serialized in zip(batch["block"], batch["rows"]):
                    vectors = pa.ipc.open_stream(
                        serialized.as_buffer(), options=read_options
                    ).read_next_batch()[0]
                    matrix = _to_dense_matrix_array(
                        vectors.flatten().to_numpy().reshape(-1, len(mean)) - mean
                    )
                    yield pa.record_batch(
                        [pa.array([block_id]), matrix], ["block", "matrix"]
                    )

        blocks = self.blocks.mapInArrow(
            centre_blocks, StructType().add("block", "long").add("matrix", MatrixUDT())
        )
        block = F.col("block")
        block_shape = (self.block_rows, len(mean))
        return _create_block_matrix(
            blocks, block, block % lanes, block_shape, (max(self.count, 1), lanes)
        )


def _serialize_rows(rows: pa.RecordBatch) -> pa.Array:
    """Serialize rows to a compressed Arrow IPC stream, returned as a single-element array."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write_batch(rows)
    return pa.array([sink.getvalue().to_pybytes()])


def _to_dense_matrix_array(values: np.ndarray) -> pa.Array:
    """Return a single-element array holding a dense MLlib matrix in row-major order."""
    num_rows, num_cols = values.shape
    flat_values = to_list_array(np.array([0, values.size]), values.ravel())
    field_values = [
        [_DENSE],
        [num_rows],
        [num_cols],
        [None],
        [None],
        flat_values,
        [True],
    ]
    field_arrays = [
        pa.array(value, field.type) for value, field in zip(field_values, _MATRIX)
    ]
    return pa.StructArray.from_arrays(field_arrays, fields=list(_MATRIX))


# PySpark's BlockMatrix class makes the same two JVM calls, but round-trips every value through
# Python objects, and its ``multiply`` cannot split the inner dimension.
def _create_block_matrix(
    blocks: DataFrame,
    row_index: Column,
    col_index: Column,
    block_shape: tuple[int, int],
    grid: tuple[int, int],
) -> JavaObject:
    """Create a ``BlockMatrix`` with a ``grid`` of blocks, each of size ``block_shape``."""
    indexed = blocks.select(
        F.struct(row_index.alias("row"), col_index.alias("column")), "matrix"
    )
    return callMLlibFunc(
        "createBlockMatrix",
        indexed,
        *block_shape,
        grid[0] * block_shape[0],
        grid[1] * block_shape[1],
    )


def _block_matrix_to_df(product: JavaObject) -> DataFrame:
    """Return each block's row index as ``block`` and its ``values`` in column-major order."""
    blocks = callMLlibFunc("getMatrixBlocks", product).toDF("place", "matrix")
    return blocks.select(
        F.col("place._1").cast("long").alias("block"),
        F.unwrap_udt("matrix")["values"].alias("values"),
    )
