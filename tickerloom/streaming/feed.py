"""The file source and Parquet-backed state store shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from tickerloom import files
from tickerloom.schema import BIGINT, columns
from tickerloom.sinks.table import PartitionedTable, partition_values, write_partitioned
from tickerloom.workspace import new_scratch_path, scratch_scope

# By default Spark ignores a new file whose timestamp is a week older than the newest one's.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Feed:
    """A ``landing`` directory of Parquet files and the ``checkpoint`` directory of the job reading it.

    The job processes all available files and stops, unless ``every`` sets a trigger interval such
    as "1 minute". Restarting with the same checkpoint resumes the job.
    """

    landing: str
    checkpoint: str
    files_per_batch: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the landing directory as a streaming DataFrame."""
        reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.landing)

    def follow_table(
        self, spark: SparkSession, path: str, schema: StructType
    ) -> DataFrame:
        """Read a small secondary table as a stream. Rows may be delivered more than once.

        A directory is monitored for new files. A file stream never rereads a path, so a single-file
        table is streamed from the copies written by ``copy_if_changed``.
        """
        source_path = self.copy_if_changed(spark, path, schema) or path
        return Feed(source_path, self.checkpoint).read(spark, schema)

    def copy_if_changed(
        self, spark: SparkSession, path: str, schema: StructType
    ) -> str | None:
        """Copy a single file's rows once per file version and return the destination directory."""
        if (version := files.file_version(spark, path)) is None:
            return None
        copies_dir = f"{self.checkpoint}/copies"
        if not files.exists(spark, f"{copies_dir}/_versions/{version}"):
            spark.read.schema(schema).parquet(path).write.parquet(
                copies_dir, mode="append"
            )
            files.write_text(spark, f"{copies_dir}/_versions/{version}", "")
        return copies_dir

    def start(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch of new or updated rows and its batch number.

        The batch is materialized first, so it can be read repeatedly. Spark replays an uncommitted
        batch after a restart, so ``process_batch`` must be idempotent.
        """
        spark = stream.sparkSession

        def materialize_and_process(batch_df: DataFrame, batch_number: int) -> None:
            with scratch_scope(spark):
                path = new_scratch_path(spark, "batch")
                batch_df.write.parquet(path)
                process_batch(
                    spark.read.schema(batch_df.schema).parquet(path), batch_number
                )

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode("update")
            .foreachBatch(materialize_and_process)
            .option("checkpointLocation", f"{self.checkpoint}/progress")
            .trigger(**trigger)
            .start()
        )

    def ledger(
        self, spark: SparkSession, name: str, schema: StructType, partition_by: str
    ) -> PartitionedStateStore:
        """Open a state store under the checkpoint directory, so that both share a lifecycle."""
        return PartitionedStateStore(
            spark, f"{self.checkpoint}/{name}", schema, partition_by
        )


class PartitionedStateStore:
    """Rows processed by a stream, partitioned by ``partition_by`` and then by ``batch`` number.

    Without a watermark, state can never be evicted. Spark's state store would hold all of it on the
    executors; this store keeps it in Parquet, so a micro-batch reads only the partitions it affects.
    A replayed batch overwrites its own partitions, so retries do not create duplicates.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_by: str
    ):
        self._names = schema.names
        self._table = PartitionedTable(
            spark, path, columns(schema, batch=BIGINT), partition_by
        )

    def partitions(self, candidates: Iterable | None = None) -> list[str]:
        """List the existing partition values as strings, optionally restricted to ``candidates``."""
        return self._table.partitions(candidates)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read all rows, or only the given partitions, including the ``batch`` column."""
        return self._table.read(partitions)

    def record(self, df: DataFrame, batch_number: int) -> None:
        """Write ``df`` to the partitions for ``batch_number``."""
        table = self._table
        batch_df = df.select(*self._names, F.lit(batch_number).alias("batch")).to(
            table.schema
        )
        write_partitioned(
            batch_df, table.path, [table.partition_by, "batch"], "overwrite"
        )

    def record_once(self, df: DataFrame, batch_number: int) -> None:
        """Like ``record``, but keep the first write on replay. Use for rows the batch later modifies."""
        marker_path = f"{self._table.path}/_recorded/{batch_number}"
        if not files.exists(self._table.spark, marker_path):
            self.record(df, batch_number)
            files.write_text(self._table.spark, marker_path, "")

    def record_unseen(self, df: DataFrame, batch_number: int) -> list:
        """Write the distinct rows not seen in earlier batches and return the partitions with new rows.

        Deduplication uses ``groupBy``, so nulls compare equal and partial aggregation removes
        duplicates before the shuffle.
        """
        partition_by = self._table.partition_by
        affected_partitions = partition_values(df, partition_by)
        incoming_df = df.select(*self._names, F.lit(batch_number).alias("batch"))
        existing_df = self.read(affected_partitions).filter(
            F.col("batch") < batch_number
        )
        deduped_df = (
            incoming_df.unionByName(existing_df)
            .groupBy(*self._names)
            .agg(F.min("batch").alias("since"))
        )
        self.record(deduped_df.filter(F.col("since") == batch_number), batch_number)
        inserted_df = self.read(affected_partitions).filter(
            F.col("batch") == batch_number
        )
        return partition_values(inserted_df, partition_by)
