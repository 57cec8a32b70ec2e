"""Log of run verdicts, partitioned by day so that a load reads only the days it processes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom import files
from tickerloom.functions.times import day_key
from tickerloom.schema import TEXT, columns
from tickerloom.sinks.table import PartitionedTable, partition_values

# Partition for runs that have no hour key because their process date is malformed.
UNDATED_PARTITION = "undated"


class RunLog:
    """One row per run, in compacted partitions keyed by the day of the run's target hour.

    Runs conflict only within the same hour, so the cost of evaluating or recording one does not grow
    with the history. If ``run_table_path`` points to a verdict table partitioned by run, it is
    compacted into the log on first use. That table is left unchanged and is not read again.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, run_table_path: str
    ):
        self.spark = spark
        self.table = PartitionedTable(
            spark, path, columns(schema, day_key=TEXT), "day_key"
        )
        self._by_run = PartitionedTable(spark, run_table_path, schema, "run_id")

    def read(self) -> DataFrame:
        """Read the verdicts of all runs."""
        self._compact()
        return self.table.read().drop("day_key")

    def same_days(self, runs: DataFrame) -> DataFrame | None:
        """Return the verdicts for the same days as the resolved ``runs``, or None if there are none."""
        self._compact()
        if not self.table.exists():
            return None
        days = self.table.partitions(partition_values(_with_day_key(runs), "day_key"))
        return self.table.read(days).drop("day_key") if days else None

    def record(self, verdicts: DataFrame) -> None:
        """Upsert verdicts into their daily partitions by ``run_id``."""
        self._compact()
        self.table.upsert(_with_day_key(verdicts), ["run_id"])

    def _compact(self) -> None:
        marker_path = f"{self.table.path}/_compacted"
        if self._by_run.exists() and not files.exists(self.spark, marker_path):
            self.table.replace(_with_day_key(self._by_run.read()))
            files.write_text(self.spark, marker_path, "")


def _with_day_key(runs: DataFrame) -> DataFrame:
    return runs.withColumn("day_key", F.coalesce(day_key(), F.lit(UNDATED_PARTITION)))
