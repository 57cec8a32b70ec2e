"""The Parquet stock table, with one partition per hourly snapshot."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.files import table_path
from tickerloom.functions.times import DAY_KEY_LENGTH, day_key
from tickerloom.operators.constraints import enforce_constraints
from tickerloom.schema import STOCK, STOCK_KEY, TEXT, columns
from tickerloom.sinks.bucketed import BucketedStockTable
from tickerloom.sinks.ranges import KeyRanges
from tickerloom.sinks.table import KeyPartitioning, PartitionedTable

# This many tickers per range yields hourly files of a few tens of megabytes.
TICKERS_PER_RANGE = 500_000
MIN_CLUSTERED_FILES = 16
BUCKETED_COPY = "stock_in_buckets"


class StockTable(PartitionedTable):
    """The 24-column stock table. A write that violates a constraint fails and leaves it unchanged.

    The load methods have the same names and semantics as in ``DatabaseTable``. Large partitions are
    split into ticker ``ranges``, and an upsert rewrites only the ranges with matching rows. By
    default, the ranges are derived from the initial load. If ``KeyBuckets`` on the ticker are used
    instead, every load also keeps the table co-located by ticker.
    """

    def __init__(
        self, spark: SparkSession, path: str, ranges: KeyPartitioning | None = None
    ):
        super().__init__(spark, path, STOCK, "hour_key", ranges)

    def ensure_for(self, rows: DataFrame) -> None:
        """Create the table if missing, with one range per ``TICKERS_PER_RANGE`` tickers in ``rows``."""
        if self.ranges is None and not self.exists():
            num_tickers = rows.agg(F.approx_count_distinct("ticker")).collect()[0][0]
            if (num_ranges := round(num_tickers / TICKERS_PER_RANGE)) > 1:
                self.ranges = KeyRanges.covering(rows, "ticker", num_ranges)
        self.ensure()

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name."""
        self.ensure_for(rows)
        super().append(rows)

    def delete_hours(self, hour_keys: Iterable[str]) -> None:
        """Delete the given hours for all tickers."""
        self.clear(hour_keys)

    def replace_hours(self, rows: DataFrame) -> None:
        """Overwrite each hourly partition in ``rows``, dropping tickers missing from the new data."""
        self.ensure_for(rows)
        self.replace(rows)

    def upsert_by_key(self, rows: DataFrame) -> None:
        """Upsert ``rows`` by ticker and hour, preserving other tickers."""
        self.ensure_for(rows)
        self.upsert(rows, STOCK_KEY)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return enforce_constraints(super()._conform(rows))


class StockArchive(PartitionedTable):
    """Archived snapshots, partitioned by ``day_key`` to keep the file count low."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, columns(STOCK, day_key=TEXT), "day_key")

    def replace_hours(self, rows: DataFrame, hours: Sequence[str]) -> None:
        """Replace the given ``hours`` with ``rows``, preserving the other hours of those days."""
        self.ensure()
        rows = rows.withColumn("day_key", day_key())
        days = {hour[:DAY_KEY_LENGTH] for hour in hours}
        if self.partitions(days):
            retained_df = self.read(days).filter(~F.col("hour_key").isin(list(hours)))
            self.rewrite(retained_df.unionByName(rows), days)
        else:
            self.replace(rows)


def write_clustered(
    stock: DataFrame,
    output_dir: str,
    num_files: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write a copy of ``stock`` sorted by ticker and hour to ``output_dir``, and read it back.

    Each file covers a narrow ticker range, so Parquet statistics enable data skipping for ticker
    lookups. A ticker too large for one file spans several, even within an hour. Ties are broken
    by input partition ID, which, unlike a random salt, is deterministic across task retries.
    The copy is the table ``stock_by_ticker``; only a previous copy is overwritten.

    With ``buckets``, the copy is the catalog table ``stock_in_buckets`` instead. This puts a hot
    ticker in a single bucket, but lets queries by ticker avoid a shuffle.
    """
    spark = stock.sparkSession
    if buckets is not None:
        table = BucketedStockTable(
            spark, BUCKETED_COPY, table_path(output_dir, BUCKETED_COPY), buckets
        )
        table.replace_all(stock)
        return table.read()
    path = table_path(output_dir, "stock_by_ticker")
    if num_files is None:
        num_files = max(
            MIN_CLUSTERED_FILES, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    (
        stock.withColumn("tie_breaker", F.spark_partition_id())
        .repartitionByRange(num_files, *STOCK_KEY, "tie_breaker")
        .drop("tie_breaker")
        .sortWithinPartitions(*STOCK_KEY)
        .write.parquet(path, mode="overwrite")
    )
    return spark.read.schema(stock.schema).parquet(path)
