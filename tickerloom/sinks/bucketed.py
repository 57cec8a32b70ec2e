"""Stock history as a catalog table bucketed by ticker, the warehouse's distribution key.

The catalog's bucket spec lets Spark run windows, aggregations and joins by ticker without shuffling
the history, and enables bucket pruning for filters on a ticker.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import files
from tickerloom.operators.constraints import ConstraintError, validate_staged_loads
from tickerloom.schema import STOCK
from tickerloom.sinks.key_buckets import (
    validate_table_name,
    require_matching_layout,
    quote_sql_string,
)

# Each write task sorts its rows; this many rows take about 80 MB.
TICKER_ROWS_PER_WRITER = 250_000

_METADATA_FILE = "_buckets.json"
_STARTED, _FINISHED = "started", "finished"


class BucketedStockTable:
    """The 24-column stock table ``name``, stored at ``location``. Supports one writer at a time.

    Loads append whole hours. All metadata is stored with the data files, so opening the table in
    a session with an empty catalog registers it again. ``buckets`` applies only to a new table and
    defaults to the session's shuffle partitions. A bucketed scan runs one task per bucket, so choose
    the bucket count for the table's eventual size.
    """

    def __init__(
        self, spark: SparkSession, name: str, location: str, buckets: int | None = None
    ):
        self.spark = spark
        self.name = validate_table_name(name)
        self.location = files.qualify_path(spark, location)
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    @classmethod
    def found_at(cls, spark: SparkSession, location: str) -> BucketedStockTable | None:
        """Open the table at ``location``, if one exists, under a name derived from the path."""
        if not files.exists(spark, f"{location}/{_METADATA_FILE}"):
            return None
        digest = hashlib.sha256(
            files.qualify_path(spark, location).encode()
        ).hexdigest()
        return cls(spark, f"stock_{digest[:16]}", location)

    def ensure(self) -> None:
        """Create the table if needed. Raise if its name or location belongs to another table."""
        metadata_path = f"{self.location}/{_METADATA_FILE}"
        if has_metadata := files.exists(self.spark, metadata_path):
            self.buckets = json.loads(files.read_text(self.spark, metadata_path))[
                "buckets"
            ]
        elif files.data_files(self.spark, self.location):
            raise ValueError(f"{self.location} holds files of another table")
        layout = f"{self.buckets} buckets at {self.location}"
        require_matching_layout(self.spark, self.name, layout)
        if not has_metadata:
            self._write_marker()
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({STOCK.toDDL()}) USING parquet
            CLUSTERED BY (ticker) SORTED BY (ticker, hour_key) INTO {self.buckets:d} BUCKETS
            LOCATION {quote_sql_string(self.location)} TBLPROPERTIES (layout = {quote_sql_string(layout)})"""
        )
        self.spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        """Read the table through the catalog so that Spark can use its bucketing."""
        self.ensure()
        return self.spark.table(self.name)

    def append_new_hours(self, df: DataFrame) -> list[str]:
        """Append the rows for hours that have not been loaded yet, and return those hours.

        Each load records its hours in a manifest, so existing data files are not read or rewritten.
        Only after an interrupted load are its stored rows read, so that just the rest is appended.
        A constraint violation raises ``ConstraintError`` before anything is written.
        """
        df, hours = _conform_and_validate(df)
        self.ensure()
        if not (hours := self.new_hours(hours)):
            return []
        df = df.filter(F.col("hour_key").isin(hours))
        if interrupted_hours := self._receipted(hours, _STARTED):
            df = df.exceptAll(
                self.read().filter(F.col("hour_key").isin(sorted(interrupted_hours)))
            )
        self._leave_receipt(hours, _STARTED)
        self._insert(df)
        self._leave_receipt(hours, _FINISHED)
        return hours

    def new_hours(self, hours: Sequence[str]) -> list[str]:
        """Return the ``hours`` that have no finished load, sorted, without scanning the table."""
        return sorted(set(hours) - self._receipted(hours, _FINISHED))

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must not be derived from it. Rerun if interrupted."""
        df, hours = _conform_and_validate(df)
        self.ensure()
        self._insert(df, overwrite=True)
        self._write_marker()
        if hours:
            self._leave_receipt(hours, _FINISHED)

    def rebuild(
        self,
        location: str,
        buckets: int | None = None,
        replacing: DataFrame | None = None,
    ) -> BucketedStockTable:
        """Copy the table to a new ``location``, then point its catalog name at the copy.

        Each load adds a file to every bucket; the copy compacts them and may use more ``buckets``.
        Hours present in ``replacing`` are overwritten with its rows. The old files are retained for
        queries that are still reading them.
        """
        df = self.read()
        staging_table = BucketedStockTable(
            self.spark, f"{self.name}_rebuilt", location, buckets or self.buckets
        )
        if staging_table.location == self.location:
            raise ValueError("a table cannot be rebuilt in its own folder")
        if replacing is not None:
            replacing, hours = _conform_and_validate(replacing)
            df = df.filter(~F.col("hour_key").isin(hours)).union(replacing)
        staging_table.append_new_hours(df)
        for name in (staging_table.name, self.name):
            self.spark.sql(f"DROP TABLE {name}")
        rebuilt = BucketedStockTable(self.spark, self.name, location)
        rebuilt.ensure()
        return rebuilt

    def _insert(self, df: DataFrame, overwrite: bool = False) -> None:
        """Write with one task and file per bucket, but salt hot tickers across several tasks.

        Adaptive execution splits by compressed size, which hides row count skew. Hot tickers are
        therefore salted by row count; there is at most one per ``TICKER_ROWS_PER_WRITER`` rows.
        """
        salt_count = F.ceil(F.count("*") / TICKER_ROWS_PER_WRITER).alias("shares")
        hot_tickers = df.groupBy("ticker").agg(salt_count).filter("shares > 1")
        salt_hash = F.xxhash64("hour_key", "last_trade_time", F.spark_partition_id())
        salted = df.join(F.broadcast(hot_tickers), "ticker", "left").withColumns(
            {
                "bucket": F.pmod(F.hash("ticker"), F.lit(self.buckets)),
                "share": F.pmod(salt_hash, "shares"),
            }
        )
        salted.hint("rebalance", "bucket", "share").select(
            *STOCK.names
        ).write.insertInto(self.name, overwrite)

    def _write_marker(self) -> None:
        files.write_text(
            self.spark,
            f"{self.location}/{_METADATA_FILE}",
            json.dumps({"buckets": self.buckets}),
        )

    def _leave_receipt(self, hours: Sequence[str], state: str) -> None:
        hour_range = ",".join(quote(hour, safe="") for hour in (min(hours), max(hours)))
        path = f"{self.location}/_loads/{uuid.uuid4().hex},{hour_range},{state}"
        files.write_text(self.spark, path, json.dumps(hours))

    def _receipted(self, hours: Sequence[str], state: str) -> set[str]:
        """Return the ``hours`` with a manifest in ``state``. Most manifests are pruned by file name."""
        manifest_dir = f"{self.location}/_loads"
        recorded_hours = set()
        for name in files.list_names(self.spark, manifest_dir) if hours else ():
            _, first_hour, last_hour, manifest_state = map(unquote, name.split(","))
            if (
                manifest_state == state
                and first_hour <= max(hours)
                and min(hours) <= last_hour
            ):
                recorded_hours.update(
                    json.loads(files.read_text(self.spark, f"{manifest_dir}/{name}"))
                )
        return recorded_hours.intersection(hours)


def _conform_and_validate(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Conform ``df`` to the table schema, validate constraints, and return it with its hours."""
    df = df.select(*STOCK.names).to(STOCK)
    loads = validate_staged_loads(df).collect()
    if rejected_hours := [load.hour_key for load in loads if not load.accepted]:
        raise ConstraintError(
            f"rows break the table's constraints in hours {rejected_hours}"
        )
    return df, [load.hour_key for load in loads]
