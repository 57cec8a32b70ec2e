"""The tables written by the load jobs, stored under one root directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerloom.files import table_path
from tickerloom.schema import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    QUOTE,
    RAW_QUOTES,
    STOCK,
    TEXT,
    TIMESTAMP,
    columns,
)
from tickerloom.sinks.run_log import RunLog
from tickerloom.sinks.stock import StockArchive, StockTable
from tickerloom.sinks.table import KeyPartitioning, PartitionedTable
from tickerloom.workspace import new_scratch_path

ALERTS = columns(
    hour_key=TEXT,
    side=TEXT,
    run_id=BIGINT,
    ticker=TEXT,
    price=DOUBLE,
    subject=TEXT,
    body=TEXT,
)
_RUN_BASE_SCHEMA = columns(
    run_id=BIGINT, started_at=TIMESTAMP, hour_key=TEXT, batch_id=BIGINT, verdict=TEXT
)
SNAPSHOT_RUNS = columns(
    _RUN_BASE_SCHEMA,
    responses=BIGINT,
    bad_status=BIGINT,
    unreadable=BIGINT,
    quote_count=BIGINT,
    applied=BOOLEAN,
)
CLEANSING_RUNS = columns(_RUN_BASE_SCHEMA, kept=BIGINT, rejected=BIGINT)
REJECTS = columns(
    columns(run_id=BIGINT, group_id=BIGINT, pos=INT, missing_fields=TEXT), QUOTE
)
QUARANTINE = columns(RAW_QUOTES, reason=TEXT)
PROFILES = columns(
    run_id=BIGINT,
    column_name=TEXT,
    n=BIGINT,
    **dict.fromkeys(("mean", "std", "min", "p25", "p50", "p75", "max"), DOUBLE),
)
HOUR_SUMMARIES = columns(
    hour_key=TEXT,
    version=TEXT,
    measure=INT,
    bin=BIGINT,
    size=BIGINT,
    **dict.fromkeys(("low", "high", "mean", "squares"), DOUBLE),
)
HOUR_VALUES = columns(hour_key=TEXT, measure=INT, bin=BIGINT, value=DOUBLE)
REVISIONS = columns(STOCK, superseded_at=TIMESTAMP)
SYMBOL_RESERVATIONS = columns(
    run_id=BIGINT, ord=BIGINT, symbol=TEXT, asked_at=TIMESTAMP
)


class QuoteStore:
    """The target of a load: the stock table and its auxiliary tables.

    The auxiliary tables are keyed by hour or run, so reloading overwrites rather than appends. Table
    names match those of a data directory, so analyses can run directly on a store. ``ticker_ranges``
    sub-partitions each hour and applies only when the stock table is first created.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        ticker_ranges: KeyPartitioning | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stock = StockTable(spark, table_path(self.root, "stock"), ticker_ranges)
        self.archive = StockArchive(spark, table_path(self.root, "archive"))
        self.revisions = self._table("revisions", REVISIONS, "hour_key")
        self.turns = self._table("turns", SYMBOL_RESERVATIONS, "run_id")
        self.hour_summaries = self._table("hour_summaries", HOUR_SUMMARIES, "hour_key")
        self.hour_values = self._table("hour_values", HOUR_VALUES, "hour_key")
        self.alerts = self._table("alerts", ALERTS, "hour_key")
        self.sent_alerts = self._table("sent_alerts", ALERTS, "hour_key")
        self.snapshot_runs = self._log("snapshot", SNAPSHOT_RUNS)
        self.alert_runs = self._log("alert", SNAPSHOT_RUNS)
        self.cleansing_runs = self._log("cleansing", CLEANSING_RUNS)
        self.rejects = self._table("rejects", REJECTS, "run_id")
        self.profiles = self._table("profiles", PROFILES, "run_id")
        self.quarantine = self._table("quarantine", QUARANTINE, "hour_key")

    def _table(
        self, name: str, schema: StructType, partition_by: str
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, table_path(self.root, name), schema, partition_by
        )

    def _log(self, job: str, schema: StructType) -> RunLog:
        log_path, run_table_path = (
            table_path(self.root, f"{job}_{name}") for name in ("verdicts", "runs")
        )
        return RunLog(self.spark, log_path, schema, run_table_path)


def scratch_store(
    spark: SparkSession,
    history: DataFrame | None = None,
    ticker_ranges: KeyPartitioning | None = None,
) -> QuoteStore:
    """Create a store in the shared scratch directory, optionally seeded with ``history``."""
    store = QuoteStore(spark, new_scratch_path(spark, "store"), ticker_ranges)
    if history is not None:
        store.stock.append(history)
    return store
