"""Queries that run batch jobs on a data directory. Each uses its own copy and returns the stored result."""

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickerloom.analytics import history, prices
from tickerloom.operators import changes
from tickerloom.operators.queries import LOAD_TIME
from tickerloom.plans import (
    archive,
    corrections,
    maintenance,
    profiles,
    relayout,
)
from tickerloom.sinks import stock as stock_sink
from tickerloom.sinks.bucketed import BucketedStockTable
from tickerloom.sinks.key_buckets import KeyBuckets
from tickerloom.sinks.ranges import KeyRanges
from tickerloom.sinks.store import QuoteStore, scratch_store
from tickerloom.sources.tables import read_table
from tickerloom.workspace import materialize, new_scratch_path

TICKER_RANGES = 4
TICKER_BUCKETS = KeyBuckets("ticker", 4)
ARCHIVE_CUTOFFS = ("2024_03_08", "2024_03_09")
KNOWN_AT = datetime(2024, 3, 8, 17)


def clear_run_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock table after deleting the hours targeted by the run requests."""
    table = _create_scratch_store(spark, data_dir).stock
    maintenance.clear_run_hours(read_table(spark, data_dir, "load_runs"), table)
    return table.read()


def dedupe_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stock table, keeping the most recently loaded row per ticker and hour."""
    table = _create_scratch_store(spark, data_dir).stock
    maintenance.dedupe_stock(table)
    return table.read()


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stock table clustered by ticker and hour, for single-ticker history reads."""
    stock = read_table(spark, data_dir, "stock")
    return stock_sink.write_clustered(stock, new_scratch_path(spark, "clustered"))


def stock_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current and superseded rows after applying the staged loads as corrections."""
    return corrections.read_row_versions(_create_corrected_store(spark, data_dir))


def stock_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply later corrections, then read the point-in-time snapshot from after the 8 March 2024 close."""
    store = _create_corrected_store(spark, data_dir)
    return changes.snapshot_as_of(store.stock.read(), store.revisions.read(), KNOWN_AT)


def _create_scratch_store(spark: SparkSession, data_dir: str) -> QuoteStore:
    return scratch_store(spark, read_table(spark, data_dir, "stock"))


def _create_corrected_store(spark: SparkSession, data_dir: str) -> QuoteStore:
    store = _create_scratch_store(spark, data_dir)
    corrections.apply_corrections(
        read_table(spark, data_dir, "staged_stock"), store, LOAD_TIME
    )
    return store


def _create_bucketed_table(spark: SparkSession, data_dir: str) -> BucketedStockTable:
    table = BucketedStockTable(
        spark, f"stock_{uuid.uuid4().hex}", new_scratch_path(spark, "bucketed")
    )
    table.append_new_hours(read_table(spark, data_dir, "stock"))
    return table


def _read_runs_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "load_runs"), read_table(
        spark, data_dir, "api_responses"
    )
