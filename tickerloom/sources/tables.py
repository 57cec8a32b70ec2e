"""Readers for a data directory's input tables, each a file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom import schema
from tickerloom.files import table_path
from tickerloom.sinks.bucketed import BucketedStockTable
from tickerloom.sinks.stock import StockTable

TABLES = {
    "watchlist": schema.WATCHLIST,
    "load_runs": schema.RUNS,
    "api_responses": schema.RESPONSES,
    "raw_quotes": schema.RAW_QUOTES,
    "stock": schema.STOCK,
    "staged_stock": schema.STAGED_STOCK,
}


def read_path(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files with the declared schema of ``table``, regardless of partition layout."""
    return spark.read.schema(TABLES[table]).parquet(path).select(*TABLES[table].names)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir``, preserving any bucketing of ``stock`` for downstream queries."""
    path = table_path(data_dir, table)
    if table == "stock" and (
        bucketed_table := BucketedStockTable.found_at(spark, path)
    ):
        return bucketed_table.read()
    if table == "stock" and (stock_table := StockTable(spark, path)).has_buckets():
        return stock_table.read_colocated()
    return read_path(spark, path, table)


def table_pattern(data_dir: str, table: str) -> str:
    """Return a glob for ``table``, since a file stream can read a single file only through a glob."""
    return f"{data_dir}/{{{table}.parquet}}"
