"""Queries that run individual load steps against a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import alerts, cleansing, constraints, convert, unions
from tickerloom.operators.ordering import first_per_key
from tickerloom.schema import MEASURES, STOCK_KEY
from tickerloom.sources.responses import check_responses
from tickerloom.sources.tables import read_table
from tickerloom.workspace import materialize

# Fixed load timestamp, so queries that add it to their rows are reproducible.
LOAD_TIME = datetime(2024, 3, 15)


def convert_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all raw quotes to the stock table schema."""
    return convert.convert_quotes(read_table(spark, data_dir, "raw_quotes"), LOAD_TIME)


def distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate quotes within each hour, as the snapshot load does."""
    return cleansing.distinct_quotes(read_table(spark, data_dir, "raw_quotes"))


def cleansed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first quote per ticker and hour if it is complete, as the cleansing load does."""
    first_quotes = first_per_key(read_table(spark, data_dir, "raw_quotes"), STOCK_KEY)
    return cleansing.complete_rows(first_quotes)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged values that violate a stock table constraint."""
    return constraints.constraint_violations(
        read_table(spark, data_dir, "staged_stock")
    )


def staged_load_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each staged hour satisfies the stock table constraints."""
    return constraints.validate_staged_loads(
        read_table(spark, data_dir, "staged_stock")
    )


def threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw quotes priced above the upper threshold or below the lower threshold."""
    breaches = alerts.threshold_breaches(read_table(spark, data_dir, "raw_quotes"))
    return breaches.select(
        "arrival_seq", "hour_key", "ticker", "side", "price", "excess"
    )


def extreme_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest stored price above the upper threshold and the lowest below the lower one."""
    return alerts.extreme_breaches(
        read_table(spark, data_dir, "stock").select(*STOCK_KEY, "price")
    )


def stack_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union last trades and previous closes into one DataFrame of price observations."""
    return unions.price_points(read_table(spark, data_dir, "stock"))


def stack_stored_and_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and staged stock rows."""
    return unions.union_stored_and_staged(
        read_table(spark, data_dir, "stock"),
        read_table(spark, data_dir, "staged_stock"),
    )
