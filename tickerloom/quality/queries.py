"""Entry points that run each data quality report against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.constraints import breaks_constraints
from tickerloom.quality import drift, feed, footprint, loads, prices, schedule, service
from tickerloom.sinks.ranges import KeyRanges
from tickerloom.sources.tables import read_table


def rejected_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quotes rejected by the cleansing rules, with their missing fields."""
    return feed.rejected_quotes(read_table(spark, data_dir, "raw_quotes"))


def cleansing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes per hour after each cleansing step."""
    return feed.cleansing_funnel(read_table(spark, data_dir, "raw_quotes"))


def conflicting_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers with conflicting quotes within the same hour."""
    return feed.conflicting_quotes(read_table(spark, data_dir, "raw_quotes"))


def conversion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count type conversion failures per hour and field."""
    return feed.conversion_failures(read_table(spark, data_dir, "raw_quotes"))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and blank values per hour and field."""
    return feed.field_completeness(read_table(spark, data_dir, "raw_quotes"))


def stale_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers whose quotes were over an hour old on arrival."""
    return feed.stale_quotes(read_table(spark, data_dir, "raw_quotes"))


def frequent_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that make up at least 1% of the feed."""
    return feed.frequent_tickers(read_table(spark, data_dir, "raw_quotes"))


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in API responses, with first and last seen times."""
    return service.response_schema_drift(read_table(spark, data_dir, "api_responses"))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each requested symbol was missing from the response."""
    return service.symbol_coverage(read_table(spark, data_dir, "api_responses"))


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what loading the staged rows would insert, overwrite and delete, per hour."""
    return loads.load_preview(
        read_table(spark, data_dir, "stock"),
        read_table(spark, data_dir, "staged_stock"),
    )


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize past loads to detect duplicate or late batches."""
    return loads.batch_audit(read_table(spark, data_dir, "stock"))


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive stored hours in which a ticker is missing."""
    return loads.snapshot_gaps(read_table(spark, data_dir, "stock"))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickers added, dropped and repriced between consecutive snapshots."""
    return loads.snapshot_changes(read_table(spark, data_dir, "stock"))


def quote_sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate a consistency rule, per hour and rule."""
    return prices.quote_sanity_checks(read_table(spark, data_dir, "stock"))


def previous_close_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days where the reported previous close and the stored close differ by over 1%."""
    return prices.previous_close_check(read_table(spark, data_dir, "stock"))


def price_jump_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming quotes that differ from the last stored price by over 10%."""
    return prices.price_jump_check(
        read_table(spark, data_dir, "raw_quotes"), read_table(spark, data_dir, "stock")
    )


def missed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List scheduled hours with a missing or incomplete snapshot, up to the latest run request."""
    (until,) = (
        read_table(spark, data_dir, "load_runs").agg({"started_at": "max"}).first()
    )
    return schedule.missed_snapshots(read_table(spark, data_dir, "stock"), until)


def run_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report API response latency per run."""
    return schedule.run_latency(
        read_table(spark, data_dir, "load_runs"),
        read_table(spark, data_dir, "api_responses"),
    )


def lean_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the watchlist and flag symbols that never return a quote."""
    return service.lean_watchlist(
        read_table(spark, data_dir, "watchlist"),
        read_table(spark, data_dir, "api_responses"),
    )


def staged_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each staged hour's distribution drift from the history at the same time of day."""
    return drift.value_drift(
        read_table(spark, data_dir, "staged_stock"),
        read_table(spark, data_dir, "stock"),
    )


def upsert_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of 64 ticker ranges the valid staged rows would rewrite, append to or skip."""
    stock = read_table(spark, data_dir, "stock")
    valid_rows = read_table(spark, data_dir, "staged_stock").filter(
        ~breaks_constraints()
    )
    return footprint.upsert_footprint(
        valid_rows, stock, KeyRanges.covering(stock, "ticker", 64)
    )
