"""Extraction queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources import responses, rota
from tickerloom.sources.tables import read_table
from tickerloom.workspace import new_scratch_path

REQUESTS_PER_RUN = 20


def request_rota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each symbol to an upcoming run, with at most ``REQUESTS_PER_RUN`` requests per run."""
    request_history = rota.served_symbols(read_table(spark, data_dir, "api_responses"))
    return rota.schedule_requests(
        read_table(spark, data_dir, "watchlist"), request_history, REQUESTS_PER_RUN
    )


def unnest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses and return one row per quote from the valid ones."""
    raw_df = read_table(spark, data_dir, "api_responses")
    valid_df, _ = responses.quarantine_invalid_responses(
        raw_df, new_scratch_path(spark, "triage")
    )
    return responses.unnest_quotes(valid_df)


def quarantined_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid responses, each with its ``fault`` and ``body``."""
    return responses.invalid_responses(read_table(spark, data_dir, "api_responses"))
