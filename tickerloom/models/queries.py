"""Entry points that fit and apply each model using the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.models import anomalies, forecasts, segments
from tickerloom.sources.tables import read_table


def day_range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's predicted and actual trading range for the last five days."""
    return forecasts.day_range_forecast(read_table(spark, data_dir, "stock"))


def breach_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of closing outside the alert thresholds for the last five days."""
    return forecasts.breach_forecast(read_table(spark, data_dir, "stock"))


def price_direction_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each ticker's next close is higher, for the last five days."""
    return forecasts.price_direction_forecast(read_table(spark, data_dir, "stock"))


def ticker_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into five segments by price, volume and volatility."""
    return segments.ticker_segments(read_table(spark, data_dir, "stock"))


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming quote's anomaly score and whether it may raise an alert."""
    stock = read_table(spark, data_dir, "stock")
    baseline = anomalies.fit_quote_baseline(stock)
    return anomalies.score_quotes(
        read_table(spark, data_dir, "raw_quotes"), stock, baseline
    )
