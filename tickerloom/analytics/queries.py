"""Analytics query entry points, each run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.analytics import (
    backtest,
    comovement,
    counts,
    indicators,
    listings,
    market,
    prices,
    thresholds,
)
from tickerloom.sources.tables import read_table
from tickerloom.workspace import new_scratch_path


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open, high, low, close and volume per ticker and day."""
    return prices.daily_bars(read_table(spark, data_dir, "stock"))


def snapshot_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's return between consecutive stored snapshots."""
    return prices.snapshot_returns(read_table(spark, data_dir, "stock"))


def filled_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each ticker's price across all stored hours."""
    return prices.filled_price_grid(read_table(spark, data_dir, "stock"))


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust daily closes for stock splits."""
    return prices.split_adjusted_closes(read_table(spark, data_dir, "stock"))


def daily_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the volume-weighted average price (VWAP) per ticker and day."""
    return prices.daily_weighted_price(read_table(spark, data_dir, "stock"))


def after_hours_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the after-hours return per ticker and day."""
    return prices.after_hours_moves(read_table(spark, data_dir, "stock"))


def moving_average_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-day and 20-day moving averages of the close, with crossover signals."""
    return indicators.moving_average_signals(read_table(spark, data_dir, "stock"))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualised volatility of each ticker's last 20 daily returns."""
    return indicators.rolling_volatility(read_table(spark, data_dir, "stock"))


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and RSI per ticker and hour."""
    return indicators.compute_smoothed_indicators(read_table(spark, data_dir, "stock"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and recovery day."""
    return indicators.max_drawdown(read_table(spark, data_dir, "stock"))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a ticker's volume exceeded three times its trailing median."""
    return indicators.volume_spikes(read_table(spark, data_dir, "stock"))


def year_range_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a ticker traded outside its 52-week range."""
    return indicators.year_range_breakouts(read_table(spark, data_dir, "stock"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return market.top_movers(read_table(spark, data_dir, "stock"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining tickers per exchange and day."""
    return market.market_breadth(read_table(spark, data_dir, "stock"))


def exchange_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum market cap and turnover per day, currency and exchange."""
    return market.exchange_rollup(read_table(spark, data_dir, "stock"))


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily market-cap-weighted index per currency."""
    return market.cap_weighted_index(read_table(spark, data_dir, "stock"))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta, alpha and correlation against the market."""
    return market.market_beta(read_table(spark, data_dir, "stock"))


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods each ticker spent above the price ceiling or below the price floor."""
    return thresholds.breach_episodes(read_table(spark, data_dir, "stock"))


def alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-day return after each alert."""
    return thresholds.alert_outcomes(read_table(spark, data_dir, "stock"))


def band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes outside the ticker's trailing 20-day price band."""
    return thresholds.band_alerts(read_table(spark, data_dir, "stock"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each candidate threshold would have been breached."""
    return thresholds.threshold_sweep(read_table(spark, data_dir, "stock"))


def clipped_change_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sigma-clipped statistics of daily change per exchange."""
    return thresholds.clipped_change_stats(read_table(spark, data_dir, "stock"))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each ticker's name, exchange and currency."""
    return listings.listing_history(read_table(spark, data_dir, "stock"))


def issuer_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ticker to its issuer across renames and share classes."""
    return listings.issuer_lineage(read_table(spark, data_dir, "stock"))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each ticker's variance explained by the first principal component."""
    return comovement.market_factor(read_table(spark, data_dir, "stock"))


def similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of tickers with highly correlated daily changes."""
    return comovement.find_similar_tickers(read_table(spark, data_dir, "stock"))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers linked by highly correlated daily changes."""
    return comovement.comovement_groups(read_table(spark, data_dir, "stock"))


def watchlist_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored quote for every watchlist entry."""
    return listings.watchlist_latest_quotes(
        read_table(spark, data_dir, "watchlist"), read_table(spark, data_dir, "stock")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct tickers and trades from stored daily summaries."""
    summary_table = counts.open_summary_table(
        spark, new_scratch_path(spark, "summaries")
    )
    counts.summarize_days(read_table(spark, data_dir, "stock"), summary_table)
    return counts.estimate_distinct_counts(summary_table.read())


def trade_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying each ticker at unusually low prices and selling at unusually high ones."""
    return backtest.trade_backtest(read_table(spark, data_dir, "stock"))
