"""Full-history analyses per ticker that avoid a shuffle when the table is bucketed by ticker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.numbers import is_positive
from tickerloom.operators.ordering import with_lag

MAX_ROWS_IN_ONE_TASK = 10_000_000

_TRADE_ORDER = ("hour_key", "last_trade_time", "price")


def ticker_summary(
    stock: DataFrame, max_rows_in_one_task: int = MAX_ROWS_IN_ONE_TASK
) -> DataFrame:
    """Return each ticker's row, hour and price change counts and first, last, low and high prices.

    Only finite, positive prices are used, ordered by hour, trade time and price, with nulls first.
    Each ticker is aggregated within its partition after a single sort. Only skewed tickers, those
    with more than ``max_rows_in_one_task`` rows, are shuffled into range partitions; there is at
    most one such ticker per ``max_rows_in_one_task`` input rows.
    """
    skewed_counts = (
        stock.groupBy("ticker").count().filter(F.col("count") > max_rows_in_one_task)
    )
    skewed = [row.ticker for row in skewed_counts.collect()]
    is_skewed = F.col("ticker").isin(skewed)

    summary = _summarize_with_single_sort(stock.filter(~is_skewed))
    return (
        summary.union(_summarize_by_range_partition(stock.filter(is_skewed)))
        if skewed
        else summary
    )


def find_record_breaking_prices(staged: DataFrame, stock: DataFrame) -> DataFrame:
    """Find staged tickers and hours with a price outside that ticker's stored price range.

    ``side`` is 'high' or 'low', and ``record`` is the previous high or low. Only finite, positive
    prices are used. The staged extremes are joined to the history without shuffling the history.
    """
    low, high = F.min("price"), F.max("price")
    stored_extremes = stock.filter(is_positive("price")).groupBy("ticker")
    stored_extremes = stored_extremes.agg(
        low.alias("record_low"), high.alias("record_high")
    )
    staged_by_hour = staged.filter(is_positive("price")).groupBy("ticker", "hour_key")
    unpivot = "stack(2, 'low', low, record_low, 'high', high, record_high) AS (side, price, record)"
    return (
        stored_extremes.join(
            staged_by_hour.agg(low.alias("low"), high.alias("high")), "ticker"
        )
        .selectExpr("ticker", "hour_key", unpivot)
        .filter("IF(side = 'low', price < record, price > record)")
    )


def _select_trades(stock: DataFrame) -> DataFrame:
    """Select the ticker and sort columns, replacing non-finite or non-positive prices with null."""
    valid_price = F.when(is_positive("price"), F.col("price"))
    return stock.withColumn("price", valid_price).select("ticker", *_TRADE_ORDER)


def _summarize_with_single_sort(stock: DataFrame) -> DataFrame:
    """Compute all metrics from one sort, as another sort or grouping would buffer the rows again."""
    trade_window = Window.partitionBy("ticker").orderBy(*_TRADE_ORDER)
    preceding_window = trade_window.rowsBetween(Window.unboundedPreceding, -1)
    trades = _select_trades(stock).withColumns(
        {
            "previous": F.last("price", ignorenulls=True).over(preceding_window),
            "opens_hour": ~F.col("hour_key").eqNullSafe(
                F.lag("hour_key").over(trade_window)
            ),
        }
    )
    return _summarize(trades, F.count("*"), F.count_if("opens_hour"))


def _summarize_by_range_partition(stock: DataFrame) -> DataFrame:
    """Compute the summary for skewed tickers using range partitioning.

    Duplicate trades are aggregated first, since equal keys cannot be split across partitions.
    """
    trades = (
        _select_trades(stock.hint("rebalance")).groupBy("ticker", *_TRADE_ORDER).count()
    )
    priced = trades.filter("price IS NOT NULL")
    unpriced = trades.filter("price IS NULL")
    lagged = with_lag(priced, "ticker", _TRADE_ORDER, "price", "previous")
    trades = lagged.unionByName(unpriced, allowMissingColumns=True)
    return _summarize(trades, F.sum("count"), F.count_distinct("hour_key"))


def _summarize(trades: DataFrame, row_count: Column, hour_count: Column) -> DataFrame:
    trade = F.when(F.col("price").isNotNull(), F.struct(*_TRADE_ORDER))
    return trades.groupBy("ticker").agg(
        row_count.alias("row_count"),
        hour_count.alias("hours"),
        F.min("hour_key").alias("first_hour"),
        F.max("hour_key").alias("last_hour"),
        F.min(trade)["price"].alias("first_price"),
        F.max(trade)["price"].alias("last_price"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
        F.count_if(F.col("price") != F.col("previous")).alias("price_changes"),
    )
