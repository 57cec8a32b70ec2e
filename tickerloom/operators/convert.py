"""Conversion of raw quotes to the stock table's schema."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import safe_bigint
from tickerloom.functions.times import parse_quote_time, timestamp
from tickerloom.schema import STOCK, STOCK_KEY

# Parsers for fields that arrive as strings but are stored as other types.
CONVERSIONS = {
    "market_cap": safe_bigint,
    "previous_close_price_time": parse_quote_time,
    "last_trade_time": parse_quote_time,
}


def with_price_percentage(df: DataFrame) -> DataFrame:
    """Add ``price_percentage``, which despite its name is the price multiplied by 100."""
    return df.withColumn("price_percentage", F.col("price") * 100)


def with_day_avg(df: DataFrame) -> DataFrame:
    """Add ``day_avg``, the midpoint of the day's range."""
    return df.withColumn("day_avg", (F.col("day_high") + F.col("day_low")) / 2)


def with_stored_types(df: DataFrame) -> DataFrame:
    """Parse the market cap and both timestamps; invalid strings become null."""
    return df.withColumns(
        {name: convert(F.col(name)) for name, convert in CONVERSIONS.items()}
    )


def with_measures(quotes: DataFrame) -> DataFrame:
    """Parse raw quotes and add both derived columns, preserving all other columns."""
    return with_price_percentage(with_day_avg(with_stored_types(quotes)))


def with_run_metadata(
    df: DataFrame, hour_key: Column, batch_id: Column, loaded_at: Column
) -> DataFrame:
    """Add the run's hour key, batch id and load timestamp to each row."""
    return df.withColumns(
        {
            "hour_key": hour_key,
            "batch_id": batch_id.cast("bigint"),
            "insertion_date": loaded_at,
        }
    )


def conform_to_table(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Select, reorder and cast columns by name to match the stock table's schema.

    Extra columns are dropped and key columns are required. Other missing columns are filled with
    null, except ``insertion_date``, which defaults to ``loaded_at`` or the current time.
    """
    input_cols = set(df.columns)
    if missing_keys := [name for name in STOCK_KEY if name not in input_cols]:
        raise ValueError(f"rows for the stock table need the columns {missing_keys}")
    defaults = {name: F.lit(None) for name in STOCK.names if name not in input_cols}
    if "insertion_date" in defaults:
        defaults["insertion_date"] = timestamp(loaded_at or datetime.now(timezone.utc))
    return df.withColumns(defaults).selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()}) {field.name}"
            for field in STOCK
        )
    )


def convert_quotes(quotes: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Convert quotes with an ``hour_key`` to the stock table's schema, one row per quote."""
    return conform_to_table(with_measures(quotes), loaded_at)
