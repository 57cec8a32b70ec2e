"""Schemas and constraints for the tables that the jobs read and write."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def columns(*schemas: StructType, **extra_cols: DataType) -> StructType:
    """Concatenate the fields of ``schemas`` and append ``extra_cols`` as nullable columns."""
    fields = [field for schema in schemas for field in schema.fields]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in extra_cols.items()]
    )


# A raw quote from the API: market cap and timestamps are still strings.
QUOTE = columns(
    ticker=TEXT,
    name=TEXT,
    exchange_short=TEXT,
    exchange_long=TEXT,
    mic_code=TEXT,
    currency=TEXT,
    price=DOUBLE,
    day_high=DOUBLE,
    day_low=DOUBLE,
    day_open=DOUBLE,
    week_52_high=DOUBLE,
    week_52_low=DOUBLE,
    market_cap=TEXT,
    previous_close_price=DOUBLE,
    previous_close_price_time=TEXT,
    day_change=DOUBLE,
    volume=BIGINT,
    is_extended_hours_price=BOOLEAN,
    last_trade_time=TEXT,
)
QUOTE_FIELDS = tuple(QUOTE.names)

# Warehouse table schema, in physical column order.
STOCK = columns(
    ticker=TEXT,
    hour_key=TEXT,
    name=TEXT,
    exchange_short=TEXT,
    exchange_long=TEXT,
    mic_code=TEXT,
    currency=TEXT,
    price=DOUBLE,
    day_high=DOUBLE,
    day_low=DOUBLE,
    day_avg=DOUBLE,
    day_open=DOUBLE,
    week_52_high=DOUBLE,
    week_52_low=DOUBLE,
    market_cap=BIGINT,
    previous_close_price=DOUBLE,
    previous_close_price_time=TIMESTAMP,
    day_change=DOUBLE,
    volume=BIGINT,
    is_extended_hours_price=BOOLEAN,
    last_trade_time=TIMESTAMP,
    insertion_date=TIMESTAMP,
    batch_id=BIGINT,
    price_percentage=DOUBLE,
)

# Warehouse table constraints: non-null key columns and maximum string lengths in characters.
STOCK_KEY = ("ticker", "hour_key")
MAX_LENGTHS = {
    "ticker": 10,
    "hour_key": 17,
    "name": 100,
    "exchange_short": 20,
    "exchange_long": 100,
    "mic_code": 100,
    "currency": 10,
}

# The numeric columns that describe a quote; batch_id is an identifier, not a measure.
MEASURES = tuple(
    field.name
    for field in STOCK.fields
    if field.dataType in (DOUBLE, BIGINT) and field.name != "batch_id"
)

STAGED_STOCK = StructType(
    [field for field in STOCK.fields if field.name != "insertion_date"]
)
RAW_QUOTES = columns(
    columns(arrival_seq=BIGINT, hour_key=TEXT, received_at=TIMESTAMP), QUOTE
)
WATCHLIST = columns(ord=BIGINT, symbol=TEXT)
RUNS = columns(
    run_id=BIGINT, started_at=TIMESTAMP, process_date=TEXT, run_type=TEXT, token=TEXT
)
RESPONSES = columns(
    run_id=BIGINT,
    group_id=BIGINT,
    symbols=TEXT,
    status=INT,
    received_at=TIMESTAMP,
    body=TEXT,
)
# Deduplication key for responses that landed more than once.
RESPONSE_KEY = ("run_id", "group_id")

# Column names used by the API and by warehouse tables that follow its naming.
SOURCE_NAMES = {"week_52_high": "52_week_high", "week_52_low": "52_week_low"}
