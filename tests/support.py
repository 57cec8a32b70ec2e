"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import io
import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tickerloom import schema
from tickerloom.sources.tables import TABLES

H0 = "2024_01_02_10_00"
H1 = "2024_01_02_12_00"
H2 = "2024_01_02_14_00"

# Synthetic quote with every field populated.
DEFAULT_QUOTE = {
    "ticker": "AAA",
    "name": "Alpha",
    "exchange_short": "EX0",
    "exchange_long": "Exchange 0",
    "mic_code": "XEX0",
    "currency": "USD",
    "price": 20.5,
    "day_high": 22.0,
    "day_low": 18.0,
    "day_open": 19.0,
    "week_52_high": 150.0,
    "week_52_low": 8.0,
    "market_cap": "2500000000000",
    "previous_close_price": 19.5,
    "previous_close_price_time": "2024-01-01T16:00:00.000000",
    "day_change": 0.84,
    "volume": 1200300,
    "is_extended_hours_price": False,
    "last_trade_time": "2024-01-02T09:59:58.123456",
}


def data_dir(scale: str) -> str:
    """Return the test data directory for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def quote(ticker: str | None = "AAA", price: float | None = 20.5, **changes) -> dict:
    return {**DEFAULT_QUOTE, "ticker": ticker, "price": price, **changes}


def body(*quotes: Mapping) -> str:
    return json.dumps({"meta": {"returned": len(quotes)}, "data": list(quotes)})


def make_response(
    run_id: int, group_id: int, text: str | None, status: int | None = 200, **overrides
) -> dict:
    key = {"run_id": run_id, "group_id": group_id}
    defaults = {"symbols": "AAA", "received_at": datetime(2024, 1, 2, 10, 1)}
    return {**key, **defaults, "status": status, "body": text, **overrides}


def run(
    run_id: int, hour: int, minute: int = 0, process_date: str | None = None
) -> dict:
    return {
        "run_id": run_id,
        "started_at": datetime(2024, 1, 2, hour, minute),
        "process_date": process_date,
        "run_type": "manual",
        "token": f"{run_id:032x}",
    }


def make_arrow_table(rows: Iterable[Mapping], table_schema: StructType) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], table_schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, table_schema), table_schema)


def make_stock_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a stock DataFrame from ``(ticker, hour_key, price)`` tuples."""
    return make_dataframe(
        spark,
        [dict(zip(("ticker", "hour_key", "price"), r)) for r in rows],
        schema.STOCK,
    )


def write_tables(directory: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write each source table as Parquet and return the directory. Omitted tables are written empty."""
    for name, table_schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), table_schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def list_parquet_files(directory: str | Path) -> set[str]:
    """List Parquet part files recursively. Spark never reuses file names, so rewrites are detectable."""
    return {
        str(path.relative_to(directory))
        for path in Path(directory).rglob("part-*.parquet")
    }


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def corrupt_parquet_files(directory: str | Path) -> None:
    """Overwrite the Parquet part files under a directory with invalid bytes so that any read fails."""
    for path in Path(directory).rglob("part-*.parquet"):
        path.write_bytes(b"junk" * 10)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


class Stop(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopping_after(owner: type, method: str) -> Iterator[None]:
    """Temporarily patch a method to raise ``Stop`` after each call completes."""
    original = getattr(owner, method)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise Stop

    with mock.patch.object(owner, method, call_then_raise):
        yield


def values(df: DataFrame, *columns: str) -> list:
    """Collect the selected columns as sorted tuples, or as sorted scalars for a single column."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: list(map(_sort_key, row)),
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(statement: str, directory: str) -> pa.Table:
    """Load the directory's source tables into DuckDB and run a SQL statement against them."""
    with duckdb.connect() as connection:
        for name in TABLES:
            # Load through Arrow, or DuckDB would push filters down to Parquet statistics that exclude NaN.
            connection.register(
                f"{name}_rows", pq.read_table(f"{directory}/{name}.parquet")
            )
            connection.execute(f"CREATE TABLE {name} AS FROM {name}_rows")
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    schemas = [
        [(field.name, str(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]} != {schemas[1]}"
    columns = sorted(
        actual.column_names, key=lambda name: actual[name].type == pa.float64()
    )
    actual_rows, expected_rows = (
        sorted(
            zip(*(table[name].to_pylist() for name in columns)),
            key=lambda r: list(map(_sort_key, r)),
        )
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"of {len(actual_rows)} and {len(expected_rows)} rows, {dict(zip(columns, actual_row))} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows != {len(expected_rows)}"


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    return (2,) if value != value else (1, value)


def _is_close(got: object, wanted: object) -> bool:
    if not (isinstance(got, float) and isinstance(wanted, float)):
        return got == wanted
    both_nan = math.isnan(got) and math.isnan(wanted)
    return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
