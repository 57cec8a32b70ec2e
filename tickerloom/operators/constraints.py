"""The stock table's constraints as a check, since Parquet enforces none of them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.schema import MAX_LENGTHS, STOCK_KEY


class ConstraintError(ValueError):
    """Raised when rows to be written violate the stock table's constraints."""


def _constraint_checks(row: Column | None) -> Iterator[tuple[str, str, Column, Column]]:
    """Yield the column name, rule name, value and violation predicate for each constraint."""
    for name, max_length in MAX_LENGTHS.items():
        if row is not None and name == "hour_key":
            continue
        value = F.col(name) if row is None else row[name]
        if name in STOCK_KEY:
            yield name, "not_null", value, value.isNull()
        yield name, "max_length", value, F.length(value) > max_length


def breaks_constraints(quote: Column | None = None) -> Column:
    """Check the current row, or a ``quote`` struct without an hour key, for violations. Never null."""
    return F.coalesce(
        reduce(or_, (is_violated for *_, is_violated in _constraint_checks(quote))),
        F.lit(False),
    )


def constraint_violations(df: DataFrame) -> DataFrame:
    """Return one row per constraint violation, with the offending column and value length."""
    violations = [
        F.when(
            is_violated,
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.length(value).alias("value_length"),
            ),
        )
        for name, rule, value, is_violated in _constraint_checks(None)
    ]
    return df.filter(breaks_constraints()).select(
        "batch_id", *STOCK_KEY, F.inline(F.array_compact(F.array(*violations)))
    )


def enforce_constraints(df: DataFrame) -> DataFrame:
    """Add a lazy check that fails the job on a constraint violation, without an extra scan.

    The check is a column expression because the optimizer could push a filter down past a join
    that removes the offending rows.
    """
    message = F.format_string("row (%s, %s) breaks the table's constraints", *STOCK_KEY)
    ticker = F.when(breaks_constraints(), F.raise_error(message)).otherwise(
        F.col("ticker")
    )
    return df.withColumn("ticker", ticker)


def validate_staged_loads(staged: DataFrame) -> DataFrame:
    """Treat each staged hour as one load, and accept it only if all its rows are valid."""
    return (
        staged.groupBy("hour_key")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(breaks_constraints()).alias("broken_rows"),
        )
        .withColumn("accepted", F.col("broken_rows") == 0)
    )
