"""Deduplication and completeness checks for quotes.

All checks use raw values, so empty and unparseable strings do not count as missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.schema import DOUBLE, QUOTE, QUOTE_FIELDS


def _is_missing_sql(field: str) -> str:
    can_be_nan = QUOTE[field].dataType == DOUBLE
    return (
        f"({field} IS NULL OR isnan({field}))" if can_be_nan else f"({field} IS NULL)"
    )


def is_incomplete(fields: Sequence[str] = QUOTE_FIELDS) -> Column:
    """Check whether any of the quote's ``fields`` is null or NaN."""
    return F.expr(" OR ".join(_is_missing_sql(field) for field in fields))


def missing_mask() -> Column:
    """Encode the quote's missing fields as a bitmask, where bit ``i`` represents field ``i``.

    A fixed-width value keeps aggregations hash-based and their shuffles small.
    """
    bits = (
        f"IF({_is_missing_sql(field)}, {1 << i}, 0)"
        for i, field in enumerate(QUOTE_FIELDS)
    )
    return F.expr(" + ".join(bits))


def missing_fields(mask: Column) -> Column:
    """Decode a ``missing_mask`` into sorted, comma-separated field names."""
    names = F.filter(F.lit(list(QUOTE_FIELDS)), lambda _, i: F.bit_get(mask, i) == 1)
    return F.array_join(F.array_sort(names), ",")


def incomplete_rows(
    quotes: DataFrame, fields: Sequence[str] = QUOTE_FIELDS
) -> DataFrame:
    """Return the quotes with a missing value in any of ``fields``."""
    return quotes.filter(is_incomplete(fields))


def complete_rows(quotes: DataFrame, fields: Sequence[str] = QUOTE_FIELDS) -> DataFrame:
    """Return the quotes with all ``fields`` present; the complement of ``incomplete_rows``."""
    return quotes.filter(~is_incomplete(fields))


def distinct_quotes(
    quotes: DataFrame, group_by: Sequence[str] = ("hour_key",)
) -> DataFrame:
    """Deduplicate on ``group_by`` and all quote fields, dropping the other columns."""
    return quotes.select(*group_by, *QUOTE_FIELDS).distinct()
