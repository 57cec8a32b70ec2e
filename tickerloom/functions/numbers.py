"""Validation and conversion expressions for potentially dirty numeric data."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Batch ids are SHA-1 digests reduced modulo the largest signed 32-bit integer.
BATCH_ID_MODULUS = 2147483647

# Capture groups: sign, integer digits, fractional digits, exponent. At least one digit is required.
_DECIMAL_PATTERN = r"^ *([+-]?)(?=\.?\d)(\d*)(?:\.(\d*))?(?:[eE]([+-]?\d+))? *\z"
_SHORT_INTEGER_PATTERN = r"^\d{1,18}\z"
_BIGINT_DIGITS = 19


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite. Supports Parquet predicate pushdown."""
    value = _to_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column | str) -> Column:
    """Check that a number is finite and greater than 0."""
    value = _to_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), _to_column(value))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a number to a range, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def safe_bigint(text: Column) -> Column:
    """Parse a decimal string as a bigint, truncating toward zero; null on invalid input or overflow.

    The decimal point is shifted with string operations, since a cast to double loses
    precision and a cast to decimal rounds a long fraction up.
    """
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _DECIMAL_PATTERN, n) for n in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    shift = F.when(exponent == "", 0.0).otherwise(exponent.cast("double"))
    integer_length = F.length(digits) - F.length(fraction) + shift
    return (
        F.when(text.rlike(_SHORT_INTEGER_PATTERN), text.cast("bigint"))
        .when(text.isNull() | ~text.rlike(_DECIMAL_PATTERN), None)
        .when((digits == "") | (integer_length <= 0), 0)
        .when(
            integer_length <= _BIGINT_DIGITS,
            F.concat(sign, F.rpad(digits, integer_length.cast("int"), "0")).try_cast(
                "bigint"
            ),
        )
    )


def batch_id(token: Column) -> Column:
    """Derive a run's batch id: its token's SHA-1, as an unsigned integer, modulo 2**31 - 1."""
    digest = F.sha1(token)
    remainder = F.lit(0)
    for start in range(1, 41, 8):
        word = F.conv(F.substring(digest, start, 8), 16, 10).cast("bigint")
        remainder = (remainder * (2**32 % BATCH_ID_MODULUS) + word) % BATCH_ID_MODULUS
    return remainder
