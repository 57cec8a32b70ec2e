"""Parsing and validation of quote service responses.

A body is valid if it is exactly one JSON object whose ``data`` is an array of objects with
numbers in the numeric fields and a boolean in the flag field. Missing fields are null, and unknown
fields and members are ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tickerloom.files import table_path
from tickerloom.operators.constraints import breaks_constraints
from tickerloom.schema import QUOTE, RESPONSE_KEY, TEXT, columns

HTTP_OK = 200

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Randomly generated so that a response body cannot collide with or spoof this field name.
_SENTINEL_FIELD = f"_{uuid.uuid4().hex}"

# Java regex matching is much faster when the pattern starts with a literal rather than a group.
_FRACTIONAL_MARKET_CAP = r'"market_cap"\s*:\s*(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=[\s,}])'


class ServiceError(RuntimeError):
    """Raised when a quote service request does not return HTTP 200."""


def has_ok_status() -> Column:
    """Check for HTTP 200. A null status, which indicates a timeout, evaluates to false."""
    return F.col("status").eqNullSafe(HTTP_OK)


def require_success(responses: DataFrame) -> DataFrame:
    """Return ``responses`` if all have status 200, and raise ``ServiceError`` otherwise."""
    failed = responses.filter(~has_ok_status()).select("group_id", "status").first()
    if failed is not None:
        raise ServiceError(
            f"request {failed.group_id} ended with status {failed.status}"
        )
    return responses


def with_data_array(
    df: DataFrame,
    output_col: str,
    body: Column,
    element_type: DataType,
    member: str = "data",
) -> DataFrame:
    """Parse the ``member`` array of ``body`` into ``output_col``; null unless the entire body parses.

    ``from_json`` stops after the first value, so the body is wrapped in an array and followed by a
    sentinel, which makes trailing content an error. A body that closes the array early loses the
    sentinel, and cannot spoof it or reopen the array without knowing the sentinel field name.
    """
    body_schema = columns(**{member: ArrayType(element_type), _SENTINEL_FIELD: TEXT})
    envelope_schema = columns(**{_SENTINEL_FIELD: ArrayType(body_schema)}, corrupt=TEXT)
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        body,
        F.lit(f',{{"{_SENTINEL_FIELD}":""}}]}}'),
    )
    parsed = F.from_json(wrapped, envelope_schema, STRICT_JSON)
    payload = F.get(_SENTINEL_FIELD, 0)
    sentinel = F.get(_SENTINEL_FIELD, 1)
    is_valid = (
        F.col("corrupt").isNull()
        & (F.size(_SENTINEL_FIELD) == 2)
        & sentinel[_SENTINEL_FIELD].isNotNull()
    )
    # Filters cannot be pushed below a generator, so each body is parsed only once.
    return df.select("*", F.inline(F.array(parsed))).select(
        *df.columns, F.when(is_valid, payload[member]).alias(output_col)
    )


def with_exact_market_cap(body: Column) -> Column:
    """Quote fractional ``market_cap`` values so Spark does not lose precision parsing them as doubles."""
    return F.regexp_replace(body, _FRACTIONAL_MARKET_CAP, '"market_cap":"$1"')


def with_quotes(responses: DataFrame) -> DataFrame:
    """Add each response's ``quotes`` array, which is null if the body is malformed."""
    parsed = with_data_array(
        responses, "quotes", with_exact_market_cap(F.col("body")), QUOTE
    )
    all_objects = F.forall("quotes", lambda quote: quote.isNotNull())
    return parsed.withColumn("quotes", F.when(all_objects, F.col("quotes")))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``quotes`` and its ``fault``: 'bad_status', 'unreadable' or null."""
    fault = F.when(~has_ok_status(), "bad_status").when(
        F.col("quotes").isNull(), "unreadable"
    )
    return with_quotes(responses).withColumn("fault", fault)


def check_responses(responses: DataFrame) -> DataFrame:
    """Parse responses and compute the columns used to validate their run.

    ``quotes`` is null and ``quote_count`` is 0 for a response with a ``fault``.
    """
    quotes = F.when(F.col("fault").isNull(), F.col("quotes"))
    return parse_responses(responses).select(
        *RESPONSE_KEY,
        "fault",
        F.coalesce(F.array_size(quotes), F.lit(0)).alias("quote_count"),
        F.exists(quotes, breaks_constraints).alias("breaks_constraints"),
        quotes.alias("quotes"),
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses on ``RESPONSE_KEY``."""
    return responses.dropDuplicates(list(RESPONSE_KEY))


def invalid_responses(responses: DataFrame) -> DataFrame:
    """Return the deduplicated invalid responses, each with its ``fault``."""
    invalid_df = parse_responses(responses).filter(F.col("fault").isNotNull())
    return deduplicate_responses(invalid_df.drop("quotes"))


def quarantine_invalid_responses(
    responses: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split responses into valid and quarantined DataFrames in a single pass, and return both.

    Both are written to the ``triaged`` table in ``output_dir``, in the ``quarantined=false`` and
    ``quarantined=true`` partitions. Quarantined responses retain their ``body`` and ``fault``.
    """
    path = table_path(output_dir, "triaged")
    is_invalid = F.col("fault").isNotNull()
    classified_df = parse_responses(deduplicate_responses(responses)).withColumns(
        {
            "quarantined": is_invalid,
            "body": F.when(is_invalid, F.col("body")),
            "quotes": F.when(~is_invalid, F.col("quotes")),
        }
    )
    writer = classified_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy="quarantined")
    stored_df = responses.sparkSession.read.schema(classified_df.schema).parquet(path)
    return (
        stored_df.filter("NOT quarantined").drop("quarantined", "fault", "body"),
        stored_df.filter("quarantined").drop("quarantined", "quotes"),
    )


def unnest_quotes(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per quote, with its array index as ``pos``."""
    return parsed_df.select(
        *RESPONSE_KEY, F.posexplode("quotes").alias("pos", "quote")
    ).select(*RESPONSE_KEY, "pos", "quote.*")
