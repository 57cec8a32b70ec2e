"""Schema drift and symbol coverage checks on landed quote API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tickerloom.functions.text import normalize_symbol
from tickerloom.schema import QUOTE_FIELDS, RESPONSE_KEY, TEXT
from tickerloom.sources.responses import (
    deduplicate_responses,
    has_ok_status,
    with_data_array,
    with_quotes,
)

MIN_UNANSWERED_REQUESTS = 10

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARK = "~"
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_MARK: "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def _json_type(text: Column) -> Column:
    first_char = F.substring(text, 1, 1)
    json_type = F.when(text.isNull(), "null")
    for char, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(first_char == char, type_name)
    return json_type.otherwise("number")


def response_schema_drift(responses: DataFrame) -> DataFrame:
    """Report the observed fields and JSON types, with counts and first and last seen times.

    Includes every body with a ``data`` array, regardless of status. Spark reads any JSON value as
    text, making "12" and 12 indistinguishable, so strings are prefixed with a marker before parsing.
    """
    marked_body = F.regexp_replace("body", _JSON_STRING, f'"{_STRING_MARK}$1"')
    elements = with_data_array(
        deduplicate_responses(responses.select(*RESPONSE_KEY, "received_at", "body")),
        "elements",
        marked_body,
        TEXT,
        member=f"{_STRING_MARK}data",
    ).select("run_id", "received_at", F.explode("elements").alias("element"))
    members = F.from_json("element", MapType(TEXT, TEXT))

    # Nearly all quotes share a few schemas, so aggregate by schema before exploding the fields.
    schema_counts = (
        elements.filter(F.col("element").startswith("{"))
        .withColumn("members", members)
        .groupBy(
            "run_id",
            F.map_keys("members").alias("names"),
            F.transform(F.map_values("members"), _json_type).alias("types"),
        )
        .agg(
            F.count("*").alias("quotes"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    later_names = F.slice("names", F.col("place") + 2, F.size("names"))
    return (
        schema_counts.select("*", F.posexplode("names").alias("place", "name"))
        .filter(~F.array_contains(later_names, F.col("name")))
        .groupBy(
            F.substr("name", F.lit(2)).alias("field_name"),
            F.get("types", "place").alias("json_type"),
        )
        .agg(
            F.sum("quotes").alias("quote_count"),
            F.count_distinct("run_id").alias("run_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("known", F.col("field_name").isin(*QUOTE_FIELDS))
    )


def symbol_coverage(responses: DataFrame) -> DataFrame:
    """Count how often each requested symbol returns no quote, ignoring case and padding."""
    parsed = with_quotes(deduplicate_responses(responses.filter(has_ok_status())))
    requests = parsed.filter(F.col("quotes").isNotNull()).select(
        "received_at",
        F.array_distinct(F.transform(F.split("symbols", ","), normalize_symbol)).alias(
            "asked"
        ),
        F.array_compact(F.transform("quotes.ticker", normalize_symbol)).alias(
            "answered"
        ),
    )
    has_quote = F.array_contains("answered", F.col("symbol"))
    return (
        requests.withColumn("symbol", F.explode("asked"))
        .filter(F.col("symbol") != "")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~has_quote).alias("unanswered"),
            F.max(F.when(has_quote, F.col("received_at"))).alias("last_answered_at"),
        )
    )


def lean_watchlist(
    watchlist: DataFrame,
    responses: DataFrame,
    min_requests: int = MIN_UNANSWERED_REQUESTS,
) -> DataFrame:
    """Deduplicate normalized symbols, keeping their first position, to avoid wasted requests.

    ``worth_asking`` is false for a symbol that was requested at least ``min_requests`` times and
    never returned a quote. The rows where it is true can be used as a new watchlist.
    """
    unique_symbols = (
        watchlist.groupBy(normalize_symbol(F.col("symbol")).alias("symbol"))
        .agg(F.min("ord").alias("ord"), F.count("*").alias("entries"))
        .filter(F.col("symbol") != "")
    )
    should_request = F.col("last_answered_at").isNotNull() | (
        F.col("requests") < min_requests
    )
    return (
        unique_symbols.join(symbol_coverage(responses), "symbol", "left")
        .fillna(0, ["requests"])
        .select(
            "ord", "symbol", "entries", "requests", should_request.alias("worth_asking")
        )
    )
