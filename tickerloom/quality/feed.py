"""Data quality checks on raw quotes before they are loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import finite_or_null
from tickerloom.functions.times import parse_quote_time, seconds_between
from tickerloom.operators.cleansing import is_incomplete, missing_fields, missing_mask
from tickerloom.operators.convert import CONVERSIONS
from tickerloom.schema import QUOTE, QUOTE_FIELDS, STOCK_KEY, TEXT

STALE_AFTER_SECONDS = 3600
FREQUENT_SHARE = 0.01


def rejected_quotes(raw: DataFrame) -> DataFrame:
    """Return the first quote per ticker and hour where cleansing rejects it, with its missing fields.

    ``complete_later`` is true if a complete quote arrived later and was dropped as a duplicate.
    """
    return (
        raw.withColumn("mask", missing_mask())
        .groupBy(*STOCK_KEY)
        .agg(
            F.min("arrival_seq").alias("arrival_seq"),
            F.min_by("mask", "arrival_seq").alias("mask_of_first"),
            F.bool_or(F.col("mask") == 0).alias("complete_later"),
        )
        .filter("mask_of_first != 0")
        .select(
            "arrival_seq",
            *STOCK_KEY,
            missing_fields(F.col("mask_of_first")).alias("missing_fields"),
            "complete_later",
        )
    )


def _deduplicate_quotes(raw: DataFrame) -> DataFrame:
    """Deduplicate identical quotes per hour, recording their count and first and last arrival."""
    return raw.groupBy("hour_key", *QUOTE_FIELDS).agg(
        F.count("*").alias("copies"),
        F.min("arrival_seq").alias("first_seq"),
        F.max("arrival_seq").alias("last_seq"),
    )


def cleansing_funnel(raw: DataFrame) -> DataFrame:
    """Reconcile hourly row counts across exact and key-based deduplication and the null filter."""
    ticker_stats = (
        _deduplicate_quotes(raw)
        .withColumn("incomplete", is_incomplete())
        .groupBy(*STOCK_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min_by("incomplete", "first_seq").alias("is_rejected"),
            F.bool_or(~F.col("incomplete")).alias("has_complete"),
        )
    )
    return ticker_stats.groupBy("hour_key").agg(
        F.sum("copies").alias("received"),
        F.sum("versions").alias("distinct_quotes"),
        F.count("*").alias("first_quotes"),
        F.count_if("is_rejected").alias("rejected"),
        F.count_if(~F.col("is_rejected")).alias("kept"),
        F.count_if(F.col("is_rejected") & F.col("has_complete")).alias("lost_tickers"),
    )


def conflicting_quotes(raw: DataFrame) -> DataFrame:
    """Find tickers with conflicting quotes in an hour, where the two load modes would disagree."""
    return (
        _deduplicate_quotes(raw.filter(F.col("ticker").isNotNull()))
        .groupBy(*STOCK_KEY)
        .agg(
            F.sum("copies").alias("quote_count"),
            F.count("*").alias("versions"),
            F.min_by("price", "first_seq").alias("first_price"),
            F.max_by("price", "last_seq").alias("last_price"),
            F.min(finite_or_null("price")).alias("min_price"),
            F.max(finite_or_null("price")).alias("max_price"),
        )
        .filter("versions > 1")
    )


def conversion_failures(raw: DataFrame) -> DataFrame:
    """Count, per hour and field, the values that type conversion would silently turn into null."""
    failure_flags = {
        f"{name}_failed": F.col(name).isNotNull() & convert(F.col(name)).isNull()
        for name, convert in CONVERSIONS.items()
    }

    def build_field_stats(name: str) -> Column:
        is_invalid = F.col(f"{name}_failed")
        return F.struct(
            F.lit(name).alias("field_name"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            (F.count(name) - F.count_if(is_invalid)).alias("valid_count"),
            F.count_if(is_invalid).alias("invalid_count"),
            F.min_by(name, F.when(is_invalid, F.col("arrival_seq"))).alias("example"),
        )

    return (
        raw.withColumns(failure_flags)
        .groupBy("hour_key")
        .agg(F.array(*map(build_field_stats, CONVERSIONS)).alias("tallies"))
        .select("hour_key", F.inline("tallies"))
    )


def field_completeness(raw: DataFrame) -> DataFrame:
    """Count missing and blank values per hour and field.

    ``sole_cause`` counts the quotes in which this is the only missing field. Quotes are first
    aggregated by their missing and blank bitmasks, so only a few patterns explode to 19 rows each.
    """
    blank_mask = " + ".join(
        f"IF(trim({field.name}) = '', {1 << bit}, 0)"
        for bit, field in enumerate(QUOTE)
        if field.dataType == TEXT
    )
    mask_counts = raw.groupBy(
        "hour_key",
        missing_mask().alias("missing_mask"),
        F.expr(blank_mask).alias("blank_mask"),
    ).count()
    is_missing, is_blank = (
        F.bit_get(mask, "bit") for mask in ("missing_mask", "blank_mask")
    )
    is_sole_cause = is_missing * (F.bit_count("missing_mask") == 1).cast("int")
    return (
        mask_counts.select(
            "*", F.posexplode(F.lit(list(QUOTE_FIELDS))).alias("bit", "field_name")
        )
        .groupBy("hour_key", "field_name")
        .agg(
            F.sum("count").alias("quote_count"),
            F.sum(F.col("count") * is_missing).alias("missing"),
            F.sum(F.col("count") * is_blank).alias("blank"),
            F.sum(F.col("count") * is_sole_cause).alias("sole_cause"),
        )
        .withColumn("always_missing", F.col("missing") == F.col("quote_count"))
    )


def stale_quotes(
    raw: DataFrame, max_age_seconds: float = STALE_AFTER_SECONDS
) -> DataFrame:
    """Find tickers whose quotes were stale on arrival, for example after a trading halt."""
    age = seconds_between(
        parse_quote_time(F.col("last_trade_time")), F.col("received_at")
    )
    stale_hour = F.when(F.col("age") > max_age_seconds, F.col("hour_key"))
    return (
        raw.filter(F.col("ticker").isNotNull())
        .select("ticker", "hour_key", age.alias("age"))
        .groupBy("ticker")
        .agg(
            F.count("age").alias("quote_count"),
            F.count(stale_hour).alias("stale_count"),
            F.max("age").alias("max_age_seconds"),
            F.min(stale_hour).alias("first_stale_hour"),
            F.max(stale_hour).alias("last_stale_hour"),
        )
        .filter("stale_count > 0")
    )


def frequent_tickers(raw: DataFrame, min_share: float = FREQUENT_SHARE) -> DataFrame:
    """Find the tickers that make up at least ``min_share`` of all quotes.

    The counts are exact. With partial aggregation, a hot ticker shuffles only one row per task.
    """
    quotes = raw.filter(F.col("ticker").isNotNull())
    total = quotes.agg(F.count("*")).scalar()
    return (
        quotes.groupBy("ticker")
        .agg(F.count("*").alias("estimated_count"))
        .withColumn("total_quotes", total)
        .filter(F.col("estimated_count") / F.col("total_quotes") >= min_share)
    )
