"""Ticker reference data: listing history, issuer lineage and latest quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import is_positive
from tickerloom.functions.text import normalize_symbol
from tickerloom.operators.components import connected_components
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.ordering import last_per_key
from tickerloom.operators.series import hourly_window, last_of_hour
from tickerloom.workspace import materialize

LISTING_COLUMNS = ("name", "exchange_short", "currency")


def listing_history(stock: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ticker's name, exchange and currency.

    A version is valid until the next one starts; hours without a complete listing do not close it.
    """
    complete_rows = stock.filter(
        " AND ".join(f"{name} != ''" for name in LISTING_COLUMNS)
    )
    listing = F.struct(*LISTING_COLUMNS)
    return (
        last_of_hour(complete_rows, LISTING_COLUMNS)
        .withColumn(
            "unchanged", listing.eqNullSafe(F.lag(listing).over(hourly_window()))
        )
        .filter("NOT unchanged")
        .select(
            "ticker",
            F.row_number().over(hourly_window()).alias("version"),
            *LISTING_COLUMNS,
            F.col("hour_key").alias("valid_from"),
            F.lead("hour_key").over(hourly_window()).alias("valid_to"),
        )
    )


def watchlist_latest_quotes(watchlist: DataFrame, stock: DataFrame) -> DataFrame:
    """Return the latest quote with a positive price per watchlist entry, or nulls if it has none."""
    quote_cols = ["hour_key", "last_trade_time", "price", "currency"]
    quotes = stock.filter(is_positive("price")).select("ticker", *quote_cols)
    latest = last_per_key(quotes, ["ticker"], order_by=quote_cols)
    entries = watchlist.withColumn("wanted", normalize_symbol(F.col("symbol")))
    joined = lookup_join(
        entries, latest.withColumn("wanted", F.col("ticker")), ["wanted"], ["ord"]
    )
    return joined.select("ord", "symbol", "ticker", *quote_cols)


def issuer_lineage(stock: DataFrame) -> DataFrame:
    """Group tickers into issuers using connected components over shared names.

    This links share classes, ticker changes and company renames. Each issuer is identified by its
    smallest ticker. Edges connect a ticker only to the smallest ticker with the same name, rather
    than to all of them.
    """
    name = F.nullif(F.trim("name"), F.lit(""))
    listings = materialize(
        stock.select("ticker", name.alias("name")).distinct(), "listings"
    )
    named = listings.filter(F.col("name").isNotNull())
    min_tickers = named.groupBy("name").agg(F.min("ticker").alias("b"))
    edges = lookup_join(
        named.withColumnRenamed("ticker", "a"), min_tickers, ["name"], ["a"], "inner"
    )

    # Attribute each name to its smallest ticker so that it is counted only once.
    name_counts = min_tickers.select(
        F.col("b").alias("ticker"), F.lit(1).alias("owned")
    )
    tickers = (
        name_counts.unionByName(listings.select("ticker", F.lit(0).alias("owned")))
        .groupBy("ticker")
        .agg(F.sum("owned").alias("owned"))
    )
    members = materialize(
        connected_components(tickers, edges, "ticker", "issuer"), "members"
    )
    issuers = members.groupBy("issuer").agg(
        F.count("*").alias("tickers"), F.sum("owned").alias("names")
    )
    return lookup_join(members, issuers, ["issuer"], ["ticker"], "inner").select(
        "ticker", "issuer", "tickers", "names"
    )
