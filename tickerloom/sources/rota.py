"""Request scheduling for watchlists that exceed the service's per-run quota."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import normalize_symbol
from tickerloom.operators.ordering import with_row_index
from tickerloom.sources.responses import has_ok_status
from tickerloom.sources.watchlist import SYMBOLS_PER_REQUEST


def distinct_symbols(watchlist: DataFrame) -> DataFrame:
    """Return distinct normalized symbols with their lowest ``ord``, excluding nulls and blanks."""
    by_symbol = watchlist.groupBy(normalize_symbol(F.col("symbol")).alias("symbol"))
    return by_symbol.agg(F.min("ord").alias("ord")).filter(F.col("symbol") != "")


def served_symbols(responses: DataFrame) -> DataFrame:
    """Return one row per symbol of each successful request, with ``received_at`` as ``asked_at``."""
    symbols = responses.filter(has_ok_status()).select(
        F.explode(F.split("symbols", ",")).alias("symbol"),
        F.col("received_at").alias("asked_at"),
    )
    return symbols.withColumn("symbol", normalize_symbol(F.col("symbol")))


def max_symbols_per_run(quota: int, request_size: int) -> int:
    """Return how many symbols fit in ``quota`` requests of ``request_size`` symbols each."""
    if quota < 1 or request_size < 1:
        raise ValueError(
            "a turn needs at least one request, and a request at least one symbol"
        )
    return quota * request_size


def schedule_requests(
    watchlist: DataFrame,
    request_history: DataFrame,
    quota: int,
    request_size: int = SYMBOLS_PER_REQUEST,
) -> DataFrame:
    """Assign each distinct symbol to an upcoming run, with at most ``quota`` requests per run.

    Symbols missing from ``request_history`` come first, then the least recently requested; ``ord``
    breaks ties. ``turn`` is the zero-based run index and ``group_id`` the request index within a run.
    """
    symbols_per_run = max_symbols_per_run(quota, request_size)
    last_requested = request_history.groupBy("symbol").agg(
        F.max("asked_at").alias("last_asked_at")
    )
    queue = distinct_symbols(watchlist).join(last_requested, "symbol", "left")
    return with_row_index(queue, ["last_asked_at", "ord", "symbol"]).selectExpr(
        "ord",
        "symbol",
        "last_asked_at",
        f"position div {symbols_per_run:d} AS turn",
        f"position % {symbols_per_run:d} div {request_size:d} AS group_id",
    )
