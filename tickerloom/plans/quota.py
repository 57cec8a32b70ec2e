"""Allocate watchlist symbols to each scheduled run within its request quota."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.times import timestamp
from tickerloom.plans.daily import RunRequest
from tickerloom.sinks.store import QuoteStore
from tickerloom.sources.rota import (
    distinct_symbols,
    schedule_requests,
    max_symbols_per_run,
)
from tickerloom.sources.watchlist import SYMBOLS_PER_REQUEST
from tickerloom.workspace import scratch_scope


def reserve_symbols(
    watchlist: DataFrame,
    store: QuoteStore,
    request: RunRequest,
    quota: int,
    batch_size: int = SYMBOLS_PER_REQUEST,
) -> DataFrame:
    """Return a watchlist of the least recently requested symbols that fit in ``quota`` requests.

    The reservation is persisted before any request is sent, so a resumed run gets the same symbols
    even after other runs, and symbols that always fail their run cannot starve the rest. Only enough
    previous reservations to cover the watchlist once are read. Retries do not count against the quota.
    """
    symbols_per_run = max_symbols_per_run(quota, batch_size)
    reservations = store.turns
    run_ids = [request.run_id]
    if not reservations.data_files(run_ids):
        with scratch_scope(store.spark):
            runs_per_cycle = math.ceil(
                distinct_symbols(watchlist).count() / symbols_per_run
            )
            recent_run_ids = sorted(map(int, reservations.partitions()), reverse=True)[
                :runs_per_cycle
            ]
            due = schedule_requests(
                watchlist, reservations.read(recent_run_ids), quota, batch_size
            ).filter("turn = 0")
            audit_cols = {
                "run_id": F.lit(request.run_id),
                "asked_at": timestamp(request.clock),
            }
            reservations.replace(due.withColumns(audit_cols))
    return reservations.read(run_ids).select("ord", "symbol")
