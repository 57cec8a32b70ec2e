"""Helper for building watchlist DataFrames in quote service tests."""

from __future__ import annotations

import time

from tests.support import body, make_dataframe, quote
from tickerloom.schema import WATCHLIST


def watchlist(spark, *symbols):
    return make_dataframe(
        spark, [{"ord": 10 * n, "symbol": s} for n, s in enumerate(symbols)], WATCHLIST
    )
