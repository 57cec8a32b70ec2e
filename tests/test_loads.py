"""Test the batch jobs end to end: side outputs, failures, reruns and restarts.

The token and malformed response bodies are synthetic test data.
"""

import pytest

from tests.services import watchlist
from tests.support import (
    H0,
    H1,
    H2,
    body,
    make_dataframe,
    run,
    make_stock_df,
    values,
)
from tickerloom.operators.alerts import Thresholds
from tickerloom.plans.maintenance import clear_run_hours
from tickerloom.schema import RESPONSES, RUNS

HISTORY = [("OLD", H0, 1.0), ("OLD", H1, 2.0), ("OLD", H2, 3.0)]


@pytest.fixture
def store(spark, store):
    store.stock.append(make_stock_df(spark, *HISTORY))
    return store


def stored(store):
    return values(store.stock.read(), "ticker", "hour_key", "price")


def alerts(store):
    return values(store.alerts.read(), "hour_key", "side", "ticker")


def landed(spark, runs, responses):
    return make_dataframe(spark, runs, RUNS), make_dataframe(
        spark, responses, RESPONSES
    )


def test_clear_run_hours_reports_malformed_dates(spark, store):
    runs_df = make_dataframe(
        spark, [run(1, 10), run(2, 12, 0, ""), run(3, 14, 0, "2024-1-2")], RUNS
    )
    assert clear_run_hours(runs_df, store.stock) == [2]
    assert stored(store) == HISTORY[1:]
