"""Test the run log, archive and hourly summaries, which limit job cost as the history grows."""

from pathlib import Path
from statistics import quantiles
from unittest import mock

import pytest

from tests.support import (
    H0,
    H1,
    H2,
    Stop,
    body,
    make_dataframe,
    quote,
    make_response,
    run,
    corrupt_parquet_files,
    make_stock_df,
    stopping_after,
    values,
)
from tickerloom.plans.archive import archive_hours, read_tiers
from tickerloom.plans.profiles import profile_history, refresh_summaries
from tickerloom.schema import RESPONSES, RUNS
from tickerloom.sinks.stock import StockArchive, StockTable

DAY_BEFORE = "2024_01_01_10_00"
DAY_AFTER = "2024_01_03_10_00"


def make_single_run(spark, run_id, minute=0):
    responses = [make_response(run_id, 0, body(quote(f"RUN{run_id}")))]
    return make_dataframe(spark, [run(run_id, 10, minute)], RUNS), make_dataframe(
        spark, responses, RESPONSES
    )


def collect_price_tiers(store):
    return values(read_tiers(store.stock, store.archive), "price", "tier")


def test_archive_compacts_by_day_and_merges_reloaded_hour(spark, store):
    hours = [DAY_BEFORE, H0, H0, H1, DAY_AFTER]
    store.stock.append(
        make_stock_df(
            spark, *((f"T{n}", hour, float(n)) for n, hour in enumerate(hours))
        )
    )
    assert archive_hours(store.stock, store.archive, "2024_01_03") == [
        DAY_BEFORE,
        H0,
        H1,
    ]
    files_by_day = store.archive.data_files()
    assert [len(file_names) for file_names in files_by_day.values()] == [1, 1]
    assert archive_hours(store.stock, store.archive, "2024_01_03") == []

    store.stock.replace_hours(make_stock_df(spark, ("T1", H0, 9.0), ("T1", H0, 9.0)))
    assert collect_price_tiers(store) == [
        (0, "archive"),
        (3, "archive"),
        (4, "live"),
        (9, "live"),
        (9, "live"),
    ]
    assert archive_hours(store.stock, store.archive, "2024_01_03") == [H0]
    assert collect_price_tiers(store) == [
        (0, "archive"),
        (3, "archive"),
        (4, "live"),
        (9, "archive"),
        (9, "archive"),
    ]
    assert store.archive.data_files()["2024_01_01"] == files_by_day["2024_01_01"]
    assert values(spark.read.parquet(store.stock.path), "price") == [4.0]


def test_partially_deleted_hour_does_not_overwrite_archive(spark, store):
    for rows in ([("A", H0, 1.0), ("A", H1, 3.0)], [("B", H0, 2.0)]):
        store.stock.append(make_stock_df(spark, *rows))

    def delete_one_file_and_fail(*_):
        next(Path(store.stock.path, f"hour_key={H0}").glob("*.parquet")).unlink()
        raise Stop

    with stopping_after(StockArchive, "replace_hours"), pytest.raises(Stop):
        archive_hours(store.stock, store.archive, H2)
    assert collect_price_tiers(store) == [(1, "live"), (2, "live"), (3, "live")]
    with mock.patch.object(
        StockTable, "clear", delete_one_file_and_fail
    ), pytest.raises(Stop):
        archive_hours(store.stock, store.archive, H2)
    store.stock.replace_hours(make_stock_df(spark, ("A", H1, 9.0)))
    assert archive_hours(store.stock, store.archive, H2) == [H1]
    assert collect_price_tiers(store) == [
        (1, "archive"),
        (2, "archive"),
        (9, "archive"),
    ]


def test_summary_refresh_does_not_rescan_unchanged_hour(spark, store):
    store.stock.append(make_stock_df(spark, ("A", H0, 1.0)))
    refresh_summaries(store)
    corrupt_parquet_files(store.stock.path)
    store.stock.append(make_stock_df(spark, ("A", H1, 3.0)))
    price_profile_df = profile_history(store).filter("column_name = 'price'")
    assert values(price_profile_df, "n", "mean", "p25") == [(2, 2.0, 1.5)]


def test_historical_hour_is_rescanned_only_on_large_quartile_shift(spark, store):
    prices_by_hour = {}

    def load_and_check_quartiles(hour, prices):
        prices_by_hour[hour] = prices
        store.stock.replace_hours(
            make_stock_df(spark, *(("A", hour, price) for price in prices))
        )
        actual = values(
            profile_history(store).filter("column_name = 'price'"), "p25", "p50", "p75"
        )
        all_prices = [
            price for hour_prices in prices_by_hour.values() for price in hour_prices
        ]
        assert list(actual[0]) == pytest.approx(
            quantiles(all_prices, method="inclusive"), rel=1e-12
        )

    load_and_check_quartiles(H0, [1.01**n for n in range(600)])
    assert store.hour_values.read().count() < 80
    load_and_check_quartiles(H1, [300 + n / 7 for n in range(400)])
    corrupt_parquet_files(store.stock.path)
    load_and_check_quartiles(H2, [12.3, 145.1, 145.2, 320.5])
    load_and_check_quartiles(H2, [12.2, 145.3, 145.4, 320.6])
