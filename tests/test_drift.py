"""Test the Kolmogorov-Smirnov distance between a staged hour and the history against a full-sort reference."""

import math

import numpy as np
import pytest

from tests.support import make_stock_df, values
from tickerloom.quality.drift import value_drift


def hour(day, hour_of_day=10):
    return f"2024_01_{day:02}_{hour_of_day:02}_00"


def rows(spark, prices_by_hour):
    return make_stock_df(
        spark,
        *(
            ("A", hour_key, price)
            for hour_key, prices in prices_by_hour.items()
            for price in prices
        ),
    )


def distance(current, history):
    points = np.concatenate([current, history])
    ecdfs = [
        np.searchsorted(np.sort(sample), points, "right") / len(sample)
        for sample in (current, history)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def test_distances_match_hand_computed_values(spark):
    stock = {
        hour(1): [1.0, 2.0, math.nan],
        hour(2): [3.0, 4.0],
        hour(1, 12): [0.0, 7.0, None],
    }
    staged = {
        hour(1): [5.0],
        hour(2): [100.0, 200.0],
        hour(3): [1.0, math.inf],
        hour(4): [None],
        None: [1.0],
    }
    staged[hour(2, 12)] = [-0.0, -0.0, 7.0, 7.0]
    drift_df = value_drift(rows(spark, staged), rows(spark, stock), ["price"])
    assert values(drift_df, "hour_key", "n", "history_n", "distance") == [
        (hour(1), 1, 0, None),
        (hour(2), 2, 2, 1.0),
        (hour(2, 12), 4, 2, 0.0),
        (hour(3), 1, 4, 0.75),
        (hour(4), 0, 4, None),
    ]


def test_distance_is_exact_for_tightly_clustered_values(spark):
    rng = np.random.default_rng(5)
    spreads = dict(enumerate([1e-14, 1e-9, 1e-6, 1e-3, 5.0]))
    stock, staged = (
        {
            hour(day, hour_of_day): -1 + spread * rng.normal(size=size).round(2)
            for hour_of_day, spread in spreads.items()
        }
        for day, size in ((1, 400), (2, 90))
    )
    drift_df = value_drift(
        rows(spark, staged), rows(spark, stock), ["price"], max_sorted_values=5
    )
    expected = [
        (
            hour(2, hour_of_day),
            pytest.approx(
                distance(staged[hour(2, hour_of_day)], stock[hour(1, hour_of_day)])
            ),
        )
        for hour_of_day in spreads
    ]
    assert values(drift_df, "hour_key", "distance") == expected
