"""Tests for the models, evaluated on held-out days and quotes."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    H0,
    H1,
    assert_same_rows,
    data_dir,
    make_dataframe,
    quote,
    run_sql,
    values,
)
from tickerloom.models import anomalies, forecasts, queries
from tickerloom.models.linear import LinearModel, fit_classifier, fit_regression
from tickerloom.models.segments import ticker_segments
from tickerloom.schema import RAW_QUOTES, STOCK
from tickerloom.sources.tables import read_table
from tickerloom.sql import get_sql_fragment


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def log_loss(labels: pd.Series, probability) -> float:
    return -np.log(np.where(labels, probability, 1 - probability)).mean()


@pytest.mark.parametrize(
    ("query", "cases", "output", "is_valid"),
    [
        (
            queries.day_range_forecast,
            "_range_cases",
            "predicted",
            lambda x: 0 <= x < np.inf,
        ),
        (queries.breach_forecast, "_breach_cases", "probability", lambda x: 0 < x < 1),
        (
            queries.ticker_segments,
            "_ticker_features",
            "segment",
            lambda x: x in range(5),
        ),
    ],
    ids=["range", "breach", "segments"],
)
def test_edge_cases_produce_valid_output(
    spark, awkward_dir, query, cases, output, is_valid
):
    result = query(spark, awkward_dir)
    assert_same_rows(result.drop(output), run_sql(get_sql_fragment(cases), awkward_dir))
    assert all(map(is_valid, values(result, output)))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_range_forecast_beats_naive_and_constant_baselines(spark, scale):
    predictions = queries.day_range_forecast(spark, data_dir(scale)).toPandas()
    mae = (predictions["predicted"] - predictions["actual"]).abs().mean()
    assert mae <= 0.95 * (predictions["previous"] - predictions["actual"]).abs().mean()
    assert mae < (predictions["actual"].median() - predictions["actual"]).abs().mean()


@pytest.mark.parametrize("count", [2, 9, 10])
def test_models_fit_small_training_sets(spark, count):
    train_df = spark.range(count).selectExpr(
        "double(id) AS x", "3D * id + 1 AS y", "id > 0 AS rose"
    )
    model = fit_regression(train_df, ["x"], "y", fallback=LinearModel())
    assert (model.intercept, model.weights["x"]) == pytest.approx((1, 3), abs=0.01)
    assert fit_classifier(train_df, ["x"], "rose").weights["x"] > 1


def test_single_class_falls_back_to_base_rate_and_logs_it(spark, caplog):
    train_df = spark.range(20).selectExpr("double(id) AS x", "true AS rose")
    assert fit_classifier(train_df, ["x"], "rose") == LinearModel(np.log(21))
    assert "base rate" in caplog.text


def test_range_forecast_fits_ranges_wider_than_price(spark):
    rows = [
        {
            "ticker": f"T{width}",
            "hour_key": f"2024_01_{day:02}_10_00",
            "day_low": 1.0,
            "day_high": 1.0 + width,
        }
        for width in (0.1, 2, 5)
        for day in range(1, 15)
    ]
    forecast = forecasts.day_range_forecast(
        make_dataframe(spark, rows, STOCK)
    ).toPandas()
    assert forecast["predicted"].tolist() == pytest.approx(
        forecast["actual"].tolist(), rel=0.01
    )


def test_breach_forecast_has_high_auc_and_beats_constant_baseline(spark):
    predictions = queries.breach_forecast(spark, data_dir("sf0.1")).toPandas()
    breached = predictions["breached"]
    probability = predictions["probability"]
    assert roc_auc(breached, probability) >= 0.9
    assert log_loss(breached, probability) < log_loss(breached, breached.mean())


def test_direction_forecast_beats_random_baseline(spark, awkward_dir):
    predictions = queries.price_direction_forecast(spark, data_dir("sf0.1")).toPandas()
    assert predictions["rose"].isna().any()
    labelled = predictions.dropna(subset="rose")
    labels = labelled["rose"].astype(bool)
    probability = labelled["probability"]
    assert roc_auc(labels, probability) > 0.53
    assert log_loss(labels, probability) < log_loss(labels, 0.5)
    edge_case_df = queries.price_direction_forecast(spark, awkward_dir)
    assert all(0 < p < 1 for p in values(edge_case_df, "probability"))


@pytest.mark.parametrize(
    ("forecast", "output", "last_known_day"),
    [
        (forecasts.day_range_forecast, "predicted", "2024_03_06"),
        (forecasts.breach_forecast, "probability", "2024_03_06"),
        (forecasts.price_direction_forecast, "probability", "2024_03_05"),
    ],
)
def test_forecasts_have_no_lookahead_bias(spark, forecast, output, last_known_day):
    stock = read_table(spark, data_dir("sf0.01"), "stock")
    is_future = F.col("hour_key") > "2024_03_06"
    perturbed_df = stock.withColumns(
        {
            name: F.col(name) * F.when(is_future, 3).otherwise(1)
            for name in ("price", "day_high")
        }
    )
    before, after = (
        forecast(df).where(F.col("day_key") <= last_known_day).toPandas()
        for df in (stock, perturbed_df)
    )
    merged = before.merge(after, on=["ticker", "day_key"])
    assert len(merged) > 100
    assert merged[f"{output}_x"].tolist() == pytest.approx(
        merged[f"{output}_y"].tolist(), abs=1e-6
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_numbered_by_price(spark, scale):
    segments = queries.ticker_segments(spark, data_dir(scale)).toPandas()
    features = segments[["log_price", "log_volume", "mean_move"]]
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby(segments["segment"]).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (sq_distances.argmin(axis=1) == segments["segment"]).mean() >= 0.95
    assert (
        sq_distances[segments.index, segments["segment"]].sum()
        <= (scaled**2).sum().sum() / 2
    )
    assert centroids["log_price"].is_monotonic_increasing


@pytest.mark.parametrize("prices", [[5.0], [5.0, 5.0, 5.0], [5.0, 5.0, 9.0]])
def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, prices):
    rows = [
        {
            "ticker": f"T{n}",
            "hour_key": H0,
            "price": price,
            "volume": 1,
            "day_change": 0.1,
        }
        for n, price in enumerate(prices)
    ]
    segments = values(ticker_segments(make_dataframe(spark, rows, STOCK)), "segment")
    assert segments == [sorted(set(prices)).index(price) for price in prices]


def test_detects_injected_price_errors_with_few_false_positives(spark):
    stock = read_table(spark, data_dir("sf0.01"), "stock")
    raw_df = read_table(spark, data_dir("sf0.01"), "raw_quotes")
    valid_df = raw_df.where("price BETWEEN day_low AND day_high")
    # Corrupt about 10% of the prices by scaling them up or down by a factor of 2 or 100.
    factor = F.get(
        F.lit([0.01, 0.5, 2.0, 100.0]), F.pmod(F.hash("arrival_seq"), F.lit(40))
    )
    corrupted_df = valid_df.withColumn(
        "price", F.col("price") * F.coalesce(factor, F.lit(1.0))
    )

    baseline = anomalies.fit_quote_baseline(stock.where("hour_key < '2024_03_06'"))
    scores = anomalies.score_quotes(corrupted_df, stock, baseline)
    results = scores.withColumn("is_planted", factor.isNotNull()).toPandas()
    is_corrupted = results["is_planted"]
    assert len(results) == valid_df.count()
    assert results["is_anomaly"][is_corrupted].mean() >= 0.95
    assert results["is_anomaly"][~is_corrupted].mean() <= 0.01


def test_stock_split_is_not_anomalous_and_bad_price_alerts_are_suppressed(spark):
    def price_fields(price):
        return {
            "day_high": price * 1.01,
            "day_low": price * 0.98,
            "previous_close_price": price,
        }

    history = [
        {
            "ticker": "AAA",
            "hour_key": f"2024_01_01_{n:02}_00",
            "price": 120.0 + n % 3,
            **price_fields(120.0),
        }
        for n in range(20)
    ]
    incoming = [
        quote("AAA", 60.0, **price_fields(60.0)),
        quote("AAA", 12000.0, **price_fields(120.0)),
        quote("AAA", 0.0, **price_fields(120.0)),
        quote("NEW", 0.5, **price_fields(0.5)),
        quote(None, None),
    ]
    stock = make_dataframe(spark, history, STOCK)
    raw_rows = [
        {**fields, "arrival_seq": n, "hour_key": H1}
        for n, fields in enumerate(incoming)
    ]
    baseline = anomalies.fit_quote_baseline(stock)
    scores = anomalies.score_quotes(
        make_dataframe(spark, raw_rows, RAW_QUOTES), stock, baseline
    )
    assert values(
        scores, "arrival_seq", "is_anomaly", "alert_side", "trusted_side"
    ) == [
        (0, False, "sell", "sell"),
        (1, True, "sell", None),
        (2, True, "buy", None),
        (3, False, "buy", "buy"),
        (4, True, None, None),
    ]
