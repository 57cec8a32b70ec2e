"""Test sketches, similarity search and the market factor against exact results computed in memory."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, data_dir, run_sql, values
from tickerloom.analytics import counts, queries
from tickerloom.sources.tables import read_table
from tickerloom.sql import get_sql_fragment


@pytest.fixture(params=["awkward", "sf0.01"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir(request.param)


def eligible_series(input_dir) -> pd.DataFrame:
    changes = run_sql(get_sql_fragment("_daily_changes"), input_dir).to_pandas()
    pivoted = changes.pivot(index="day_key", columns="ticker", values="day_change")
    series = pivoted.loc[:, pivoted.count() >= 20].fillna(0)
    return series.loc[:, series.nunique() > 1]


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = run_sql(get_sql_fragment("_exact_distinct_counts"), folder)
    estimated_df = queries.approx_distinct_counts(spark, folder)
    row_pairs = zip(
        values(estimated_df, *estimated_df.columns),
        zip(*exact.to_pydict().values()),
        strict=True,
    )
    for actual, expected in row_pairs:
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_incremental_daily_summaries_match_full_recompute(spark, awkward_dir, tmp_path):
    stock_df = read_table(spark, awkward_dir, "stock")
    summaries = counts.open_summary_table(spark, str(tmp_path / "summaries"))
    counts.summarize_days(stock_df.where(F.col("hour_key") < "2024_03_02"), summaries)
    counts.summarize_days(stock_df.where(F.col("hour_key") > "2024_03_01"), summaries)
    expected_df = queries.approx_distinct_counts(spark, awkward_dir)
    assert_same_rows(counts.estimate_distinct_counts(summaries.read()), expected_df)


def test_market_factor_matches_first_principal_component(spark, folder):
    series = eligible_series(folder)
    factor = pd.Series(
        np.linalg.svd((series - series.mean()) / series.std()).U[:, 0], series.index
    )
    loadings = series.corrwith(factor)
    loadings *= np.sign(loadings.sum())
    actual = queries.market_factor(spark, folder).toPandas().set_index("ticker")
    assert actual["loading"].to_dict() == pytest.approx(loadings.to_dict(), abs=1e-9)
    assert actual["explained"].to_dict() == pytest.approx(
        (loadings**2).to_dict(), abs=1e-9
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_similar_tickers_has_high_recall_and_no_false_positives(spark, scale):
    correlations = (
        eligible_series(data_dir(scale)).corr().stack().rename_axis(["a", "b"])
    )
    expected = {
        pair: r
        for pair, r in correlations[correlations >= 0.9].items()
        if pair[0] < pair[1]
    }
    rows = queries.similar_tickers(spark, data_dir(scale)).collect()
    actual = {(row.ticker_a, row.ticker_b): row.correlation for row in rows}
    assert len(actual) == len(rows) >= 0.9 * len(expected) > 0
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
