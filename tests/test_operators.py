"""Tests for the row-level operators used by the loads, on hand-picked quotes."""

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.support import H0, H1, make_dataframe, quote, make_stock_df, values
from tickerloom.operators import alerts
from tickerloom.operators.cleansing import (
    complete_rows,
    distinct_quotes,
    incomplete_rows,
)
from tickerloom.operators.constraints import constraint_violations
from tickerloom.operators.convert import (
    conform_to_table,
    convert_quotes,
    with_run_metadata,
)
from tickerloom.operators.joins import (
    drop_matching_keys,
    keep_matching_keys,
    lookup_join,
)
from tickerloom.operators.ordering import first_per_key
from tickerloom.operators.unions import union_by_name, union_by_position
from tickerloom.schema import RAW_QUOTES, STOCK, STOCK_KEY

QUOTES = {
    1: quote("AAA", 120.5),
    2: quote("AAA", 120.5),
    3: quote("BBB", 120.5),
    4: quote("CCC", 50.0),
    5: quote("CCC", 49.0),
    6: quote("DDD", 1.0),
    7: quote("EEE", 0.25, name="", day_high=0.5, day_low=0.125),
    8: quote("FFF", 10.0, name=None),
    9: quote("FFF", 10.0),
    10: quote("GGG", None, day_low=None),
    11: quote("HHH", math.nan),
}


@pytest.fixture
def quotes(spark):
    rows = [
        {**fields, "arrival_seq": seq, "hour_key": H0} for seq, fields in QUOTES.items()
    ]
    return make_dataframe(spark, reversed(rows), RAW_QUOTES)


def test_distinct_quotes_removes_only_exact_duplicates(quotes):
    assert distinct_quotes(quotes).count() == len(QUOTES) - 1


def test_ticker_is_dropped_when_first_quote_is_incomplete(quotes):
    deduped_df = first_per_key(quotes, STOCK_KEY)
    assert values(incomplete_rows(deduped_df), "arrival_seq") == [8, 10, 11]
    assert values(complete_rows(deduped_df), "arrival_seq") == [1, 3, 4, 6, 7]
    assert values(incomplete_rows(deduped_df, ["name"]), "arrival_seq") == [8]


def test_thresholds_are_exclusive_and_ignore_nan(quotes):
    assert values(alerts.above_threshold(quotes, 50), "arrival_seq") == [1, 2, 3]
    assert values(alerts.below_threshold(quotes, 1), "arrival_seq") == [7]


def test_breach_selects_most_extreme_quote_and_breaks_ties_by_ticker(quotes):
    assert values(alerts.highest_breach(quotes, 50), "ticker", "price") == [
        ("AAA", 120.5)
    ]
    assert values(alerts.lowest_breach(quotes, 20), "ticker", "price") == [
        ("EEE", 0.25)
    ]
    assert alerts.highest_breach(quotes, 120.5).isEmpty()


def test_alert_thresholds_and_template_are_configurable(quotes):
    template = alerts.AlertTemplate("Vender", "Comprar", "%s vale %.1f")
    alerts_df = alerts.build_price_alerts(
        quotes, alerts.Thresholds(low=0.1, high=100), template
    )
    assert values(alerts_df, "side", "subject", "body") == [
        ("sell", "Vender", "AAA vale 120.5")
    ]
    with pytest.raises(ValueError):
        alerts.Thresholds(low=2, high=1)


def test_convert_quotes_computes_derived_columns(quotes):
    converted_df = convert_quotes(quotes.filter("arrival_seq IN (1, 7, 10)"))
    assert values(converted_df, "ticker", "price_percentage", "day_avg") == [
        ("AAA", 12050.0, 20.0),
        ("EEE", 25.0, 0.3125),
        ("GGG", None, None),
    ]


def test_conform_drops_unknown_columns_and_defaults_missing_columns(spark):
    df = spark.sql("SELECT 3 AS price, 'x' AS lot, 'AAA' AS ticker")
    with pytest.raises(ValueError, match="hour_key"):
        conform_to_table(df)
    conformed_df = conform_to_table(df.withColumn("hour_key", F.lit(H0)))
    assert conformed_df.schema.simpleString() == STOCK.simpleString()
    row = conformed_df.first()
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    assert (row.price, row.name) == (3.0, None)
    assert abs((now - row.insertion_date).total_seconds()) < 600


def test_run_metadata_sets_hour_key_and_batch_id(quotes):
    result = convert_quotes(
        with_run_metadata(quotes, F.lit(H1), F.lit(7), F.col("received_at"))
    )
    assert values(result.dropDuplicates(["hour_key"]), "hour_key", "batch_id") == [
        (H1, 7)
    ]


def test_constraints_count_characters_and_report_multiple_violations_per_row(spark):
    rows = [
        {"ticker": "😀" * 10, "hour_key": H0, "name": ""},
        {"ticker": None, "hour_key": H0, "currency": "USD" + " " * 8},
    ]
    violations_df = constraint_violations(make_dataframe(spark, rows, STOCK))
    assert values(violations_df, "column_name", "rule", "value_length") == [
        ("currency", "max_length", 11),
        ("ticker", "not_null", None),
    ]


def test_union_by_position_and_by_name(spark):
    wide_df = spark.sql("SELECT 1 a, 2 b")
    reordered_df = spark.sql("SELECT 3 b, 4 a")
    narrow_df = spark.sql("SELECT 5 b")
    assert values(union_by_position([wide_df, reordered_df]), "a", "b") == [
        (1, 2),
        (3, 4),
    ]
    assert values(union_by_name([wide_df, reordered_df, narrow_df]), "a", "b") == [
        (None, 5),
        (1, 2),
        (4, 3),
    ]
    with pytest.raises(ValueError, match="width"):
        union_by_position([wide_df, narrow_df])


def test_anti_and_semi_joins_split_rows_and_preserve_duplicates(spark):
    existing_df = make_stock_df(
        spark, ("A", H0, 1.0), ("A", H0, 1.0), ("A", H1, 2.0), ("a", H0, 3.0)
    )
    batch_df = make_stock_df(spark, ("A", H0, 9.0), ("A", H0, 8.0))
    assert values(drop_matching_keys(existing_df, batch_df, STOCK_KEY), "price") == [
        2.0,
        3.0,
    ]
    assert values(keep_matching_keys(existing_df, batch_df, STOCK_KEY), "price") == [
        1.0,
        1.0,
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    skewed_df = spark.range(3000).selectExpr(
        "id", "nullif(IF(id % 3 = 0, 0, id % 50), 7) AS key"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 2 AS value")
    salted = lookup_join(skewed_df, lookup_df, ["key"], ["id"], how)
    plain = skewed_df.join(lookup_df, "key", how)
    assert values(salted, "id", "key", "value") == values(plain, "id", "key", "value")
