"""Tests for the query plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    H0,
    H1,
    get_query_plan,
    session_settings,
    make_stock_df,
    values,
)
from tickerloom.catalog import find_queries
from tickerloom.operators import joins
from tickerloom.operators.joins import broadcast_if_small, drop_matching_keys
from tickerloom.schema import STOCK_KEY

QUERIES = find_queries()


@pytest.fixture
def plan(spark, awkward_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda name: get_query_plan(QUERIES[name](spark, awkward_dir))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("snapshot_returns")
    assert "GreaterThan(price,0.0)" in plan_text
    read_schema = re.search("ReadSchema: struct<(.*)>", plan_text)[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "ticker",
        "hour_key",
        "price",
        "last_trade_time",
    ]


@pytest.mark.parametrize("name", ["symbol_coverage"])
def test_each_body_is_parsed_once(plan, name):
    assert len(re.findall("from_json|JsonToStructsEvaluator", plan(name))) == 1


@pytest.mark.parametrize("name", ["max_drawdown", "breach_episodes", "listing_history"])
def test_partial_aggregation_precedes_single_shuffle_by_ticker(plan, name):
    plan_text = plan(name)
    assert plan_text.count("Exchange") == 2
    assert "partial_max" in plan_text.rsplit("Exchange", 1)[1]


def test_top_movers_applies_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan("top_movers"))


def test_hour_filter_prunes_partitions(spark, store):
    store.stock.append(make_stock_df(spark, ("AAA", H0, 1.0), ("AAA", H1, 2.0)))
    plan_text = get_query_plan(store.stock.read().filter(F.col("hour_key") == H0))
    assert re.search(rf"PartitionFilters: \[[^]]*{H0}", plan_text)
    assert len(store.stock.read([H0]).inputFiles()) == 1


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcasts_only_tables_within_row_limit(spark, max_rows, is_broadcast):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(10), max_rows), "id"
        )
        assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == is_broadcast
        assert values(joined_df, "id") == list(range(10))


def test_upsert_anti_join_supports_aqe_skew_optimization(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 0)
    existing_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 'HOT', string(id)) AS ticker",
        "'h' AS hour_key",
        "sha1(string(id)) AS name",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, skew_join_conf):
        unmatched_df = drop_matching_keys(
            existing_df, existing_df.filter("ticker != '1'"), STOCK_KEY
        )
        assert len(unmatched_df.collect()) == 1
        assert "skew=true" in get_query_plan(unmatched_df)
