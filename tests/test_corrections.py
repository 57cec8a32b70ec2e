"""Test that corrections write only changed data and that point-in-time reads return earlier table states."""

import math
import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import (
    H0,
    H1,
    Stop,
    list_parquet_files,
    make_dataframe,
    make_stock_df,
    stopping_after,
    values,
)
from tickerloom import cli
from tickerloom.operators.changes import snapshot_as_of, classify_changes
from tickerloom.plans.corrections import apply_corrections
from tickerloom.plans.relayout import copy_store
from tickerloom.schema import STOCK
from tickerloom.sinks.ranges import KeyRanges
from tickerloom.sinks.store import QuoteStore
from tickerloom.sinks.table import PartitionedTable


def day(day_num):
    return datetime(2024, 2, day_num)


def make_price_batch(spark, **prices):
    return make_stock_df(
        spark, *((ticker, H0, price) for ticker, price in prices.items())
    )


def format_ticker_prices(df):
    return "".join(
        f"{ticker}{price:.0f}" for ticker, price in values(df, "ticker", "price")
    )


def known(store, day_num):
    return format_ticker_prices(
        snapshot_as_of(store.stock.read(), store.revisions.read(), day(day_num))
    )


def test_classify_changes_matches_per_key_multiset_diff(spark):
    rng, fields = random.Random(3), ("name", "price")

    def make_random_multiset():
        rows = [
            (rng.choice([None, ""]), rng.choice([None, 1.0, math.nan]))
            for _ in range(rng.randint(0, 2))
        ]
        return Counter(rows)

    def to_dataframe(multisets):
        rows = [
            (ticker, H0, *row)
            for ticker, multiset in multisets.items()
            for row in multiset.elements()
        ]
        return make_dataframe(
            spark,
            [dict(zip(("ticker", "hour_key", *fields), row)) for row in rows],
            STOCK,
        )

    stored, incoming = (
        {f"T{i:03}": make_random_multiset() for i in range(400)} for _ in range(2)
    )
    expected = []
    for ticker in filter(incoming.get, incoming):
        before, after = stored[ticker], incoming[ticker]
        changed_rows = (before - after) + (after - before)
        change_type = "insert" if not before else "update" if changed_rows else "none"
        changed_fields = ",".join(
            name
            for name, field_values in zip(fields, zip(*changed_rows))
            if len(set(field_values)) > 1
        )
        expected.append(
            (
                ticker,
                H0,
                change_type,
                before.total(),
                after.total(),
                changed_fields if change_type == "update" else None,
            )
        )
    assert {row[-1] for row in expected} == {None, "", "name", "price", "name,price"}
    assert {row[2] for row in expected} == {"insert", "update", "none"}
    actual_df = classify_changes(to_dataframe(incoming), to_dataframe(stored))
    assert values(actual_df, *actual_df.columns) == expected


def test_corrections_rewrite_only_changed_ranges_and_preserve_history(spark, store):
    store = QuoteStore(spark, store.root, KeyRanges("ticker", ("B", "C")))
    apply_corrections(make_price_batch(spark, A=1.0, B=1.0, C=1.0), store, day(2))
    files_before, corrections_df = list_parquet_files(
        store.stock.path
    ), make_price_batch(spark, A=1.0, B=2.0, C=1.0, D=2.0)
    assert apply_corrections(corrections_df, store, day(3)) == {
        "insert": 1,
        "update": 1,
        "none": 2,
    }
    assert [
        Path(removed_file).parent.name
        for removed_file in files_before - list_parquet_files(store.stock.path)
    ] == ["key_range=1"]

    files_before = list_parquet_files(store.root)
    assert apply_corrections(corrections_df, store, day(4)) == {
        "insert": 0,
        "update": 0,
        "none": 4,
    }
    assert list_parquet_files(store.root) == files_before

    apply_corrections(make_price_batch(spark, B=3.0, D=3.0), store, day(5))
    assert [known(store, day_num) for day_num in (1, 2, 3, 5)] == [
        "",
        "A1B1C1",
        "A1B2C1D2",
        "A1B3C1D3",
    ]


def test_failure_between_writes_does_not_lose_or_duplicate_rows(spark, store):
    store.stock.append(make_stock_df(spark, ("A", H0, 1.0), ("A", H0, 1.0)))
    with stopping_after(PartitionedTable, "upsert"), pytest.raises(Stop):
        apply_corrections(make_price_batch(spark, A=2.0), store, day(2))
    assert known(store, 1) == "A1A1"
    apply_corrections(make_price_batch(spark, A=2.0), store, day(4))
    assert [known(store, day_num) for day_num in (1, 3, 4)] == ["A1A1", "A1A1", "A2"]


def test_copy_store_preserves_revisions(spark, store, tmp_path):
    target_store = QuoteStore(spark, str(tmp_path / "moved"))
    store.stock.append(make_price_batch(spark, A=1.0))
    apply_corrections(make_price_batch(spark, A=2.0), store, day(2))
    copy_store(store, target_store)
    assert [known(target_store, day_num) for day_num in (1, 2)] == ["A1", "A2"]


def test_cli_rejects_invalid_hour_and_rewinds_corrected_hour(
    spark, store, tmp_path, capsys
):
    input_path = str(tmp_path / "rows")
    output_path = str(tmp_path / "known")
    store.stock.append(make_stock_df(spark, ("A", H0, 1.0), ("B", H1, 1.0)))
    make_stock_df(
        spark, ("A", H0, 2.0), ("B", H1, 2.0), ("X" * 11, H1, 2.0)
    ).write.parquet(input_path)
    cli.main(["correct", "--rows", input_path, "--store", store.root])
    assert "0 keys are new, 1 changed and 0 unchanged" in capsys.readouterr().out
    cli.main(
        ["rewind", "--store", store.root, "--to", "2024-02-01", "--output", output_path]
    )
    assert (
        format_ticker_prices(store.stock.read()),
        format_ticker_prices(spark.read.parquet(output_path)),
    ) == ("A2B1", "A1B1")
