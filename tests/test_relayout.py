"""Tests for migrating a store to a new layout: incremental copy, crash recovery and verification."""

from pathlib import Path
from unittest import mock

import pytest

from tests.support import (
    H0,
    H1,
    H2,
    Stop,
    assert_same_rows,
    body,
    run,
    corrupt_parquet_files,
    make_stock_df,
    values,
)
from tickerloom.plans import relayout
from tickerloom.plans.relayout import CopyVerificationError, copy_changed_partitions
from tickerloom.schema import RESPONSES, RUNS
from tickerloom.sinks.ranges import KeyRanges
from tickerloom.sinks.stock import StockTable


@pytest.fixture
def source(spark, store):
    store.stock.append(
        make_stock_df(
            spark, *((ticker, hour, 1.0) for ticker in "AAZ" for hour in (H0, H1, H2))
        )
    )
    return store.stock


@pytest.fixture
def target(spark, tmp_path):
    return StockTable(spark, str(tmp_path / "target"), KeyRanges("ticker", ("M",)))


def test_incremental_copy_reads_only_changed_partitions(spark, source, target):
    assert copy_changed_partitions(source, target) == [H0, H1, H2]
    corrupt_parquet_files(Path(source.path, f"hour_key={H0}"))
    source.replace_hours(make_stock_df(spark, ("A", H1, 2.0)))
    source.delete_hours([H2])
    assert [copy_changed_partitions(source, target) for _ in range(2)] == [[H1, H2], []]
    assert values(target.read(), "hour_key", "price") == [(H0, 1.0)] * 3 + [(H1, 2.0)]


def test_retry_after_crash_copies_only_uncommitted_batch(source, target):
    with mock.patch.object(
        relayout, "differing_partitions", side_effect=[[], Stop]
    ), pytest.raises(Stop):
        copy_changed_partitions(source, target, per_commit=2)
    assert copy_changed_partitions(source, target) == [H2]
    assert_same_rows(target.read(), source.read())


def test_copy_that_drops_duplicates_fails_verification_and_can_be_retried(
    source, target
):
    with mock.patch.object(target, "_conform", lambda df: df.distinct()), pytest.raises(
        CopyVerificationError
    ):
        copy_changed_partitions(source, target)
    assert copy_changed_partitions(source, target) == [H0, H1, H2]
    with pytest.raises(ValueError, match="onto itself"):
        copy_changed_partitions(
            source, StockTable(source.spark, f"file:{source.path}/")
        )
