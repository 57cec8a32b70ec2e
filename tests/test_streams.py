"""Tests that streaming jobs produce the same table despite out-of-order data and restarts.

The malformed bodies are synthetic.
"""

import os
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    H0,
    H1,
    make_arrow_table,
    body,
    list_parquet_files,
    quote,
    make_response,
    run,
    make_stock_df,
    stopping_after,
    values,
)
from tickerloom import files
from tickerloom.schema import RAW_QUOTES, RESPONSES, RUNS
from tickerloom.sinks.table import PartitionedTable
from tickerloom.sources.tables import read_table
from tickerloom.streaming import alerts, loads, quotes, service
from tickerloom.streaming.feed import Feed, PartitionedStateStore

# Job name -> (source table, function that starts the job, function that opens its target table).
TABLE_JOBS = {
    "stream_price_alerts": (
        "raw_quotes",
        alerts.stream_price_alerts,
        alerts.alerts_table,
    ),
    "stream_threshold_crossings": (
        "raw_quotes",
        alerts.stream_threshold_crossings,
        alerts.crossings_table,
    ),
    "stream_distinct_quotes": (
        "raw_quotes",
        quotes.stream_distinct_quotes,
        quotes.distinct_quotes_table,
    ),
    "stream_latest_quotes": (
        "raw_quotes",
        quotes.stream_latest_quotes,
        quotes.board_table,
    ),
    "stream_trade_bars": ("raw_quotes", quotes.stream_trade_bars, quotes.bars_table),
    "stream_feed_health": (
        "api_responses",
        service.stream_feed_health,
        service.health_table,
    ),
    "stream_feed_outages": (
        "api_responses",
        service.stream_feed_outages,
        service.outages_table,
    ),
}


def make_feed(base_dir):
    (base_dir / "landing").mkdir()
    return Feed(
        str(base_dir / "landing"), str(base_dir / "checkpoint"), files_per_batch=1
    )


@pytest.fixture
def feed(tmp_path):
    return make_feed(tmp_path)


def land_file_atomically(feed, table):
    """Write to an underscore-prefixed file, which Spark ignores, then rename it into place."""
    path = Path(feed.landing, f"{len(os.listdir(feed.landing))}.parquet")
    staging_path = path.with_name(f"_{path.name}")
    pq.write_table(table, staging_path)
    return staging_path.rename(path)


def run_streams_with_restarts(jobs):
    """Stream each job's input in three interleaved batches, crashing after the second is written.

    The last batch's file modification time is backdated by a month. The jobs run concurrently.
    """

    def land_batch_and_start(batch_index, age=timedelta()):
        mtime = (datetime.now() - age).timestamp()
        for feed, source_path, _ in jobs:
            table = pq.read_table(source_path)
            path = land_file_atomically(
                feed, table.take(list(range(batch_index, len(table), 3)))
            )
            os.utime(path, (mtime, mtime))
        return [start() for *_, start in jobs]

    for query in land_batch_and_start(0):
        query.awaitTermination()
    with stopping_after(PartitionedTable, "_overwrite"), stopping_after(
        PartitionedStateStore, "record"
    ):
        for query in land_batch_and_start(1):
            with pytest.raises(StreamingQueryException, match="Stop"):
                query.awaitTermination()
    for query in land_batch_and_start(2, age=timedelta(days=30)):
        query.awaitTermination()


def test_late_invalid_response_reverts_hour_to_previous_run(
    spark, feed, store, tmp_path
):
    runs_path = str(tmp_path / "runs.parquet")
    pq.write_table(
        make_arrow_table([run(1, 10), run(2, 10, 30), run(3, 12)], RUNS), runs_path
    )

    def ingest_responses(*responses):
        land_file_atomically(feed, make_arrow_table(responses, RESPONSES))
        loads.stream_snapshots(spark, feed, runs_path, store).awaitTermination()
        return values(store.stock.read(), "ticker")

    valid_responses = [make_response(n, 0, body(quote(f"RUN{n}"))) for n in (1, 2, 3)]
    assert ingest_responses(*valid_responses) == ["RUN2", "RUN3"]
    other_hour_files = list_parquet_files(f"{store.stock.path}/hour_key={H1}")
    assert ingest_responses(make_response(2, 1, "", 500)) == ["RUN1", "RUN3"]
    assert ingest_responses(make_response(1, 1, "cut {")) == ["RUN3"]
    assert list_parquet_files(f"{store.stock.path}/hour_key={H1}") == other_hour_files
    assert values(store.snapshot_runs.read(), "verdict") == [
        "bad_status",
        "ok",
        "unreadable",
    ]


def test_earlier_rejected_quote_restores_original_rows(spark, feed, store):
    store.stock.append(make_stock_df(spark, ("AAA", H0, 1.0), ("AAA", H0, 1.0)))

    def land_quote(seq, **overrides):
        row = quote(
            arrival_seq=seq, hour_key=H0, received_at=datetime(2024, 1, 2), **overrides
        )
        land_file_atomically(feed, make_arrow_table([row], RAW_QUOTES))

    def run_stream():
        loads.stream_cleansed_quotes(spark, feed, store).awaitTermination()
        return values(store.stock.read(), "price"), values(
            store.quarantine.read(), "reason"
        )

    land_quote(30, price=30.0)
    # Crash after the original rows are overwritten; they must still be restorable after a restart.
    with stopping_after(PartitionedTable, "_swap_in"), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    assert run_stream() == ([30.0], [])
    land_quote(20, price=None)
    assert run_stream() == ([1.0, 1.0], ["missing: price"])
    land_quote(10, price=10.0)
    assert run_stream() == ([10.0], [])


def test_late_failure_merges_two_outages(spark, feed, tmp_path):
    target = str(tmp_path / "target")
    start = datetime(2024, 1, 31, 23, 56)

    def ingest_failures(*minutes):
        timestamps = {minute: start + timedelta(minutes=minute) for minute in minutes}
        failures = [
            make_response(m, 0, None, 500, received_at=ts)
            for m, ts in timestamps.items()
        ]
        land_file_atomically(feed, make_arrow_table(failures, RESPONSES))
        service.stream_feed_outages(spark, feed, target).awaitTermination()
        return values(
            service.outages_table(spark, target).read(), "failures", "run_count"
        )

    assert ingest_failures(0, 10) == [(1, 1), (1, 1)]
    assert ingest_failures(5, 10) == [(3, 3)]


def test_responses_are_deferred_until_run_is_listed(
    spark, feed, store, tmp_path, caplog
):
    runs_path = str(tmp_path / "runs.parquet")
    for listed_run_ids, run_id, expected in (
        ([1], 2, []),
        ([1, 2], 1, ["RUN1", "RUN2"]),
    ):
        pq.write_table(
            make_arrow_table([run(n, 8 + 2 * n) for n in listed_run_ids], RUNS),
            runs_path,
        )
        land_file_atomically(
            feed,
            make_arrow_table(
                [make_response(run_id, 0, body(quote(f"RUN{run_id}")))], RESPONSES
            ),
        )
        loads.stream_snapshots(spark, feed, runs_path, store).awaitTermination()
        assert values(store.stock.read(), "ticker") == expected
    assert "1 runs that are not listed" in caplog.text


def test_late_run_loads_without_new_responses_or_listing_other_days(
    spark, feed, store, tmp_path
):
    runs_dir = tmp_path / "runs"
    runs_dir.mkdir()
    earlier_runs = [run(n, 10, process_date=f"2023-5-{n}") for n in range(11, 16)]
    pq.write_table(make_arrow_table(earlier_runs, RUNS), runs_dir / "0.parquet")
    land_file_atomically(
        feed,
        make_arrow_table(
            [make_response(n, 0, body(quote(f"RUN{n}"))) for n in (7, *range(11, 16))],
            RESPONSES,
        ),
    )
    loads.stream_snapshots(spark, feed, str(runs_dir), store).awaitTermination()

    listed_paths = []
    original_list_names = files.list_names

    def spy_list_names(session, folder):
        listed_paths.extend(
            f"{folder}/{name}" for name in original_list_names(session, folder)
        )
        return original_list_names(session, folder)

    # Corrupt the file on purpose to verify that the earlier run requests are not read again.
    (runs_dir / "0.parquet").write_bytes(b"junk")
    pq.write_table(
        make_arrow_table([*earlier_runs, run(7, 10)], RUNS), runs_dir / "1.parquet"
    )
    with mock.patch.object(files, "list_names", spy_list_names):
        query = loads.stream_snapshots(spark, feed, str(runs_dir), store)
        query.awaitTermination()
    assert values(store.stock.read([H0]), "ticker") == ["RUN7"]
    assert not [path for path in listed_paths if "=2023_" in path or "run_id=1" in path]
    state = query.lastProgress.stateOperators[0]
    assert (state.numRowsTotal, state.numRowsUpdated) == (6, 1)


def get_late_row_partitions(
    spark, feed, target, job, history, late_row, schema=RAW_QUOTES
):
    """Stream ``history``, then ``late_row``; return the partitions read and rewritten for that row."""
    land_file_atomically(feed, make_arrow_table(history, schema))
    job(spark, feed, target).awaitTermination()
    files_before = list_parquet_files(target)
    scanned = set()
    original_scan = PartitionedTable._scan

    def spy_scan(table, root, partitions=None):
        scanned.update(table._folders(root, partitions))
        return original_scan(table, root, partitions)

    land_file_atomically(feed, make_arrow_table([late_row], schema))
    with mock.patch.object(PartitionedTable, "_scan", spy_scan):
        job(spark, feed, target).awaitTermination()
    return scanned, {
        name.split("/")[0].partition("=")[2]
        for name in list_parquet_files(target) ^ files_before
    }


def daily_quote(day, price, seq, minute=0):
    timestamps = {
        "last_trade_time": f"2024-01-{day:02}T10:{minute:02}:00.0",
        "received_at": datetime(2024, 2, 1),
    }
    return quote(
        "AAA", price, hour_key=f"2024_01_{day:02}_10_00", arrival_seq=seq, **timestamps
    )


def test_late_quote_reprocesses_only_adjacent_crossing_partitions(
    spark, feed, tmp_path
):
    history = [daily_quote(day, 60.0 if day % 2 else 20.0, day) for day in range(1, 13)]
    target = str(tmp_path / "target")
    late_row = daily_quote(5, 20.0, 99)
    scanned, rewritten = get_late_row_partitions(
        spark, feed, target, alerts.stream_threshold_crossings, history, late_row
    )
    assert scanned == {f"2024_01_0{day}_10_00" for day in (4, 5, 6)}
    assert rewritten == {f"2024_01_0{day}_10_00" for day in (5, 6)}
    crossings = alerts.crossings_table(spark, target).read()
    assert values(crossings, "arrival_seq") == [1, 2, 3, 4, 5, *range(7, 13), 99]


def test_late_trade_reprocesses_only_its_bar_partition(spark, feed, tmp_path):
    history = [daily_quote(day, 20.0, day) for day in range(1, 9)]
    history.append(history[4] | {"last_trade_time": "2024-01-05T12:00:00.0"})
    target = str(tmp_path / "target")
    late_row = daily_quote(5, 21.0, 99, minute=30)
    scanned, rewritten = get_late_row_partitions(
        spark, feed, target, quotes.stream_trade_bars, history, late_row
    )
    assert scanned == rewritten == {"2024_01_05_08_00"}


def test_late_failure_reprocesses_only_adjacent_day_partitions(spark, feed, tmp_path):
    history = [
        make_response(day, 0, None, 500, received_at=datetime(2024, 1, day, 10))
        for day in range(1, 10)
    ]
    target = str(tmp_path / "target")
    late_row = history[4] | {"group_id": 1}
    job = service.stream_feed_outages
    scanned, rewritten = get_late_row_partitions(
        spark, feed, target, job, history, late_row, RESPONSES
    )
    assert (scanned, rewritten) == (
        {"2024-01-04", "2024-01-05", "2024-01-06"},
        {"2024-01-05"},
    )


def test_late_trade_reprocesses_one_latest_quotes_bucket(spark, feed, tmp_path):
    history = [daily_quote(1, 20.0, n) | {"ticker": f"T{n}"} for n in range(30)]
    target = str(tmp_path / "target")
    job = partial(quotes.stream_latest_quotes, buckets=64)
    scanned, rewritten = get_late_row_partitions(
        spark, feed, target, job, history, daily_quote(2, 21.0, 99) | {"ticker": "T1"}
    )
    assert len(scanned) == 1 and scanned == rewritten
    with pytest.raises(ValueError, match="64 buckets"):
        quotes.stream_latest_quotes(spark, feed, target)


def test_processing_time_trigger_picks_up_new_files(spark, feed, tmp_path):
    target = str(tmp_path / "target")
    received_at = datetime(2024, 1, 3)
    query = quotes.stream_latest_quotes(
        spark, replace(feed, every="100 milliseconds"), target
    )
    try:
        for seq, (hour, expected_price) in enumerate(
            [(10, 10.0), (12, 12.0), (11, 12.0)]
        ):
            trade_time = f"2024-01-02T{hour}:00:00.0"
            row = quote(
                "AAA",
                hour,
                last_trade_time=trade_time,
                arrival_seq=seq,
                received_at=received_at,
            )
            land_file_atomically(feed, make_arrow_table([row], RAW_QUOTES))
            query.processAllAvailable()
            assert values(quotes.board_table(spark, target).read(), "price") == [
                expected_price
            ]
    finally:
        query.stop()
