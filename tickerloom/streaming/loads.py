"""Streaming versions of the snapshot and cleansing loads that maintain the stock table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.streaming import StreamingQuery

from tickerloom.operators.cleansing import missing_fields, missing_mask
from tickerloom.operators.constraints import breaks_constraints
from tickerloom.operators.convert import convert_quotes
from tickerloom.operators.joins import keep_matching_keys
from tickerloom.operators.ordering import first_per_key
from tickerloom.operators.runs import resolve_run, run_verdicts
from tickerloom.plans.snapshots import SnapshotRules, apply_verdicts
from tickerloom.schema import (
    BIGINT,
    BOOLEAN,
    INT,
    QUOTE,
    RAW_QUOTES,
    RESPONSE_KEY,
    RESPONSES,
    RUNS,
    STOCK,
    STOCK_KEY,
    TEXT,
    columns,
)
from tickerloom.sinks.store import QUARANTINE, QuoteStore
from tickerloom.sinks.table import partition_values
from tickerloom.sources.responses import check_responses
from tickerloom.streaming.feed import Feed, PartitionedStateStore
from tickerloom.workspace import materialize, run_concurrently

VALIDATED_RESPONSES = columns(
    run_id=BIGINT,
    group_id=BIGINT,
    fault=TEXT,
    quote_count=INT,
    breaks_constraints=BOOLEAN,
    quotes=ArrayType(QUOTE),
)

_log = logging.getLogger(__name__)


def stream_snapshots(
    spark: SparkSession,
    feed: Feed,
    runs_path: str,
    store: QuoteStore,
    rules: SnapshotRules = SnapshotRules(),
) -> StreamingQuery:
    """Load each hour's snapshot from its latest valid run as that run's responses arrive.

    A run is validated on the responses received so far. If an invalid response arrives later, the
    hour reverts to the previous valid run, or is cleared if there is none. The run requests in
    ``runs_path`` are also streamed: responses for an unlisted run are loaded once it appears there.

    Spark's state store tracks every run and emits those that changed in each micro-batch. The batch
    reads only those runs' hours, so its cost does not grow with the history.
    """
    _validate_existing_table(store)
    response_state = feed.ledger(spark, "responses", VALIDATED_RESPONSES, "run_id")
    responses = feed.read(spark, RESPONSES)
    run_states = _track_run_states(feed.follow_table(spark, runs_path, RUNS), responses)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        feed.copy_if_changed(spark, runs_path, RUNS)
        response_state.record(batch_df.filter("landed IS NULL"), batch_number)
        updated_states = (
            batch_df.filter("landed IS NOT NULL").select("run_id", "run").collect()
        )
        if unlisted_ids := [
            state.run_id for state in updated_states if state.run is None
        ]:
            _log.warning(
                "responses wait for %d runs that are not listed, such as %s",
                len(unlisted_ids),
                min(unlisted_ids),
            )
        if not (
            updated_ids := {state.run_id for state in updated_states}.difference(
                unlisted_ids
            )
        ):
            return

        runs = batch_df.filter("run IS NOT NULL").select("run_id", "run.*")
        competing_runs, competing_ids = _find_competing_runs(
            runs, store, response_state
        )
        runs = runs.union(competing_runs)
        validated_df = response_state.read([*updated_ids, *competing_ids])
        verdicts = materialize(run_verdicts(runs, validated_df), "verdicts")
        previous_verdicts = run_verdicts(
            runs, validated_df.filter(F.col("batch") < batch_number)
        )
        stale_hours = _find_stale_hours(
            _get_applied_runs(previous_verdicts),
            _get_applied_runs(verdicts),
            updated_ids,
        )
        apply_verdicts(verdicts, validated_df, store, stale_hours, rules)

    return feed.start(
        check_responses(responses).unionByName(run_states, allowMissingColumns=True),
        process_batch,
    )


def _validate_existing_table(store: QuoteStore) -> None:
    """Fail fast on an incompatible table. Defer creating a new one until its first rows set its ranges."""
    if store.stock.exists() or store.stock.ranges:
        store.stock.ensure()


def _track_run_states(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Track each run ID's resolved ``run`` (null until listed) and its response count, ``landed``.

    Each micro-batch emits the runs that have responses and whose state changed. Duplicate requests
    are ignored. Response counts are partially aggregated before the shuffle, without reading bodies.
    """
    resolved_runs = resolve_run(requests.dropDuplicates(["run_id"])).select(
        "run_id", F.struct("started_at", "hour_key", "batch_id").alias("run")
    )
    events = resolved_runs.unionByName(
        responses.select(*RESPONSE_KEY), allowMissingColumns=True
    )
    states = events.groupBy("run_id").agg(
        F.max("run").alias("run"), F.count("group_id").alias("landed")
    )
    return states.filter("landed > 0")


def _find_competing_runs(
    runs: DataFrame, store: QuoteStore, response_state: PartitionedStateStore
) -> tuple[DataFrame, list[int]]:
    """Return the other runs that share an hour with ``runs`` and have stored responses, and their IDs."""
    if (same_day_runs := store.snapshot_runs.same_days(runs)) is None:
        return runs.limit(0), []
    other_runs = same_day_runs.join(runs, "hour_key", "left_semi").join(
        runs, "run_id", "left_anti"
    )
    run_ids = [
        int(run_id)
        for run_id in response_state.partitions(partition_values(other_runs, "run_id"))
    ]
    return (
        same_day_runs.filter(F.col("run_id").isin(run_ids)).select(*runs.columns),
        run_ids,
    )


def _get_applied_runs(verdicts: DataFrame) -> dict[str, int]:
    return dict(verdicts.filter("applied").select("hour_key", "run_id").collect())


def _find_stale_hours(
    previous: dict[str, int], current: dict[str, int], updated_ids: set[int]
) -> list[str]:
    """Return the hours whose applied run has changed or has received new responses."""
    return sorted(
        hour
        for hour in previous | current
        if previous.get(hour) != current.get(hour) or current[hour] in updated_ids
    )


def _with_rejection_reason(quotes: DataFrame) -> DataFrame:
    """Add each quote's rejection ``reason``, which is null for valid quotes."""
    mask = F.col("mask")
    missing_reason = F.concat(F.lit("missing: "), missing_fields(mask))
    reason = F.when(mask != 0, missing_reason).when(breaks_constraints(), "constraint")
    return (
        quotes.withColumn("mask", missing_mask())
        .withColumn("reason", reason)
        .drop("mask")
    )


def stream_cleansed_quotes(
    spark: SparkSession, feed: Feed, store: QuoteStore
) -> StreamingQuery:
    """Upsert the earliest quote for each ticker and hour, or quarantine it if it is invalid.

    Quotes are ordered by ``arrival_seq``, so one processed later can replace the stored quote.
    If the replacement is rejected, the key's rows from before the stream are restored. These rows
    are backed up when the key is first seen.
    """
    _validate_existing_table(store)
    quote_state = feed.ledger(spark, "firsts", QUARANTINE, "hour_key")
    stock_backup = feed.ledger(spark, "originals", STOCK, "hour_key")

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        if not (hours := partition_values(batch_df, "hour_key")):
            return
        store.stock.ensure_for(batch_df)
        quote_state.record(
            _with_rejection_reason(first_per_key(batch_df, STOCK_KEY)), batch_number
        )
        earliest_df = materialize(
            _get_earliest_quotes(quote_state.read(hours)), "standing"
        )
        changed_df = earliest_df.filter(F.col("batch") == batch_number)
        is_rejected = F.col("reason").isNotNull()
        is_new_key = F.col("since") == batch_number

        new_keys = changed_df.filter(is_new_key)
        stock_backup.record_once(
            keep_matching_keys(store.stock.read_near(new_keys), new_keys, STOCK_KEY),
            batch_number,
        )
        accepted_df = changed_df.filter(~is_rejected)
        retracted_df = changed_df.filter(is_rejected & ~is_new_key)
        restored_df = keep_matching_keys(
            stock_backup.read(hours).drop("batch"), retracted_df, STOCK_KEY
        )
        converted_df = convert_quotes(
            accepted_df.withColumn("insertion_date", F.col("received_at"))
        )
        run_concurrently(
            spark,
            lambda: store.stock.upsert(
                converted_df.unionByName(restored_df),
                STOCK_KEY,
                dropping=accepted_df.unionByName(retracted_df),
            ),
            lambda: store.quarantine.replace(earliest_df.filter(is_rejected), hours),
        )

    return feed.start(feed.read(spark, RAW_QUOTES), process_batch)


def _get_earliest_quotes(quotes: DataFrame) -> DataFrame:
    """Return each key's earliest quote across batches; ``since`` is the first batch containing the key."""
    earliest = F.min(
        F.struct("arrival_seq", *quotes.drop("arrival_seq", *STOCK_KEY).columns)
    )
    return (
        quotes.groupBy(*STOCK_KEY)
        .agg(earliest.alias("first"), F.min("batch").alias("since"))
        .select(*STOCK_KEY, "first.*", "since")
    )
