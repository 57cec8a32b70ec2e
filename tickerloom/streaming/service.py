"""Streaming health metrics and outage detection for the quote service.

A response counts as failed if its status is not 200 or its body cannot be parsed. Responses
delivered more than once are deduplicated.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.times import seconds_between
from tickerloom.operators.joins import broadcast_if_small
from tickerloom.schema import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    RESPONSES,
    RESPONSE_KEY,
    TIMESTAMP,
    columns,
)
from tickerloom.sinks.table import PartitionedTable, partition_values
from tickerloom.sources.responses import parse_responses
from tickerloom.streaming.feed import Feed, PartitionedStateStore

HTTP_TOO_MANY_REQUESTS = 429
HEALTH_WINDOW = "1 hour"
HEALTH_SLIDE = "15 minutes"
OUTAGE_GAP_SECONDS = 300

FAILURES = columns(run_id=BIGINT, group_id=BIGINT, received_at=TIMESTAMP, day=DATE)
OUTCOMES = columns(FAILURES, failed=BOOLEAN, rate_limited=BOOLEAN, quote_count=INT)
HEALTH = columns(
    window_start=TIMESTAMP,
    **dict.fromkeys(("responses", "failed", "rate_limited", "quote_count"), BIGINT),
    day=DATE,
)
_FAILURE_SPAN = columns(
    first_failure=TIMESTAMP, last_failure=TIMESTAMP, failures=BIGINT
)
BURSTS = columns(_FAILURE_SPAN, slot=TIMESTAMP, run_id=BIGINT, day=DATE)
OUTAGES = columns(_FAILURE_SPAN, run_count=BIGINT, day=DATE)


def health_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the output table of ``stream_feed_health``."""
    return PartitionedTable(spark, path, HEALTH, "day")


def outages_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the output table of ``stream_feed_outages``."""
    return PartitionedTable(spark, path, OUTAGES, "day")


def _read_response_outcomes(spark: SparkSession, feed: Feed) -> DataFrame:
    is_failed = F.col("fault").isNotNull()
    return parse_responses(feed.read(spark, RESPONSES)).select(
        *RESPONSE_KEY,
        "received_at",
        F.col("received_at").cast("date").alias("day"),
        is_failed.alias("failed"),
        F.col("status").eqNullSafe(HTTP_TOO_MANY_REQUESTS).alias("rate_limited"),
        F.when(is_failed, 0).otherwise(F.size("quotes")).alias("quote_count"),
    )


def compute_feed_health(outcomes_df: DataFrame) -> DataFrame:
    """Compute sliding-window counts from deduplicated responses, pre-aggregating per slide."""
    slides_df = outcomes_df.groupBy(
        F.window("received_at", HEALTH_SLIDE)["start"].alias("slide")
    ).agg(
        F.count("*").alias("responses"),
        F.count_if("failed").alias("failed"),
        F.count_if("rate_limited").alias("rate_limited"),
        F.sum("quote_count").alias("quote_count"),
    )
    window_start = F.window("slide", HEALTH_WINDOW, HEALTH_SLIDE)["start"]
    return (
        slides_df.groupBy(window_start.alias("window_start"))
        .agg(*(F.sum(col_name).alias(col_name) for col_name in slides_df.columns[1:]))
        .withColumn("day", F.col("window_start").cast("date"))
    )


def _shift_days(days: Iterable[date], *offsets: int) -> set[date]:
    return {day + timedelta(days=offset) for day in days for offset in offsets}


def stream_feed_health(spark: SparkSession, feed: Feed, target: str) -> StreamingQuery:
    """Track request, failure and rate-limit counts in one-hour windows sliding by 15 minutes."""
    target_table = health_table(spark, target)
    outcome_store = feed.ledger(spark, "outcomes", OUTCOMES, "day")

    def process_batch(outcomes_df: DataFrame, batch_id: int) -> None:
        days = outcome_store.record_unseen(outcomes_df, batch_id)
        # A window can span midnight, so it may include responses from the next day's partition.
        health_df = compute_feed_health(outcome_store.read(_shift_days(days, -1, 0, 1)))
        target_table.replace(
            health_df.filter(F.col("day").isin(sorted(_shift_days(days, -1, 0))))
        )

    return feed.start(_read_response_outcomes(spark, feed), process_batch)


def _failure_span_aggs(start_col: str, end_col: str) -> list[Column]:
    return [
        F.min(start_col).alias("first_failure"),
        F.max(end_col).alias("last_failure"),
    ]


def aggregate_failure_bursts(failures_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate failures by run and time slot.

    Slots are tumbling windows of ``gap_seconds``, so all failures in a slot belong to one outage.
    """
    slot_start = F.window("received_at", f"{gap_seconds} seconds")["start"]
    return (
        failures_df.groupBy(slot_start.alias("slot"), "run_id")
        .agg(
            *_failure_span_aggs("received_at", "received_at"),
            F.count("*").alias("failures"),
        )
        .withColumn("day", F.col("slot").cast("date"))
    )


def outages(bursts_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessionize failure bursts into outages, splitting on gaps longer than ``gap_seconds``.

    The unpartitioned window runs in a single task, but it sorts only one row per slot, so its
    input size is bounded by the time range.
    """
    slot_window = Window.orderBy("slot")
    failure_gap = seconds_between(
        F.lag("last_failure").over(slot_window), F.col("first_failure")
    )
    slots_df = (
        bursts_df.groupBy("slot")
        .agg(*_failure_span_aggs("first_failure", "last_failure"))
        .withColumn("starts", failure_gap > gap_seconds)
        .select("slot", F.count_if("starts").over(slot_window).alias("outage"))
    )
    return (
        bursts_df.join(broadcast_if_small(slots_df), "slot")
        .groupBy("outage")
        .agg(
            *_failure_span_aggs("first_failure", "last_failure"),
            F.sum("failures").alias("failures"),
            F.count_distinct("run_id").alias("run_count"),
            F.min("day").alias("day"),
        )
        .drop("outage")
    )


def _expand_affected_days(
    burst_store: PartitionedStateStore, updated_days: list[date], gap_seconds: int
) -> list[str]:
    """Expand ``updated_days`` to adjacent partitions until no outage is only partly covered."""
    stored_days = sorted(burst_store.partitions())
    max_gap = timedelta(seconds=gap_seconds)

    def outage_spans_boundary(index: int) -> bool:
        """Return whether an outage spans the partitions at ``index - 1`` and ``index``."""
        prev_day, next_day = stored_days[index - 1 : index + 1]
        if (
            date.fromisoformat(next_day) - date.fromisoformat(prev_day)
            > timedelta(days=1) + 2 * max_gap
        ):
            return False
        (prev_end,) = burst_store.read([prev_day]).agg(F.max("last_failure")).first()
        (next_start,) = burst_store.read([next_day]).agg(F.min("first_failure")).first()
        return next_start - prev_end <= max_gap

    affected_indices = {stored_days.index(str(day)) for day in updated_days}
    pending_indices = list(affected_indices)
    while pending_indices:
        index = pending_indices.pop()
        for neighbor in {index - 1, index + 1} - affected_indices:
            if 0 <= neighbor < len(stored_days) and outage_spans_boundary(
                max(index, neighbor)
            ):
                affected_indices.add(neighbor)
                pending_indices.append(neighbor)
    return [stored_days[index] for index in sorted(affected_indices)]


def stream_feed_outages(
    spark: SparkSession, feed: Feed, target: str, gap_seconds: int = OUTAGE_GAP_SECONDS
) -> StreamingQuery:
    """Maintain one row per outage: a sequence of failures at most ``gap_seconds`` apart.

    A late-arriving failure can merge two outages, so each micro-batch recomputes its day partitions
    from the compact burst state. Adjacent days are included only where an outage spans midnight.
    """
    target_table = outages_table(spark, target)
    failure_store = feed.ledger(spark, "failures", FAILURES, "day")
    burst_store = feed.ledger(spark, "bursts", BURSTS, "day")

    def process_batch(failures_df: DataFrame, batch_id: int) -> None:
        if days := failure_store.record_unseen(failures_df, batch_id):
            new_failures_df = failure_store.read(days).filter(
                F.col("batch") == batch_id
            )
            new_bursts_df = aggregate_failure_bursts(new_failures_df, gap_seconds)
            burst_store.record(new_bursts_df, batch_id)
            days = _expand_affected_days(
                burst_store, partition_values(new_bursts_df, "day"), gap_seconds
            )
            target_table.replace(outages(burst_store.read(days), gap_seconds), days)

    return feed.start(
        _read_response_outcomes(spark, feed).filter("failed").select(*FAILURES.names),
        process_batch,
    )
