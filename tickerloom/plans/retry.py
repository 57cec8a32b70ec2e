"""Recover partially failed runs by retrying only their failed requests."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.files import table_path
from tickerloom.operators.ordering import last_per_key, with_row_index
from tickerloom.operators.runs import resolve_run, responses_of, run_verdicts
from tickerloom.schema import INT, RESPONSE_KEY, RESPONSES, columns
from tickerloom.sources.client import QuoteService
from tickerloom.sources.responses import (
    check_responses,
    deduplicate_responses,
    parse_responses,
)
from tickerloom.sources.service import Landing, RequestLimits, Sender
from tickerloom.workspace import materialize, run_concurrently, scratch_scope

MAX_ATTEMPTS = 3
# The response schema plus the number of retry attempts.
ATTEMPTS = columns(RESPONSES, attempts=INT)

_FAILED_PREDICATE = "fault IS NOT NULL"

_log = logging.getLogger(__name__)


def retry_failed_requests(
    responses: DataFrame,
    service: QuoteService,
    output_dir: str,
    limits: RequestLimits = RequestLimits(),
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Retry requests with a non-200 status or an unparseable body, up to ``max_attempts`` times.

    Every failed request is retried once, in run order, before any is retried again. Attempts are
    persisted under ``attempts`` in ``output_dir``, so a restart does not repeat them and a call with
    a higher limit resumes from the last one. The input is not modified. Writes to ``output_dir``:

    - ``repaired_responses``: the latest response per request, with ``attempts``, ``fault`` and
      ``quote_count``. Loads read it in place of the input. This table is returned.
    - ``original_responses``: the failed responses as originally received.
    - ``failed_requests``: the requests that still fail.
    """
    spark = responses.sparkSession
    landing = Landing(spark, f"{output_dir}/attempts", ATTEMPTS)
    sender = Sender(service, limits, retries=False)
    with scratch_scope(spark):
        deduplicated = deduplicate_responses(responses).withColumn("attempts", F.lit(0))
        originals = materialize(_validate_attempts(deduplicated), "responses")
        failed = materialize(originals.filter(_FAILED_PREDICATE), "failed")
        indexed = with_row_index(failed.select(*RESPONSE_KEY, "symbols"), RESPONSE_KEY)
        requests = materialize(service.prepare(indexed), "requests")

        latest = _materialize_latest_responses(failed, landing)
        for attempt in range(1, max_attempts + 1):
            needs_retry = F.expr(_FAILED_PREDICATE) & (F.col("attempts") < attempt)
            pending = requests.join(
                latest.filter(needs_retry), list(RESPONSE_KEY), "left_semi"
            )
            if list(
                landing.fill(
                    pending.withColumn("attempts", F.lit(attempt)),
                    F.col("position"),
                    sender,
                )
            ):
                latest = _materialize_latest_responses(failed, landing)

        tables = {
            "repaired_responses": originals.filter(
                f"NOT {_FAILED_PREDICATE}"
            ).unionByName(latest),
            "original_responses": failed.drop("attempts", "quote_count"),
            "failed_requests": latest.filter(_FAILED_PREDICATE).drop("quote_count"),
        }
        writes = (
            partial(df.write.parquet, table_path(output_dir, name), mode="overwrite")
            for name, df in tables.items()
        )
        run_concurrently(spark, *writes)
        _log_remaining_failures(tables["failed_requests"])
    return spark.read.schema(originals.schema).parquet(
        table_path(output_dir, "repaired_responses")
    )


def summarize_retried_runs(
    runs: DataFrame, responses: DataFrame, repaired: DataFrame
) -> DataFrame:
    """Return the verdict before and after retries for each run that had a failed request.

    ``retried`` counts the retried requests, ``attempts`` the total retries sent, and
    ``still_failed`` the requests that did not recover.
    """
    retry_stats = (
        repaired.filter("attempts > 0")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("retried"),
            F.sum("attempts").alias("attempts"),
            F.count("fault").alias("still_failed"),
        )
    )
    retried_runs = materialize(resolve_run(runs).join(retry_stats, "run_id"), "runs")
    before, after = (
        run_verdicts(retried_runs, check_responses(responses_of(retried_runs, df)))
        for df in (responses, repaired)
    )
    return after.join(
        before.selectExpr("run_id", "verdict AS verdict_before"), "run_id"
    ).select(
        "run_id",
        "hour_key",
        "retried",
        "attempts",
        "still_failed",
        "verdict_before",
        "verdict",
    )


def _validate_attempts(attempts: DataFrame) -> DataFrame:
    quote_count = F.when(F.col("fault").isNull(), F.array_size("quotes"))
    return parse_responses(attempts).select(
        *ATTEMPTS.names, "fault", quote_count.alias("quote_count")
    )


def _materialize_latest_responses(failed: DataFrame, landing: Landing) -> DataFrame:
    """Materialize the latest response for each request that originally failed."""
    if not landing.is_started():
        return failed
    retry_responses = _validate_attempts(
        landing.read().join(failed, list(RESPONSE_KEY), "left_semi")
    )
    return materialize(
        last_per_key(failed.unionByName(retry_responses), RESPONSE_KEY, ["attempts"]),
        "latest",
    )


def _log_remaining_failures(failed: DataFrame) -> None:
    request_count, run_count = failed.agg(
        F.count("*"), F.count_distinct("run_id")
    ).first()
    if request_count:
        _log.warning(
            "%d requests of %d runs still fail; see failed_requests",
            request_count,
            run_count,
        )
