"""Table maintenance jobs that delete, deduplicate or compact existing data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.ordering import last_per_key
from tickerloom.operators.runs import resolve_run
from tickerloom.schema import STOCK_KEY
from tickerloom.sinks.database import DatabaseTable
from tickerloom.sinks.stock import StockTable
from tickerloom.sinks.table import PartitionedTable, Parts, partition_values

SMALL_FILE_BYTES = 4 << 20
PARTITIONS_PER_WAVE = 128

_log = logging.getLogger(__name__)


def clear_run_hours(runs: DataFrame, table: StockTable | DatabaseTable) -> list[int]:
    """Delete the hours targeted by ``runs`` and return the IDs of runs with a malformed date."""
    resolved_runs = resolve_run(runs)
    is_malformed = F.col("hour_key").isNull()
    malformed_run_ids = partition_values(resolved_runs.filter(is_malformed), "run_id")
    for run_id in malformed_run_ids:
        _log.warning("run %s names no hour: its process date is malformed", run_id)
    table.delete_hours(
        partition_values(resolved_runs.filter(~is_malformed), "hour_key")
    )
    return malformed_run_ids


def keep_latest_loaded(stock: DataFrame) -> DataFrame:
    """Return the latest full row per ticker and hour, ordered by load time and then trade time."""
    return last_per_key(stock, STOCK_KEY, ["insertion_date", "last_trade_time"])


def dedupe_stock(table: StockTable) -> list[str]:
    """Deduplicate by ticker and hour. Only hours with duplicates are rewritten and returned."""
    table.ensure()
    duplicate_keys = table.read().groupBy(*STOCK_KEY).count().filter(F.col("count") > 1)
    hours = partition_values(duplicate_keys, "hour_key")
    if hours:
        table.rewrite(keep_latest_loaded(table.read(hours)), hours)
    return hours


def compact_table(
    table: PartitionedTable,
    since: str = "",
    small_bytes: int = SMALL_FILE_BYTES,
    partitions_per_wave: int = PARTITIONS_PER_WAVE,
) -> Parts:
    """Compact small files left by appends and streaming writes, and return the rewritten parts.

    Row data is unchanged. Candidates are selected from the file listings of partitions from
    ``since`` onward; ranges or buckets with a single file or large files are not read. Each batch
    commits independently, which bounds temporary storage and lets a restart skip completed batches.
    """
    partitions = sorted(value for value in table.partitions() if value >= since)
    compacted = {}
    for start in range(0, len(partitions), partitions_per_wave):
        compacted |= table.merge_small_files(
            partitions[start : start + partitions_per_wave], small_bytes
        )
    return compacted
