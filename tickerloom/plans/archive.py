"""Move old hourly partitions into an archive partitioned by day to keep the live table small."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom import files
from tickerloom.sinks.stock import StockArchive, StockTable

_MANIFEST_FILE = "archived_files.json"


def archive_hours(live: StockTable, archive: StockArchive, cutoff: str) -> list[str]:
    """Move live hours whose keys sort before ``cutoff`` into the archive and return their keys.

    Each hour overwrites its previously archived rows, so reloaded hours are handled. Only affected
    day partitions are rewritten, and a live hour is cleared only after it has been archived.

    An interruption can leave an hour partially cleared, and its remaining rows must never overwrite
    the archived copy. A manifest records the archived files so that a restart can finish clearing
    those hours first.
    """
    spark = live.spark
    moves_path = f"{archive.path}/_moves"
    live.ensure()
    archive.ensure()
    for move_dir in files.unfinished(spark, moves_path, _MANIFEST_FILE):
        _clear_archived_hours(live, move_dir)

    if not (
        files_by_hour := live.data_files(
            hour for hour in live.partitions() if hour < cutoff
        )
    ):
        return []
    archive.replace_hours(live.read(files_by_hour), list(files_by_hour))
    move_dir = files.ManagedDirectory(spark, moves_path, "move")
    files.write_text(
        spark, f"{move_dir.path}/{_MANIFEST_FILE}", json.dumps(files_by_hour)
    )
    _clear_archived_hours(live, move_dir.path)
    move_dir.remove()
    return sorted(files_by_hour)


def read_tiers(live: StockTable, archive: StockArchive) -> DataFrame:
    """Read the full history with a ``tier`` column, using the live rows for hours in both tiers."""
    archived = archive.read().filter(~F.col("hour_key").isin(list(live.data_files())))
    tiers = {"live": live.read(), "archive": archived.drop("day_key")}
    return DataFrame.union(
        *(df.withColumn("tier", F.lit(tier)) for tier, df in tiers.items())
    )


def _clear_archived_hours(live: StockTable, move_dir: str) -> None:
    """Clear the live hours listed in a manifest, skipping any that have since received new files."""
    manifest = json.loads(files.read_text(live.spark, f"{move_dir}/{_MANIFEST_FILE}"))
    live_files = live.data_files(manifest)
    live.clear(
        hour
        for hour, file_names in live_files.items()
        if set(file_names) <= set(manifest[hour])
    )
    files.mark_finished(live.spark, move_dir)
