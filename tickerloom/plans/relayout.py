"""Migrate a store to a new layout, such as more ranges or buckets, while loads keep running."""

from __future__ import annotations

import json

from tickerloom import files
from tickerloom.plans.mirror import differing_partitions
from tickerloom.sinks.store import QuoteStore
from tickerloom.sinks.table import PartitionedTable

PARTITIONS_PER_COMMIT = 500

_SIDE_TABLES = (
    "archive",
    "revisions",
    "turns",
    "alerts",
    "sent_alerts",
    "rejects",
    "profiles",
    "quarantine",
)


class CopyVerificationError(RuntimeError):
    """Raised when the rows read back from a copy do not match the source."""


def copy_store(source: QuoteStore, target: QuoteStore) -> list[str]:
    """Sync ``source`` to ``target`` using the target's layout, and return the copied hour keys.

    Run this once while loads are active. Then pause the loads, run it again to catch up, and cut
    over to ``target``. Run verdicts and sent alerts are copied too, so older runs cannot overwrite
    newer data and no alert is emailed twice. Landed responses are not copied, and summaries are
    rebuilt by the next profiling run.
    """
    if not source.stock.exists():
        raise ValueError(f"{source.root} holds no store")
    copied_hours = copy_changed_partitions(source.stock, target.stock)
    for name in _SIDE_TABLES:
        if (table := getattr(source, name)).exists():
            copy_changed_partitions(table, getattr(target, name))
    for name in ("snapshot_runs", "alert_runs", "cleansing_runs"):
        if not (verdicts := getattr(source, name).read()).isEmpty():
            getattr(target, name).record(verdicts)
    return copied_hours


def copy_changed_partitions(
    source: PartitionedTable,
    target: PartitionedTable,
    per_commit: int = PARTITIONS_PER_COMMIT,
) -> list[str]:
    """Copy partitions written or cleared since the last copy, and return their partition values.

    Partitions are copied in batches of ``per_commit``. Each batch is read back and verified against
    the source before its versions are recorded in a manifest, so an interruption loses at most one
    batch and later calls skip unchanged partitions. Partitions only in ``target`` are left untouched.
    """
    spark = target.spark
    manifest_dir = f"{target.path}/_copied"
    if files.qualify_path(spark, source.path) == files.qualify_path(spark, target.path):
        raise ValueError("a table cannot be copied onto itself")
    target.ensure()
    manifest_names, copied, current = (
        _list_manifests(target, manifest_dir),
        {},
        source.versions(),
    )
    for name in manifest_names:
        copied |= json.loads(files.read_text(spark, f"{manifest_dir}/{name}"))
    changed = sorted(
        partition
        for partition in current | copied
        if current.get(partition) != copied.get(partition)
    )

    for batch_id, start in enumerate(
        range(0, len(changed), per_commit), start=len(manifest_names)
    ):
        batch = changed[start : start + per_commit]
        source_rows = source.read(batch)
        target.replace(source_rows, batch)
        if mismatched := differing_partitions(
            source_rows, target.read(batch), target.partition_by
        ):
            raise CopyVerificationError(
                f"{target.path} differs from its source in {mismatched}"
            )
        versions = {partition: current.get(partition) for partition in batch}
        files.write_text(
            spark, f"{manifest_dir}/{batch_id:09d}.json", json.dumps(versions)
        )
    return changed


def _list_manifests(target: PartitionedTable, manifest_dir: str) -> list[str]:
    """List manifest files oldest first, ignoring temporary files left by an interrupted write."""
    return [
        name
        for name in files.list_names(target.spark, manifest_dir)
        if name.endswith(".json")
    ]
