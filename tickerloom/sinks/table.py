"""A partitioned Parquet table that supports safe updates by one writer at a time."""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import asdict
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom import files
from tickerloom.operators.joins import drop_matching_keys, keep_matching_keys
from tickerloom.sinks.key_buckets import KeyBuckets
from tickerloom.sinks.ranges import KeyRanges
from tickerloom.workspace import materialize, run_concurrently, scratch_scope

# Spark's directory name for an empty partition value, and the characters it escapes in paths.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_RANGE_COLUMN = "key_range"
_MAX_LOOKUPS = 32

# A subset of a table: maps partition values (as strings) to key range IDs, or to None for all ranges.
Parts = dict[str, list[int] | None]
# Sub-partitioning scheme: key ranges or hash buckets.
KeyPartitioning = KeyRanges | KeyBuckets


def partition_values(df: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a partition column, one per partition directory."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def write_partitioned(
    rows: DataFrame,
    path: str,
    by: Sequence[str],
    mode: str = "error",
    rebalance: bool = True,
) -> None:
    """Write Parquet partitioned on ``by``; overwrite mode replaces only the partitions in ``rows``.

    Rebalancing splits large partitions across tasks and writes small ones as a single file.
    The shuffle is unnecessary when the input files already have the target layout.
    """
    writer = (rows.hint("rebalance", *by) if rebalance else rows).write.partitionBy(*by)
    writer.mode(mode).option("partitionOverwriteMode", "dynamic").parquet(path)


class PartitionedTable:
    """A plain Parquet table partitioned by a non-null column, readable by any tool.

    Parquet has no DELETE or MERGE, so each change overwrites the affected directories in full.
    Spark commits a directory only after all tasks succeed. A change derived from existing rows is
    first staged under ``_pending``, so an interrupted commit loses no data: readers see the staged
    rows, and the next write completes the commit.

    A table created with ``ranges`` has one subdirectory per key range in each partition, which
    makes small upserts cheap. Using ``KeyBuckets`` instead also lets queries on the key avoid a
    shuffle. An existing table keeps its stored layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str,
        ranges: KeyPartitioning | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.ranges = ranges

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return files.exists(self.spark, f"{self.path}/_table.json")

    def ensure(self) -> None:
        """Create the table if missing; otherwise validate its layout and commit any pending change."""
        if self.exists():
            self._open()
        else:
            layout = self._layout() | (
                {"ranges": asdict(self.ranges)} if self.ranges else {}
            )
            files.write_text(self.spark, f"{self.path}/_table.json", json.dumps(layout))
        for staging_path, parts in self._unfinished_changes():
            self._swap_in(staging_path, parts)

    def partitions(self, candidates: Iterable | None = None) -> list[str]:
        """List stored partition values as strings, optionally limited to ``candidates``. Reads no rows."""
        return list(self._folders(self.path, candidates))

    def data_files(self, partitions: Iterable | None = None) -> dict[str, list[str]]:
        """Map each non-empty partition to its data file names. Spark never reuses a file name."""
        files_by_partition = {}
        for value, folder in self._folders(self.path, partitions).items():
            if names := files.data_files(self.spark, folder):
                files_by_partition[value] = names
        return files_by_partition

    def versions(self) -> dict[str, str]:
        """Map each non-empty partition to a fingerprint that changes whenever its files do."""
        listings = {
            value: "\n".join(names) for value, names in self.data_files().items()
        }
        return {
            value: hashlib.sha256(names.encode()).hexdigest()
            for value, names in listings.items()
        }

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the table. If ``partitions`` is given, list and read only those directories."""
        requested = None if partitions is None else list(partitions)
        rows = self._scan(self.path, requested)
        for staging_path, replaced_parts in self._unfinished_changes():
            self._open()
            retained_df = rows.filter(~self._lies_in(replaced_parts))
            rows = retained_df.unionByName(
                self._scan(f"{staging_path}/rows", requested)
            )
        return rows

    def has_buckets(self) -> bool:
        """Return whether the stored table is bucketed with ``KeyBuckets``."""
        if not self.exists():
            return False
        self._open()
        return isinstance(self.ranges, KeyBuckets)

    def read_colocated(self, name: str | None = None) -> DataFrame:
        """Read a bucketed table through the catalog, registering it as ``name`` for SQL queries.

        Call this again after each write, since Spark caches a catalog table's file listing. While
        an interrupted commit is pending, this falls back to ``read``, without bucketing.
        """
        if not self.has_buckets():
            raise ValueError(f"{self.path} holds no table with buckets")
        rows = self.ranges.register(self.spark, self.path, self.schema, name)
        if self._unfinished_changes():
            return self.read()
        return rows.fillna("", [self.partition_by]) if self.partitions([""]) else rows

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Prepare for a write and read only the directories that may contain the keys in ``rows``."""
        self.ensure()
        return self._read_parts(self._parts_of(rows))

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name."""
        self.ensure()
        self._write(self._conform(rows), self.path, "append")

    def replace(self, rows: DataFrame, partitions: Iterable = ()) -> None:
        """Overwrite every partition present in ``rows`` and truncate any others in ``partitions``.

        ``rows`` must not be derived from those partitions, so that an interrupted call can be retried.
        """
        self.ensure()
        self._overwrite(self._conform(rows), self._whole(partitions, rows))

    def clear(self, partitions: Iterable) -> None:
        """Truncate the given partitions, ignoring any that do not exist."""
        self.ensure()
        self._empty(self._folders(self.path, partitions).values())

    def rewrite(self, rows: DataFrame, partitions: Iterable) -> None:
        """Like ``replace``, but safe for rows derived from the partitions being overwritten."""
        self.ensure()
        self._rewrite(rows, self._whole(partitions, rows))

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], dropping: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by ``keys``, replacing all matching rows and preserving the rest.

        To delete additional keys in the same operation, pass them together with the keys of ``rows``
        as ``dropping``. The key must determine the partition and the key range. Both inputs are
        evaluated more than once.
        """
        self.ensure()
        delete_keys_df = rows if dropping is None else dropping
        affected_parts = self._parts_of(delete_keys_df)
        if not self._leaves(affected_parts):
            self._overwrite(self._conform(rows), {})
            return
        with scratch_scope(self.spark):
            if self.ranges:
                rows, affected_parts = self._append_unmatched(
                    rows, delete_keys_df, keys, affected_parts
                )
            if affected_parts:
                retained_df = drop_matching_keys(
                    self._read_parts(affected_parts), delete_keys_df, keys
                )
                self._rewrite(
                    retained_df.unionByName(rows.select(*self.schema.names)),
                    affected_parts,
                )

    def merge_small_files(self, partitions: Iterable, min_avg_bytes: int) -> Parts:
        """Compact and return the parts that have multiple files averaging under ``min_avg_bytes``."""
        self.ensure()
        parts = {}
        for value, folder in self._folders(self.path, partitions).items():
            file_counts = Counter(
                name.rpartition("/")[0] for name in files.data_files(self.spark, folder)
            )
            leaf_dirs = [
                leaf
                for leaf, count in file_counts.items()
                if count > 1
                and files.total_bytes(self.spark, f"{folder}/{leaf}")
                < count * min_avg_bytes
            ]
            if leaf_dirs:
                parts[value] = (
                    sorted(int(leaf.partition("=")[2]) for leaf in leaf_dirs)
                    if self.ranges
                    else None
                )
        if parts:
            self._rewrite(self._read_parts(parts), parts)
        return parts

    def _append_unmatched(
        self,
        rows: DataFrame,
        delete_keys_df: DataFrame,
        keys: Sequence[str],
        affected_parts: Parts,
    ) -> tuple[DataFrame, Parts]:
        """Append rows to ranges with no matching stored keys; return the remaining rows and ranges.

        Only the key columns of the affected ranges are read. If the upsert fails after this step,
        a retry matches the appended keys and replaces them.
        """
        rows = materialize(self._conform(rows), "rows")
        matched = self._parts_of(
            keep_matching_keys(self._read_parts(affected_parts), delete_keys_df, keys)
        )
        if matched != affected_parts:
            self._write(rows.filter(~self._lies_in(matched)), self.path, "append")
        return rows.filter(self._lies_in(matched)), matched

    def _layout(self) -> dict:
        return {
            "columns": self.schema.simpleString(),
            "partition_by": self.partition_by,
        }

    def _open(self) -> None:
        stored_layout = json.loads(
            files.read_text(self.spark, f"{self.path}/_table.json")
        )
        ranges = stored_layout.pop("ranges", None)
        if stored_layout != self._layout():
            raise ValueError(f"{self.path} holds a table with other columns")
        if ranges and "bounds" in ranges:
            self.ranges = KeyRanges(ranges["column"], tuple(ranges["bounds"]))
        else:
            self.ranges = KeyBuckets(**ranges) if ranges else None

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names).to(self.schema)

    def _no_rows(self) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {f.dataType.simpleString()}) {f.name}" for f in self.schema
        )
        return self.spark.range(0).selectExpr(*null_exprs)

    def _whole(self, partitions: Iterable, rows: DataFrame) -> Parts:
        """Return the partitions to replace in full. Dynamic overwrite skips ranges with no new rows."""
        incoming_partitions = (
            partition_values(rows, self.partition_by) if self.ranges else []
        )
        return dict.fromkeys(map(str, [*partitions, *incoming_partitions]))

    def _parts_of(self, rows: DataFrame) -> Parts:
        if not self.ranges:
            return dict.fromkeys(map(str, partition_values(rows, self.partition_by)))
        partition_ranges = (
            rows.groupBy(self.partition_by)
            .agg(F.collect_set(self.ranges.number()))
            .collect()
        )
        return {str(value): sorted(range_ids) for value, range_ids in partition_ranges}

    def _lies_in(self, parts: Parts) -> Column:
        partition_col = F.col(self.partition_by).cast("string")
        predicate = partition_col.isin(
            [value for value, ids in parts.items() if ids is None]
        )
        if range_keys := [
            f"{range_id}/{value}"
            for value, ids in parts.items()
            for range_id in ids or ()
        ]:
            predicate |= F.concat_ws("/", self.ranges.number(), partition_col).isin(
                range_keys
            )
        return predicate

    def _folders(self, root: str, partitions: Iterable | None = None) -> dict[str, str]:
        """Map partition values under ``root`` to their directories, optionally limited to ``partitions``.

        Small selections are looked up by path, so a small change avoids listing a large table.
        """
        partitions = (
            None if partitions is None else {str(value) for value in partitions}
        )
        if partitions is not None and len(partitions) <= _MAX_LOOKUPS:
            paths = {
                value: f"{root}/{self.partition_by}={_escape(value)}"
                for value in sorted(partitions)
            }
            return {
                value: folder
                for value, folder in paths.items()
                if files.exists(self.spark, folder)
            }
        partition_dirs = {}
        for name in files.list_names(self.spark, root):
            column, _, escaped = name.partition("=")
            value = "" if escaped == _DEFAULT_PARTITION else unquote(escaped)
            if column == self.partition_by and (
                partitions is None or value in partitions
            ):
                partition_dirs[value] = f"{root}/{name}"
        return partition_dirs

    def _leaves(self, parts: Parts) -> list[str]:
        """List the existing leaf directories for ``parts``."""
        partition_dirs = self._folders(self.path, parts)
        if not self.ranges:
            return list(partition_dirs.values())
        leaf_dirs = []
        for value, folder in partition_dirs.items():
            for name in files.list_names(self.spark, folder):
                column, _, range_id = name.partition("=")
                if column == _RANGE_COLUMN and (
                    parts[value] is None or int(range_id) in parts[value]
                ):
                    leaf_dirs.append(f"{folder}/{name}")
        return leaf_dirs

    def _scan(self, root: str, partitions: Iterable | None = None) -> DataFrame:
        partition_dirs = self._folders(root, partitions)
        paths = (
            [root]
            if partition_dirs and partitions is None
            else list(partition_dirs.values())
        )
        return self._read_folders(root, paths, "" in partition_dirs)

    def _read_parts(self, parts: Parts) -> DataFrame:
        return self._read_folders(self.path, self._leaves(parts), "" in parts)

    def _read_folders(
        self, root: str, folders: Sequence[str], has_default_partition: bool
    ) -> DataFrame:
        if not folders:
            return self._no_rows()
        rows = (
            self.spark.read.schema(self.schema)
            .option("basePath", root)
            .parquet(*folders)
        )
        if has_default_partition:
            rows = rows.fillna("", [self.partition_by])
        return rows.select(*self.schema.names)

    def _write(
        self, rows: DataFrame, root: str, mode: str, rebalance: bool = True
    ) -> None:
        part_cols = [self.partition_by]
        if self.ranges:
            rows = rows.withColumn(_RANGE_COLUMN, self.ranges.number())
            part_cols = [*part_cols, _RANGE_COLUMN]
        is_bucketed = isinstance(self.ranges, KeyBuckets) and root == self.path
        write = self.ranges.write if is_bucketed else write_partitioned
        write(rows, root, part_cols, mode, rebalance)

    def _rewrite(self, rows: DataFrame, parts: Parts) -> None:
        staging_dir = files.ManagedDirectory(
            self.spark, f"{self.path}/_pending", "change"
        )
        try:
            self._write(self._conform(rows), f"{staging_dir.path}/rows", "error")
        except Exception:
            staging_dir.remove()
            raise
        files.write_text(
            self.spark, f"{staging_dir.path}/partitions.json", json.dumps(parts)
        )
        self._swap_in(staging_dir.path, parts)
        staging_dir.remove()

    def _overwrite(self, rows: DataFrame, parts: Parts, rebalance: bool = True) -> None:
        """Write ``rows``, then truncate any of ``parts`` whose files were not replaced."""
        before = {
            folder: files.data_files(self.spark, folder)
            for folder in self._leaves(parts)
        }
        self._write(rows, self.path, "overwrite", rebalance)
        self._empty(
            leaf
            for leaf, old in before.items()
            if old and files.data_files(self.spark, leaf) == old
        )

    def _empty(self, folders: Iterable[str]) -> None:
        """Truncate each directory with an empty partitioned write, which produces no data files."""
        empty_df = self.spark.range(0).selectExpr("id", "id AS part")
        options = {
            "mode": "overwrite",
            "partitionBy": "part",
            "partitionOverwriteMode": "static",
        }
        jobs = [
            partial(empty_df.write.save, folder, "parquet", **options)
            for folder in folders
        ]
        run_concurrently(self.spark, *jobs)

    def _unfinished_changes(self) -> list[tuple[str, Parts]]:
        """Return the changes that are fully staged but not committed; there is at most one."""
        pending = []
        for staging_path in files.unfinished(
            self.spark, f"{self.path}/_pending", "partitions.json"
        ):
            parts = json.loads(
                files.read_text(self.spark, f"{staging_path}/partitions.json")
            )
            pending.append(
                (
                    staging_path,
                    parts if isinstance(parts, dict) else dict.fromkeys(parts),
                )
            )
        return pending

    def _swap_in(self, staging_path: str, parts: Parts) -> None:
        self._overwrite(self._scan(f"{staging_path}/rows"), parts, rebalance=False)
        files.mark_finished(self.spark, staging_path)


def _escape(value: str) -> str:
    return (
        _ESCAPED.sub(lambda match: f"%{ord(match[0]):02X}", value) or _DEFAULT_PARTITION
    )
