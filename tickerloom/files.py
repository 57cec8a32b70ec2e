"""File system helpers for any storage that Spark can access.

PySpark has no public file API, so all calls to Hadoop's FileSystem API are confined to this module.
"""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def table_path(folder: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory under ``folder``."""
    return f"{folder}/{table}.parquet"


def _get_jvm_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM: one Py4J call per path would take minutes on a large table.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return sorted(path.rpartition("/")[2] for path in listing.split("\n") if path)


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """List the relative paths of the files that Spark reads in a directory and its partitions."""
    relative_paths = []
    for name in list_names(spark, folder):
        if "=" in name:
            relative_paths += (
                f"{name}/{subpath}" for subpath in data_files(spark, f"{folder}/{name}")
            )
        elif not name.startswith(("_", ".")):
            relative_paths.append(name)
    return relative_paths


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def file_version(spark: SparkSession, path: str) -> str | None:
    """Build a version from a file's mtime and size; None for a directory, glob or missing path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if (
        not fs.exists(hadoop_path)
        or (status := fs.getFileStatus(hadoop_path)).isDirectory()
    ):
        return None
    return f"{status.getModificationTime()}-{status.getLen()}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return _get_jvm_class(spark, "org.apache.commons.io.IOUtils").toString(
            stream, "UTF-8"
        )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file by writing and renaming a temporary file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(bytearray(text.encode()))
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not write {path}")


def unfinished(spark: SparkSession, parent: str, plan: str) -> list[str]:
    """List the subdirectories of ``parent`` that have a ``plan`` file but no completion marker."""
    subdirs = (f"{parent}/{name}" for name in list_names(spark, parent))
    return [
        subdir
        for subdir in subdirs
        if {plan, "done"} & set(list_names(spark, subdir)) == {plan}
    ]


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a completion marker so that the work planned in ``folder`` is not resumed."""
    write_text(spark, f"{folder}/done", "")


class ManagedDirectory:
    """A uniquely named directory created by this process, which only deletes directories of this kind."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._storage, self._location = _get_filesystem_and_path(spark, self.path)
        self._storage.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._storage.delete(self._location, True)
