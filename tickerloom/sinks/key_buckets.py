"""Hash bucketing by key within each table partition.

Like a key range, a bucket is a subdirectory of the partition, so an upsert rewrites only the affected
buckets. It is also a native Spark bucket, so queries on the key avoid a shuffle. Spark supports
bucketed reads and writes only through the catalog. The tables registered here are external, so
dropping or losing a catalog entry does not delete any data.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom import files


@dataclass(frozen=True)
class KeyBuckets:
    """``count`` hash buckets on ``column``. Unlike ranges, they need no data up front and stay balanced.

    A bucketed query runs one task per bucket, and all rows of a hot key land in the same bucket.
    """

    column: str
    count: int

    def __post_init__(self):
        if self.count < 1:
            raise ValueError(f"at least one bucket is needed, not {self.count}")

    def number(self) -> Column:
        """Return each row's bucket ID, computed the same way as in Spark's writer."""
        return F.pmod(F.hash(self.column), F.lit(self.count))

    def write(
        self, rows: DataFrame, path: str, by: Sequence[str], mode: str, rebalance: bool
    ) -> None:
        """Write bucketed files partitioned on ``by``, appending to or overwriting partitions in ``rows``."""
        spark = rows.sparkSession
        temp_table = f"load_{uuid.uuid4().hex}"
        rows = rows.select(*rows.drop(*by).columns, *by)
        spark.sql(
            f"""CREATE TABLE {temp_table} ({rows.schema.toNullable().toDDL()}) USING parquet
            OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({", ".join(by)})
            {self._clause(files.qualify_path(spark, path))}"""
        )
        try:
            output_df = rows.hint("rebalance", *by) if rebalance else rows
            output_df.write.insertInto(temp_table, overwrite=mode == "overwrite")
        finally:
            spark.sql(f"DROP TABLE {temp_table}")

    def register(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        name: str | None = None,
    ) -> DataFrame:
        """Register the table at ``path`` in the catalog if needed, then refresh and read it.

        Partitions are discovered from the directories, so the catalog need not track every hour and bucket.
        """
        location = files.qualify_path(spark, path)
        layout = (
            f"{self.count} buckets of {self.column} in each partition at {location}"
        )
        name = validate_table_name(
            name or f"bucketed_{hashlib.sha256(layout.encode()).hexdigest()[:16]}"
        )
        require_matching_layout(spark, name, layout)
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}) USING parquet
            {self._clause(location)} TBLPROPERTIES (layout = {quote_sql_string(layout)})"""
        )
        spark.catalog.refreshTable(name)
        return spark.table(name).select(*schema.names)

    def _clause(self, location: str) -> str:
        clustering = f"CLUSTERED BY ({self.column}) SORTED BY ({self.column})"
        return f"{clustering} INTO {self.count:d} BUCKETS LOCATION {quote_sql_string(location)}"


def validate_table_name(name: str) -> str:
    """Return ``name`` if it is safe to use unquoted in SQL; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"([A-Za-z_]\w*\.)?[A-Za-z_]\w*", name):
        raise ValueError(f"{name!r} is not a plain table name")
    return name


def require_matching_layout(spark: SparkSession, name: str, layout: str) -> None:
    """Raise if the table exists with another layout: a wrong bucket count makes Spark silently skip rows."""
    if spark.catalog.tableExists(name):
        if (
            spark.sql(f"SHOW TBLPROPERTIES {name} ('layout')").first()["value"]
            != layout
        ):
            raise ValueError(f"the catalog has another table named {name}")


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
