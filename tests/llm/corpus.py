"""Synthetic text generators and DataFrame helpers for the corpus tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"
_SYLLABLES = ("ba", "ke", "li", "mo", "nu", "ré", "sa", "ti", "vo", "zü")
# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "key",
    "rule",
    "shard",
    "slot",
    "node",
    "digest",
    "leaks",
    "start",
    "a.b`c",
)


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words of one to four syllables. Short words recur more often than long ones."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions from tuples and a DDL schema."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS)
    )


def assert_other_columns_preserved(df: DataFrame, *overwritten: str) -> None:
    """Assert that the conflicting columns are unchanged, except those the operator overwrites."""
    assert len(set(df.columns)) == len(df.columns)
    row = df.first().asDict()
    assert {name for name in CONFLICTING_COLUMNS if row[name] == "mine"} == set(
        CONFLICTING_COLUMNS
    ) - set(overwritten)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns or ["*"]).collect())


def run_duckdb_query(query: str, sf_dir: str) -> Counter:
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(f"{sf_dir}/{name}.parquet").create_view(name)
        return Counter(conn.sql(query).fetchall())
