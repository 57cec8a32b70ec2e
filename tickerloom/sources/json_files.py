"""Reader for JSON quote files that each contain a single, possibly multiline, array.

Spark reads each such file in one task. If a file is too large for one task, the arrays are first
split into smaller ones that can be read in parallel.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom.functions.numbers import safe_bigint
from tickerloom.schema import QUOTE
from tickerloom.sources.json_arrays import SEPARATOR, split_json_arrays
from tickerloom.workspace import new_scratch_path

SPLIT_THRESHOLD_BYTES = 128 << 20

# A line separator that never occurs in the input, in any encoding, so each file is read as one line.
_NO_SEPARATOR = f"{SEPARATOR}{uuid.uuid4().hex}"


class QuoteFiles(NamedTuple):
    """The parsed ``quotes`` and the inferred source schema (``found``), with fields sorted by name."""

    quotes: DataFrame
    found: StructType


def infer_json_schema(
    spark: SparkSession, path: str, split_from_bytes: int = SPLIT_THRESHOLD_BYTES
) -> StructType:
    """Infer a single schema across all files, with fields sorted by name."""
    return _infer_schema(spark, _json_reader_args(spark, path, split_from_bytes))


def read_quote_json(
    spark: SparkSession,
    path: str,
    source_schema: StructType | None = None,
    split_from_bytes: int = SPLIT_THRESHOLD_BYTES,
) -> QuoteFiles:
    """Read the known quote fields from files with an unknown schema and cast ``market_cap`` to bigint.

    ``source_schema`` is inferred unless provided, and is returned with the quotes. It determines
    which fields are parsed: unknown fields are dropped and missing ones are null. A malformed file
    or type mismatch fails the read. ``market_cap`` is read as a string to preserve precision.
    Files of at least ``split_from_bytes`` are read in parallel and must be UTF-8.
    """
    reader_args = _json_reader_args(spark, path, split_from_bytes)
    if source_schema is None:
        source_schema = _infer_schema(spark, reader_args)
    read_fields = [
        field
        for field in QUOTE
        if field.name in source_schema.names or field.name == "ticker"
    ]
    missing_columns = {
        f.name: F.lit(None).cast(f.dataType) for f in QUOTE if f not in read_fields
    }
    quotes = (
        spark.read.json(schema=StructType(read_fields), **reader_args)
        .withColumns(missing_columns)
        .select(*QUOTE.names)
        .withColumn("market_cap", safe_bigint(F.col("market_cap")))
    )
    return QuoteFiles(quotes, source_schema)


def _json_reader_args(spark: SparkSession, path: str, split_from_bytes: int) -> dict:
    """Return the JSON reader arguments, first splitting large arrays into scratch files if needed.

    Either way, each array is read as one line and parsed in memory. With ``multiLine``, Spark would
    re-read a full buffer from storage for every number that it parses as a string.
    """
    if (
        spark.read.format("binaryFile")
        .load(path)
        .filter(F.col("length") >= split_from_bytes)
        .isEmpty()
    ):
        return {"path": path, "lineSep": _NO_SEPARATOR, "mode": "FAILFAST"}
    scratch_path = new_scratch_path(spark, "arrays")
    split_json_arrays(spark, path, split_from_bytes).write.text(
        scratch_path, lineSep=SEPARATOR
    )
    return {"path": scratch_path, "lineSep": SEPARATOR, "mode": "FAILFAST"}


def _infer_schema(spark: SparkSession, reader_args: dict) -> StructType:
    # JSON field names are case-sensitive: a new field "Price" must not collide with "price".
    case_sensitive_session = spark.newSession()
    case_sensitive_session.conf.set("spark.sql.caseSensitive", "true")
    return case_sensitive_session.read.json(**reader_args).schema
