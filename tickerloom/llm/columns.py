"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def column(df: DataFrame, name: str) -> Column:
    """Return a column bound to ``df``, quoting its name so that dots and backticks are safe."""
    return df["`" + name.replace("`", "``") + "`"]


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns of ``df`` except those in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [column(df, name) for name in df.columns if name.lower() not in excluded]


def text_or_empty(df: DataFrame, name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(df, name).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def hash_to_uniform(*keys: Column) -> Column:
    """Hash ``keys`` to a uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
