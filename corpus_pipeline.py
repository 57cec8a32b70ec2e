"""Turn a raw corpus into training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the previous stage's output. Results are written to shared storage as Parquet and
read back to truncate lineage, so losing an executor only recomputes part of one stage.

All stages process texts without truncation. They drop extra columns, accept nulls in any column, and
return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.files import ManagedDirectory, table_path
from tickerloom.llm.decontamination import find_leaks
from tickerloom.llm.mixing import mix_sources, explode_copies, assign_cyclic_weights
from tickerloom.llm.near import drop_near_duplicates
from tickerloom.llm.queries import (
    SHARD_WEIGHTS,
    SOURCE_WEIGHTS,
    TOXIC_FROM,
    read_table,
    read_training_labels,
)
from tickerloom.llm.sharding import assign_shards
from tickerloom.llm.toxicity import fit_toxicity, score_toxicity
from tickerloom.workspace import new_scratch_path, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels in ``sf_dir`` and drop documents that score as toxic.

    Null and empty texts are kept, and nothing is dropped if no document is labelled. Duplicate rows
    are kept or dropped together. Very long texts need higher-scoring passages to be dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, sf_dir))
    )
    return scored_df.filter(F.col("score") < TOXIC_FROM).select(*DOCUMENT_COLUMNS)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null and blank texts form one cluster. Only one row is kept even if several tie on the id.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match a benchmark item from ``sf_dir`` anywhere in their text.

    Null and empty texts are kept, and nothing is dropped if the benchmark is empty. Duplicate rows
    are kept or dropped together.
    """
    flagged_df = find_leaks(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that word counts per source follow the cyclic weights 1, 2 and 3.

    Upsampled documents keep their id. Null counts as its own source. Texts with no words are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return explode_copies(mixed_df).select(*DOCUMENT_COLUMNS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` (one of eight) and a ``slot``.

    Rows with the same id, including null, share a shard. Duplicate rows are numbered and hashed to
    spread them across the shard, so that they are not read consecutively during training.
    """
    counts_df = docs.groupBy(*DOCUMENT_COLUMNS).agg(
        F.count("*").cast("int").alias("copies")
    )
    exploded_df = explode_copies(counts_df).withColumn(
        "draw", F.xxhash64("copy", *DOCUMENT_COLUMNS)
    )
    sharded_df = assign_shards(exploded_df, SHARD_WEIGHTS, order_by=["draw"])
    return sharded_df.select(*DOCUMENT_COLUMNS, "shard", "slot")


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the final stage's output is kept on disk."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_path = new_scratch_path(spark, "pipeline")
    previous_dir = None
    for name, stage in PIPELINE_STAGES:
        stage_dir = ManagedDirectory(spark, scratch_path, name)
        with scratch_scope(spark):
            output_df = stage(spark, docs, sf_dir)
            output_df.write.parquet(table_path(stage_dir.path, "documents"))
        docs = spark.read.schema(output_df.schema).parquet(
            table_path(stage_dir.path, "documents")
        )
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs
