"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.files import table_path
from tickerloom.llm.boilerplate import (
    fit_line_model,
    apply_quality_rules,
    build_line_examples,
)
from tickerloom.llm.collocations import score_collocations, top_collocations
from tickerloom.llm.columns import text_or_empty
from tickerloom.llm.decontamination import find_leaks
from tickerloom.llm.exact import find_exact_duplicates
from tickerloom.llm.fixed_point import to_fixed_point, with_deviation
from tickerloom.llm.lines import COUNT_COLUMNS
from tickerloom.llm.mixing import mix_sources, assign_cyclic_weights
from tickerloom.llm.near import find_near_duplicates
from tickerloom.llm.phrases import find_frequent_phrases
from tickerloom.llm.quality import fit_quality, score_quality
from tickerloom.llm.repeats import remove_repeated_passages
from tickerloom.llm.sharding import assign_shards, rendezvous_shard
from tickerloom.llm.toxicity import fit_toxicity, score_toxicity
from tickerloom.llm.training import is_held_out
from tickerloom.llm.urls import ALLOW, BLOCK, filter_urls
from tickerloom.llm.whitening import identity_error, whiten
from tickerloom.workspace import materialize

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
SOURCE_WEIGHTS = (1, 2, 3)
SHARD_WEIGHTS = (1,) * 8
MIN_REPEAT_WORDS = 35
GOOD_FROM, TOXIC_FROM = 0.5, 0.7
PHRASE_MIN_COUNT, PHRASES_PER_LANGUAGE = 100, 2000
NUM_COMPONENTS = 32
# Embeddings are whitened in fixed point, using this scale (steps per unit) and offset.
GRID_STEPS, GRID_OFFSET = 64, 1_000_000


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(table_path(sf_dir, name))


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the classifier training labels, excluding the held-out set."""
    return read_table(spark, sf_dir, "labels").filter(~is_held_out(F.col("doc_id")))


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: Column
) -> DataFrame:
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        *extra_cols,
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality, using a classifier trained without the held-out labels."""
    docs = _read_texts(spark, sf_dir)
    model = fit_quality(docs, read_training_labels(spark, sf_dir))
    return _select_predictions(score_quality(docs, model), GOOD_FROM)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the held-out labels."""
    docs = _read_texts(spark, sf_dir)
    model = fit_toxicity(docs, read_training_labels(spark, sf_dir))
    return _select_predictions(
        score_toxicity(docs, model), TOXIC_FROM, F.size("passages").alias("n_passages")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the closest matching item."""
    with_leaks = find_leaks(
        _read_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    closest = F.get("leaks", 0)
    return with_leaks.select(
        "doc_id",
        "contaminated",
        F.size("leaks").alias("n_items"),
        closest["item_id"].alias("closest_item"),
        closest["edits"].alias("edits"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return find_near_duplicates(_read_texts(spark, sf_dir)).drop("text")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule in ``URL_RULES`` that matches its URL."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.range(1).select(
        F.inline(rules_array).alias("host", "path", "verdict")
    )
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return filter_urls(pages, rules).drop("url")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled from each document when source weights cycle through 1, 2, 3."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), keep_text=False
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    return find_exact_duplicates(_read_texts(spark, sf_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.sha2("text", 256).alias("text_sha256"),
    )


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after adding a ninth."""
    docs = _read_texts(spark, sf_dir)
    text_bytes = text_or_empty(docs, "text").cast("binary")
    entries = docs.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = rendezvous_shard(F.col("doc_id"), (*SHARD_WEIGHTS, 1))
    return assign_shards(entries, SHARD_WEIGHTS).withColumn(
        "grown_shard", shard_after_resize
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in repeated passages of 35+ words, and hash the remaining text."""
    return remove_repeated_passages(
        _read_texts(spark, sf_dir), MIN_REPEAT_WORDS
    ).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each language's top 2,000 collocations of 2 to 5 words that occur at least 100 times."""
    phrases = find_frequent_phrases(
        read_table(spark, sf_dir, "documents"), PHRASE_MIN_COUNT
    )
    ranked = top_collocations(score_collocations(phrases), PHRASES_PER_LANGUAGE)
    count_exprs = ("count AS a", "left_count AS l", "right_count AS r", "total AS n")
    return ranked.selectExpr("lang", "rank", "phrase", *count_exprs, "score")


def content_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each document against the length, diversity and boilerplate quality rules."""
    docs = _read_texts(spark, sf_dir)
    model = fit_line_model(
        build_line_examples(docs, read_training_labels(spark, sf_dir))
    )
    n_boilerplate_lines = F.size(F.array_remove("boilerplate", False)).alias(
        "n_boilerplate_lines"
    )
    return apply_quality_rules(docs, model).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "content_share",
        n_boilerplate_lines,
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 32 whitened components of each finite embedding, one row per component.

    ``deviation`` is the exact squared distance from the mean times n^2, or null on 64-bit overflow.
    """
    embeddings = read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    df, whitening = whiten(
        to_fixed_point(embeddings, GRID_STEPS, GRID_OFFSET), NUM_COMPONENTS
    )
    df = with_deviation(df, whitening.moments.count, whitening.moments.sums)
    df = materialize(df.select("vec_id", "deviation", "whitened"), "whitened")

    n = F.lit(whitening.moments.count).cast("long")
    explained_variance = F.lit(whitening.explained.tolist()).cast("array<double>")
    return df.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "value")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        explained_variance[F.col("place")].alias("explained"),
        F.lit(identity_error(df)).alias("identity_error"),
    )
