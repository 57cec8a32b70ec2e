"""Sample labelled documents for classifier training."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.columns import column, text_or_empty
from tickerloom.llm.words import annotate, split_normalized_words, shingle_hashes
from tickerloom.workspace import materialize

FAMILY_SHINGLE_WORDS = 5


def is_held_out(doc_id: Column) -> Column:
    """Flag a third of the documents as the evaluation set, based on a checksum of the id."""
    return F.coalesce(
        F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False)
    )


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Materialize the ``text`` and ``label`` (0 or 1) of at most ``max_rows`` labelled documents.

    Sampling the ids with the smallest hashes bounds the broadcast size, so the corpus is scanned
    without a shuffle. Rows missing an id or label are skipped, and an id with both labels counts as 1.

    Duplicates and most near-duplicates share their MinHash, the ``family``. One text is kept per
    family and label, so that duplicates are not counted as independent evidence.
    """
    id_labels = labels.select(
        column(labels, doc_id).alias("id"),
        column(labels, label).cast("int").alias("label"),
    )
    sampled_labels = (
        id_labels.filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    texts = docs.select(
        column(docs, doc_id).alias("id"), text_or_empty(docs, text).alias("text")
    )
    labelled = annotate(
        texts.join(F.broadcast(sampled_labels), "id"),
        "text",
        "family long",
        _compute_minhashes,
    )
    deduplicated = labelled.groupBy("family", "label").agg(F.max("text").alias("text"))
    return materialize(deduplicated, "sample")


def _compute_minhashes(texts: pa.Array) -> list[np.ndarray]:
    shingles, offsets = shingle_hashes(
        split_normalized_words(texts), FAMILY_SHINGLE_WORDS
    )
    return [np.minimum.reduceat(shingles, offsets[:-1]).view(np.int64)]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
