"""Filter documents using heuristic quality rules and line-level boilerplate detection.

A conditional random field (CRF) jointly labels a document's lines from features such as length,
case, symbols and repetition. It models boilerplate as occurring in runs, so a short line is kept
between paragraphs but removed from a menu. Inference takes a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.columns import column, columns_except, text_or_empty
from tickerloom.llm.crf import ChainModel, fit_crf
from tickerloom.llm.lines import COUNT_COLUMNS, compute_line_metrics
from tickerloom.llm.training import sample_training_data
from tickerloom.llm.words import (
    annotate,
    to_list_array,
    pieces,
    prefix_sums,
    sanitize_utf8,
)
from tickerloom.operators.joins import broadcast_if_small
from tickerloom.workspace import materialize

# Maximum number of lines per training sequence.
LINES_PER_SEQUENCE = 32

_METRICS_SCHEMA = ", ".join(f"{name} long" for name in COUNT_COLUMNS)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet to be kept."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def apply_quality_rules(
    docs: DataFrame,
    model: ChainModel,
    rules: QualityRules = QualityRules(),
    *,
    text: str = "text",
) -> DataFrame:
    """Add quality metrics, boilerplate labels and a ``kept`` flag to every row.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` cover the full text.
    - ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
      ``n_repeat_words`` counts words in trigrams that occur at least twice in the text.
    - ``boilerplate`` has one flag per line; it is false for lines without words and on ties.
      ``content`` is the text without flagged lines, and ``content_share`` its share of ``word_chars``.
    - ``base_failed`` flags text that is too short or too repetitive. ``kept`` is true for the
      remaining rows if they meet the minimum content share.

    Null, empty or blank text gets counts and a share of 0. Duplicate rows get identical results.
    Invalid UTF-8 bytes count as replacement characters. Long documents are not chunked, since
    repetition can occur anywhere in them, so memory usage is proportional to document length.
    """

    def score_batch(texts: pa.Array) -> list:
        line_metrics = compute_line_metrics(texts)
        is_boilerplate = model.decode(line_metrics.features, line_metrics.bounds)
        flags = np.zeros(len(line_metrics.has_word), bool)
        flags[line_metrics.has_word] = is_boilerplate
        chars = line_metrics.counts["word_chars"]
        content_share = line_metrics.per_text(chars * ~is_boilerplate) / np.maximum(
            line_metrics.per_text(chars), 1
        )
        counts = (
            line_metrics.per_text(line_metrics.counts[name]) for name in COUNT_COLUMNS
        )
        return [*counts, to_list_array(line_metrics.all_bounds, flags), content_share]

    score_schema = (
        f"{_METRICS_SCHEMA}, boilerplate array<boolean>, content_share double"
    )
    scored_df = annotate(docs, text, score_schema, score_batch)
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    content_lines = F.filter(
        F.split(text_or_empty(scored_df, text), "\n"),
        lambda _, i: ~F.col("boilerplate")[i],
    )
    return scored_df.select(
        *columns_except(scored_df, ["content", "base_failed", "kept"]),
        F.array_join(content_lines, "\n").alias("content"),
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("content_share") >= rules.min_content_share)).alias(
            "kept"
        ),
    )


def fit_line_model(
    examples: DataFrame,
    *,
    max_sequences: int = 8_000,
    ridge: float = 1.0,
    text: str = "text",
    flags: str = "boilerplate",
) -> ChainModel:
    """Train a CRF on texts with per-line boilerplate labels in the ``flags`` column.

    Executors extract feature sequences. Up to ``max_sequences`` are sampled by hash to fit the
    model on the driver. Rows without a label for every line are skipped, and sequences are
    deduplicated. With no examples, the model classifies every line as content.
    """
    labelled_df = examples.select(
        text_or_empty(examples, text).alias("text"),
        column(examples, flags).alias("flags"),
    )
    line_count = F.array_size(F.split("text", "\n"))
    labelled_df = labelled_df.filter(
        (F.array_size("flags") == line_count) & F.forall("flags", F.isnotnull)
    )
    sequences = labelled_df.mapInArrow(
        _build_sequences, "features array<double>, labels array<boolean>"
    )
    hashed_df = materialize(
        sequences.withColumn("key", F.xxhash64("features", "labels")), "sequences"
    )
    sampled_keys = F.broadcast(
        hashed_df.select("key").distinct().orderBy("key").limit(max_sequences)
    )
    training_table = (
        hashed_df.join(sampled_keys, "key")
        .dropDuplicates(["key"])
        .toArrow()
        .sort_by("key")
    )

    n_features = compute_line_metrics(pa.array([""])).features.shape[1]
    return fit_crf(
        pc.list_flatten(training_table["features"]).to_numpy().reshape(-1, n_features),
        pc.list_flatten(training_table["labels"]).to_numpy(),
        prefix_sums(pc.list_value_length(training_table["labels"]).to_numpy()),
        ridge,
    )


def build_line_examples(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    min_texts: int = 3,
    max_rows: int = 5_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Derive line-level training examples for ``fit_line_model`` from document-level labels.

    Samples up to ``max_rows`` labelled documents; see ``sample_training_data``. A line is boilerplate
    if its document is labelled 0 (low quality) or it occurs in at least ``min_texts`` unrelated examples.
    """
    sample_df = sample_training_data(docs, labels, label, max_rows, doc_id, text)
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    lines = sample_df.select(
        "family", "label", F.posexplode(line_hashes).alias("place", "line")
    )
    doc_frequencies = lines.groupBy("line").agg(
        F.count_distinct("family").alias("texts")
    )
    frequent_lines = broadcast_if_small(
        doc_frequencies.filter(F.col("texts") >= min_texts)
    )
    is_boilerplate = ((F.col("label") == 0) | F.col("texts").isNotNull()).alias("flag")
    flags_df = (
        lines.join(frequent_lines, "line", "left")
        .groupBy("family", "label")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", is_boilerplate)))[
                "flag"
            ].alias("boilerplate")
        )
    )
    return sample_df.join(flags_df, ["family", "label"]).select("text", "boilerplate")


def _build_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split labelled texts into line sequences, with one row of features and labels per sequence."""
    for batch in batches:
        texts = sanitize_utf8(batch["text"])
        for chunk in pieces(texts):
            line_metrics = compute_line_metrics(texts[chunk])
            labels = batch["flags"][chunk].flatten().filter(line_metrics.has_word)
            positions = np.arange(len(labels)) - np.repeat(
                line_metrics.bounds[:-1], np.diff(line_metrics.bounds)
            )
            offsets = np.append(
                np.flatnonzero(positions % LINES_PER_SEQUENCE == 0), len(labels)
            )
            features = to_list_array(
                offsets * line_metrics.features.shape[1], line_metrics.features.ravel()
            )
            yield pa.record_batch(
                [features, to_list_array(offsets, labels)], ["features", "labels"]
            )
