"""Rank collocations: phrases whose parts co-occur far more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.phrases import phrase_length
from tickerloom.operators.joins import broadcast_if_small, lookup_join
from tickerloom.operators.ordering import with_row_index
from tickerloom.workspace import materialize

# Scores are fixed-point integers, in thousandths.
SCORE_SCALE = 1000

_KEY_COLUMNS = ["lang", "phrase"]


def score_collocations(phrases: DataFrame, subsumption_percent: int = 100) -> DataFrame:
    """Score the multi-word phrases returned by ``find_frequent_phrases``.

    Each two-way split of a phrase gives a ``left_count`` and a ``right_count``, and the ``score``
    is ``1000 * count * total / (left_count * right_count)``, rounded down in exact arithmetic. The
    lowest-scoring split is used, with ties going to the first. A phrase is dropped if a longer
    frequent phrase contains it and has at least ``subsumption_percent`` of its count.
    """
    candidates = phrases.filter(phrase_length(F.col("phrase")) > 1)
    pruned = materialize(
        _drop_subsumed_phrases(candidates, subsumption_percent), "candidates"
    )

    words = F.split("phrase", " ")
    split_pos = F.col("cut")
    splits = pruned.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1))
    )
    sides = F.array(
        _subphrase(words, 1, split_pos), _subphrase(words, split_pos + 1, F.size(words))
    )
    parts = splits.select("*", F.posexplode(sides).alias("side", "part"))
    part_counts = phrases.select(
        "lang", F.col("phrase").alias("part"), F.col("count").alias("part_count")
    )
    # Salt the join: common words appear in many phrases and skew the join key.
    joined = lookup_join(
        parts, part_counts, ["lang", "part"], spread_by=["phrase"], how="inner"
    )

    def collect_counts(side: int) -> Column:
        side_count = F.when(F.col("side") == side, F.struct("cut", "part_count"))
        return F.sort_array(F.collect_list(side_count))["part_count"]

    min_split_sql = f"""array_min(transform(lefts, (left_count, cut) -> struct(
        (CAST(count AS DECIMAL(38)) * total * {SCORE_SCALE})
            div (CAST(left_count AS DECIMAL(38)) * rights[cut]) AS score,
        cut AS cut, left_count AS left_count, rights[cut] AS right_count)))"""
    return (
        joined.groupBy(*_KEY_COLUMNS, "count", "total")
        .agg(collect_counts(0).alias("lefts"), collect_counts(1).alias("rights"))
        .withColumn("weakest", F.expr(min_split_sql))
        .select(
            *_KEY_COLUMNS,
            "count",
            "total",
            "weakest.left_count",
            "weakest.right_count",
            "weakest.score",
        )
    )


def top_collocations(scored: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` phrases per language, with a 1-based ``rank``.

    Phrases are ordered by descending score, then descending count, then byte order. All phrases are
    numbered in one distributed sort, so no language is bottlenecked on a single task.
    """
    keyed = scored.withColumns(
        {"by_score": -F.col("score"), "by_count": -F.col("count")}
    )
    indexed = with_row_index(
        materialize(keyed, "scored"), ["lang", "by_score", "by_count", "phrase"]
    )
    lang_offsets = broadcast_if_small(
        indexed.groupBy("lang").agg(F.min("position").alias("first"))
    )
    ranked = indexed.join(lang_offsets, "lang").withColumn(
        "rank", F.col("position") - F.col("first") + 1
    )
    return ranked.filter(F.col("rank") <= top_n).select(*scored.columns, "rank")


def _subphrase(words: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _drop_subsumed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop phrases subsumed by a one-word extension; longer extensions are never more frequent."""
    words = F.split("phrase", " ")
    prefix_and_suffix = F.array(
        *(_subphrase(words, start, F.size(words) - 1) for start in (1, 2))
    )
    subphrases = candidates.filter(F.size(words) > 2).withColumn(
        "phrase", F.explode(prefix_and_suffix)
    )
    extension_counts = subphrases.groupBy(*_KEY_COLUMNS).agg(
        F.max("count").alias("longer_count")
    )
    not_subsumed = F.coalesce(
        100 * F.col("longer_count") < percent * F.col("count"), F.lit(True)
    )
    return (
        candidates.join(extension_counts, _KEY_COLUMNS, "left")
        .filter(not_subsumed)
        .drop("longer_count")
    )
