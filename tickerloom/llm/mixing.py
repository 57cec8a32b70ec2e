"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Among all document sampling rates that give each source its target word count, entropy balancing
picks those closest to a uniform rate of 1 in Kullback-Leibler divergence. They have the form
``min(max_copies, exp(tilt * size))`` with one tilt per source, and the tilts minimise the convex dual
of that problem. Since the divergence is summed over documents, long ones are affected most: they are
dropped first when a source is downsampled, and repeated first when it is upsampled.

The Newton iterations run as Spark aggregations over a histogram of sizes, so skewed sources are
aggregated map-side and the sources table is never collected to the driver. Texts are never shuffled
unless the sources table is too large for Spark to broadcast. Only DataFrame functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.columns import (
    column,
    columns_except,
    text_or_empty,
    hash_to_uniform,
    word_count,
)
from tickerloom.llm.sweeps import with_running_total
from tickerloom.operators.joins import broadcast_if_small
from tickerloom.operators.ordering import sort_into_slices
from tickerloom.workspace import materialize

MAX_NEWTON_STEPS = 100
_ADDED_COLUMNS = ("size", "source_size", "target", "rate", "copies")


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(column(docs, source).alias("source")).distinct()
    sources = sources.withColumns(
        {"unnamed": F.col("source").isNull(), "one": F.lit(1)}
    )
    ranked = with_running_total(
        sort_into_slices(sources, ["unnamed", "source"]), "one", "rank"
    )
    weight = F.lit([float(value) for value in weights])[
        (F.col("rank") - 1) % len(weights)
    ]
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    tolerance: float = 1e-5,
    seed: int = 0,
    keep_text: bool = True,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    The word budget is ``share`` times the word count of ``docs``, allocated by ``weights`` (columns
    ``source`` and ``weight``). Each target is capped at ``max_copies`` times its source's size, and the
    excess is redistributed by weight. Adds the document's ``size`` in words, its source's ``source_size``
    and ``target``, its sampling ``rate``, and ``copies``, which is that rate rounded down or up.

    The rates meet each target within the relative ``tolerance``, and the copies within half of
    one document. Null is treated as its own source. Sources without a positive weight get no words,
    and null or empty texts get no copies. Duplicate rows are all counted and get the same number of
    copies, so they are rounded as one document. The result is deterministic for a given ``seed``.

    With ``keep_text=False`` the text column is dropped, so it is scanned once instead of twice.
    """
    if max_copies < 1 or share < 0:
        raise ValueError(
            "max_copies must be at least 1, and share must not be negative"
        )
    key = F.struct(column(docs, source).alias("source"))
    size = word_count(text_or_empty(docs, text))
    uniform_draw = hash_to_uniform(
        F.lit(seed), column(docs, doc_id), F.xxhash64(text_or_empty(docs, text))
    )
    metadata = F.struct(
        key.alias("key"), size.alias("size"), uniform_draw.alias("draw")
    )

    # Alias the metadata struct to a column that is overwritten anyway, to avoid name collisions.
    dropped_cols = _ADDED_COLUMNS if keep_text else (*_ADDED_COLUMNS, text)
    rows = docs.select(*columns_except(docs, dropped_cols), metadata.alias("size"))
    materialized = materialize(rows.select("size") if keep_text else rows, "sizes")
    rows = rows if keep_text else materialized
    doc_sizes = materialized.select("size.*")
    histogram = doc_sizes.groupBy("key", "size").agg(F.sum("size").alias("words"))
    histogram = materialize(histogram, "histogram")
    plan = _allocate_word_targets(histogram, weights, share, max_copies)
    plan = _solve_tilts(histogram, plan, max_copies, tolerance)
    plan = _compute_rounding_cutoffs(doc_sizes, plan, max_copies)

    plan = plan.select(F.struct("*").alias("target"))
    rows = rows.join(plan, F.col("size.key") == F.col("target.key"))
    doc_metadata = F.col("size")
    source_plan = F.col("target")
    rate = _sampling_rate(doc_metadata["size"], source_plan, max_copies)
    priority = _pareto_priority(rate, doc_metadata["draw"])
    should_round_up = (priority <= source_plan["cut"]) | (
        priority == source_plan["filler"]
    )
    return rows.select(
        *columns_except(rows, _ADDED_COLUMNS),
        doc_metadata["size"].alias("size"),
        source_plan["source_size"].alias("source_size"),
        source_plan["target"].alias("target"),
        rate.alias("rate"),
        (F.floor(rate) + F.when(should_round_up, 1).otherwise(0))
        .cast("int")
        .alias("copies"),
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    copy_indices = F.slice(F.sequence(F.lit(0), F.col("copies")), 1, F.col("copies"))
    return mixed_docs.select(
        *columns_except(mixed_docs, ["copy"]), F.explode(copy_indices).alias("copy")
    )


def _allocate_word_targets(
    histogram: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by weight, iteratively redistributing the excess from capped sources."""
    sources = histogram.groupBy("key").agg(
        F.sum("words").alias("source_size"),
        F.sum(F.col("words") * F.col("size").cast("double")).alias("squares"),
    )
    source_weights = weights.groupBy(F.struct("source").alias("key")).agg(
        F.max("weight").alias("weight")
    )
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = materialize(
        sources.join(source_weights, "key", "left").withColumn("weight", weight),
        "sources",
    )

    max_target = F.col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_target
        total, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_target)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_estimate = (
            (share * total - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight * (1 + 1e-12):
            break
        words_per_weight = next_estimate
    target = F.least(F.col("weight") * words_per_weight, max_target.cast("double"))
    return sources.select("key", "source_size", "squares", target.alias("target"))


def _sampling_rate(size: Column, plan: Column, max_copies: int) -> Column:
    return (
        F.when((size == 0) | (plan["target"] == 0), 0.0)
        .when(plan["target"] >= plan["source_size"] * max_copies, float(max_copies))
        .otherwise(F.least(F.exp(plan["tilt"] * size), F.lit(float(max_copies))))
    )


def _solve_tilts(
    histogram: DataFrame, plan: DataFrame, max_copies: int, tolerance: float
) -> DataFrame:
    """Solve for the ``tilt`` of all sources at once using Newton's method.

    The dual's gradient is a source's expected word count minus its target, and its Hessian is diagonal.
    Steps are taken on the log of the word count, which is nearly linear in the tilt. The ``max_copies``
    cap makes it non-smooth, so a step that leaves the root's bracket falls back to bisection.
    Tilts are stored in single precision so that summation order does not affect them.
    """
    log_ratio = F.coalesce(F.log(F.try_divide("target", "source_size")), F.lit(0.0))
    initial_tilt = F.coalesce(
        F.try_divide(log_ratio * F.col("source_size"), "squares"), F.lit(0.0)
    )
    plan = plan.select(
        "key",
        "source_size",
        "target",
        initial_tilt.cast("float").alias("tilt"),
        F.least(log_ratio, F.lit(0.0)).alias("low"),
        F.lit(math.log(max_copies)).alias("high"),
    )
    state_cols, tilt = plan.columns, F.col("tilt")
    rate = _sampling_rate(
        F.col("size"), F.struct("source_size", "target", "tilt"), max_copies
    )
    residual = F.coalesce(F.log(F.try_divide("tilted", "target")), F.lit(-math.inf))
    has_converged = (F.col("target") == 0) | (F.abs(residual) <= tolerance)
    low = F.when(residual < 0, tilt).otherwise(F.col("low"))
    high = F.when(residual > 0, tilt).otherwise(F.col("high"))
    newton_tilt = tilt - F.try_divide(residual * F.col("tilted"), "curvature")
    bracketed_tilt = F.when(
        (low < newton_tilt) & (newton_tilt < high), newton_tilt
    ).otherwise((low + high) / 2)
    next_tilt = F.when(has_converged, tilt).otherwise(bracketed_tilt.cast("float"))

    for _ in range(MAX_NEWTON_STEPS):
        sums = (
            histogram.join(plan, "key")
            .groupBy(*state_cols)
            .agg(
                F.sum(F.col("words") * rate).alias("tilted"),
                F.sum(
                    F.when(rate < max_copies, F.col("words") * rate * F.col("size"))
                ).alias("curvature"),
            )
        )
        updated_plan = sums.withColumns(
            {"tilt": next_tilt, "low": low, "high": high, "moving": next_tilt != tilt}
        )
        updated_plan = materialize(updated_plan.select(*state_cols, "moving"), "tilts")
        plan = updated_plan.drop("moving")
        if updated_plan.filter("moving").isEmpty():
            return plan.drop("low", "high")
    raise RuntimeError(f"the tilts did not settle in {MAX_NEWTON_STEPS} steps")


def _pareto_priority(rate: Column, uniform_draw: Column) -> Column:
    """Return the Pareto sampling priority for an extra copy, or null if the rate is an integer."""
    fraction = rate - F.floor(rate)
    return F.log(uniform_draw / (1 - uniform_draw)) - F.log(fraction / (1 - fraction))


def _compute_rounding_cutoffs(
    doc_sizes: DataFrame, plan: DataFrame, max_copies: int
) -> DataFrame:
    """Determine which sampling rates to round up for each source.

    Documents get an extra copy in priority order while they fit in the word budget; ``cut`` is the last
    priority that fits. ``filler`` is the priority of the remaining document that best fills the gap.
    """
    rate = _sampling_rate(
        F.col("size"), F.struct("source_size", "target", "tilt"), max_copies
    )
    doc_rates = doc_sizes.join(plan, "key").withColumn("rate", rate)
    remaining_budget = doc_rates.groupBy("key").agg(
        (F.max("target") - F.sum(F.floor("rate") * F.col("size"))).alias("room")
    )
    candidates = doc_rates.groupBy(
        "key", _pareto_priority(F.col("rate"), F.col("draw")).alias("priority")
    )
    candidates = candidates.agg(F.sum("size").alias("words")).filter(
        F.col("priority").isNotNull()
    )
    candidates = with_running_total(
        sort_into_slices(candidates, ["key", "priority"]), "words", "reached", ["key"]
    )
    candidates = materialize(
        candidates.join(broadcast_if_small(remaining_budget), "key"), "queue"
    )

    within_budget = F.col("reached") <= F.col("room")
    cutoffs = candidates.groupBy("key").agg(
        F.max(F.when(within_budget, F.col("priority"))).alias("cut"),
        (
            F.max("room") - F.max(F.when(within_budget, F.col("reached")).otherwise(0))
        ).alias("gap"),
    )
    rounding_error = F.abs(F.col("words") - F.col("gap"))
    fillers = (
        candidates.join(broadcast_if_small(cutoffs), "key")
        .filter(~within_budget & (rounding_error < F.col("gap")))
        .groupBy("key")
        .agg(F.min(F.struct(rounding_error, "priority"))["priority"].alias("filler"))
    )
    return materialize(
        plan.join(cutoffs.drop("gap"), "key", "left").join(fillers, "key", "left"),
        "mix",
    )
