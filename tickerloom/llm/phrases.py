"""Find frequent phrases in a corpus using dynamic itemset counting (Brin et al., 1997).

The corpus is hash-partitioned into a few shards, which are scanned cyclically, one per step. Single
words are counted from the first step. An n-gram gets a counter as soon as the running counts of both
its (n-1)-grams reach the threshold, without waiting for the end of a pass, so phrases of all lengths
are counted concurrently. A counter stops after covering every shard once, and is then exact.

Counters are stored in a table keyed by phrase text. Counts are aggregated map-side, so a hot key
shuffles only one row per task. The only state sent to tasks is a bounded ``FrequentPhraseTable``.
If the frequent phrases outgrow it, more rare phrases get a counter, but the result is the same.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.columns import column, text_or_empty
from tickerloom.llm.phrase_scan import (
    BLOCK_BYTES,
    FrequentPhraseTable,
    iter_text_blocks,
)
from tickerloom.operators.joins import broadcast_if_small
from tickerloom.workspace import SMALL_ROW_GROUPS, materialize, new_scratch_path

# The language code for "undetermined".
UNDETERMINED_LANGUAGE = "und"
_SLOTS_PER_PHRASE = 16
_MAX_STEPS = 255


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int,
    *,
    max_words: int = 5,
    shards: int = 3,
    timetable_bytes: int = 128 << 20,
    block_bytes: int = BLOCK_BYTES,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return each language's phrases of 1 to ``max_words`` words that occur at least ``min_count`` times.

    Each row has ``lang``, the space-separated ``phrase``, its exact ``count``, and the language's
    word count as ``total``. Only A to Z are lowercased, words are split on ASCII whitespace, and no
    phrase spans a line break or any of ``.,;:!?``. Overlapping occurrences are counted, as are those
    in duplicate rows. Null or empty texts have no words, a null language becomes "und", and no other
    column is read. Very long texts are scanned in overlapping blocks of ``block_bytes``.

    The ``FrequentPhraseTable`` scales with the corpus up to ``timetable_bytes``. It needs about eight
    bytes per frequent phrase to prune well, so raise that limit or ``min_count`` for a very large corpus.
    """
    if (
        min(min_count, max_words, shards, timetable_bytes) < 1
        or max_words * shards > _MAX_STEPS
    ):
        raise ValueError(
            f"sizes must be positive, and max_words * shards at most {_MAX_STEPS}"
        )
    blocks = _write_shards(docs, shards, max_words - 1, block_bytes, text, lang)
    total_words = blocks.agg(F.sum("words")).first()[0] or 0
    phrase_table = FrequentPhraseTable(
        min(_SLOTS_PER_PHRASE * (total_words // min_count + 1), timetable_bytes)
    )

    is_frequent = F.col("count") >= min_count
    can_extend = phrase_length(F.col("phrase").cast("string")) < max_words
    step = 0
    last_step = shards - 1
    active_counters = []
    finished_counters = []
    while step <= last_step:
        earliest = step - shards + 1
        is_finished = F.col("first_step") == earliest
        shard = blocks.filter(F.col("shard") == step % shards)
        partial_counts = reduce(
            DataFrame.union,
            active_counters,
            _tally(shard, phrase_table, max_words, earliest),
        )
        counters = partial_counts.groupBy("lang", "phrase", "first_step").agg(
            F.sum("count").alias("count")
        )
        counters = materialize(counters.filter(is_frequent | ~is_finished), "counters")
        active_counters = [counters.filter(~is_finished)]
        finished_counters.append(counters.filter(is_finished))
        step += 1
        if len(
            slots := _collect_new_slots(
                counters.filter(is_frequent & can_extend), phrase_table
            )
        ):
            phrase_table.since[slots] = step
            last_step = step + shards - 1

    language_totals = broadcast_if_small(
        blocks.groupBy("lang").agg(F.sum("words").alias("total"))
    )
    frequent_phrases = reduce(DataFrame.union, finished_counters).join(
        language_totals, "lang"
    )
    string_cols = (F.col(name).cast("string") for name in ("lang", "phrase"))
    return materialize(
        frequent_phrases.select(*string_cols, "count", "total"), "phrases"
    )


def phrase_length(phrase: Column) -> Column:
    """Return the number of words in a phrase."""
    return F.octet_length(phrase) - F.octet_length(F.replace(phrase, F.lit(" "))) + 1


def _write_shards(
    docs: DataFrame, shards: int, overlap: int, block_bytes: int, text: str, lang: str
) -> DataFrame:
    """Write the texts to Parquet as single-language blocks, partitioned by shard without a shuffle.

    Duplicate texts hash to the same shard, so their phrases become frequent in a single step.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = defaultdict(list)
            for shard, language, doc_text in zip(*batch.to_pydict().values()):
                groups[shard, language].append(doc_text)
            for (shard, language), texts in groups.items():
                for block, num_words in iter_text_blocks(texts, overlap, block_bytes):
                    row = {
                        "lang": language,
                        "block": block,
                        "words": num_words,
                        "shard": shard,
                    }
                    yield pa.RecordBatch.from_pylist([row])

    language = F.coalesce(
        column(docs, lang).cast("string"), F.lit(UNDETERMINED_LANGUAGE)
    )
    blocks = docs.select(
        F.pmod(F.xxhash64(text_or_empty(docs, text)), F.lit(shards)).alias("shard"),
        language.cast("binary").alias("lang"),
        text_or_empty(docs, text).cast("binary").alias("text"),
    ).mapInArrow(build_blocks, "lang binary, block binary, words long, shard long")
    path = new_scratch_path(docs.sparkSession, "shards")
    blocks.write.options(**SMALL_ROW_GROUPS).parquet(path, partitionBy="shard")
    return docs.sparkSession.read.schema(blocks.schema).parquet(path)


def _tally(
    blocks: DataFrame, timetable: FrequentPhraseTable, max_words: int, earliest: int
) -> DataFrame:
    """Return per-block counts of the phrases whose counters started at step ``earliest`` or later."""

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, *block_fields in zip(*batch.columns):
                block_counts = timetable.tally(
                    *(field.as_py() for field in block_fields), max_words, earliest
                )
                for phrases, first_steps, counts in block_counts:
                    columns = [
                        pa.repeat(lang, len(phrases)),
                        phrases,
                        first_steps,
                        counts,
                    ]
                    yield pa.record_batch(
                        columns, ["lang", "phrase", "first_step", "count"]
                    )

    seeded_blocks = blocks.select(
        "lang", "block", "words", F.xxhash64("lang").alias("seed")
    )
    return seeded_blocks.mapInArrow(
        count_phrases, "lang binary, phrase binary, first_step int, count long"
    )


def _collect_new_slots(
    frequent_phrases: DataFrame, timetable: FrequentPhraseTable
) -> np.ndarray:
    """Collect the frequent phrases' unset slots to the driver; the result is bounded by the table size."""

    def find_unset_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            slots = timetable.unset_slots(
                batch["phrase"].to_pylist(), batch["seed"].to_numpy()
            )
            yield pa.record_batch([slots.astype(np.int32)], ["slot"])

    seeded_phrases = frequent_phrases.select(
        "phrase", F.xxhash64("lang").alias("seed")
    ).hint("rebalance")
    return (
        seeded_phrases.mapInArrow(find_unset_slots, "slot int")
        .distinct()
        .toArrow()["slot"]
        .to_numpy()
    )
