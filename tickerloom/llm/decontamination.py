"""Detect benchmark contamination: documents with an exact or fuzzy match of a benchmark item.

The benchmark is indexed for ``edit_search`` and sent to the tasks, which search every window of
every document, so the corpus is scanned but never shuffled or materialized. A benchmark over the
index size limit is split into shards. Each shard needs one scan of the texts; only hits are stored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.columns import column, columns_except, text_or_empty
from tickerloom.llm.edit_search import ItemIndex
from tickerloom.llm.words import (
    TokenizedTexts,
    annotate,
    to_list_array,
    split_normalized_words,
    sanitize_utf8,
)
from tickerloom.operators.joins import broadcast_if_small
from tickerloom.workspace import materialize

_ITEM_BYTES = 50
# Scripts written without spaces. In UTF-8, their characters have a lead byte of 0xE0 or higher.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_MIN_UNSPACED_LEAD_BYTE = 0xE0


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    edit_rate: float = 0.2,
    recall: float = 0.99,
    index_bytes: int = 4 << 20,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add a ``leaks`` array of benchmark matches and a ``contaminated`` flag to every row.

    A leak is a passage that can be turned into a benchmark item by inserting, deleting or replacing
    at most ``edit_rate`` of the item's words. Case and punctuation are ignored, and in scripts without
    spaces each character is a word. Each leak has the minimum number of ``edits``, the ``item_id``,
    and the passage's ``end`` offset in words. Leaks are sorted by ascending edit distance.

    Every reported leak is verified, and exact matches are always found. ``recall`` is the fraction
    found among matches with the maximum number of edits, scattered or contiguous. Items can have any
    length: those too short to allow an edit must match exactly, and only those without words never
    match. Duplicate items are reported once, null or empty documents are not contaminated, and
    duplicate rows get the same result. Memory use for a very long text is proportional to its length.
    Each index shard holds about ``index_bytes`` of items.
    """
    if not 0 <= edit_rate < 0.5:
        raise ValueError(f"edit_rate must be from 0 to below a half, not {edit_rate}")
    items = benchmark.select(
        column(benchmark, item_id).alias("item_id"),
        text_or_empty(benchmark, item_text).alias("text"),
    ).distinct()
    items = materialize(items, "items")
    total_bytes = items.agg(F.sum(F.octet_length("text") + _ITEM_BYTES)).first()[0] or 0
    n_shards = max(math.ceil(total_bytes / index_bytes), 1)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    searchers = (
        _build_searcher(items.filter(shard_id == i), edit_rate, recall)
        for i in range(n_shards)
    )

    id_type = items.schema["item_id"].dataType.simpleString()
    leaks_schema = f"leaks array<struct<edits: long, item_id: {id_type}, end: long>>"
    if n_shards == 1:
        annotated = annotate(docs, text, leaks_schema, next(searchers))
    else:
        annotated = _search_index_shards(docs, text, leaks_schema, searchers)
    return annotated.select(
        *columns_except(annotated, ["leaks", "contaminated"]),
        F.sort_array("leaks").alias("leaks"),
        (F.size("leaks") > 0).alias("contaminated"),
    )


def _search_index_shards(
    docs: DataFrame, text: str, leaks_schema: str, searchers: Iterable[Callable]
) -> DataFrame:
    """Materialize each shard's hits, with one index in memory at a time, and join on text digest."""

    def hash_text(df: DataFrame, name: str) -> Column:
        return F.sha2(text_or_empty(df, name), 256)

    def search_shard(searcher: Callable) -> DataFrame:
        annotated = annotate(
            docs.select(text_or_empty(docs, text).alias("text")),
            "text",
            leaks_schema,
            searcher,
        )
        contaminated = annotated.filter(F.size("leaks") > 0).withColumn(
            "digest", hash_text(annotated, "text")
        )
        return materialize(contaminated.drop("text").distinct(), "hits")

    hits_by_digest = reduce(DataFrame.union, map(search_shard, searchers)).groupBy(
        "digest"
    )
    leaks = broadcast_if_small(
        hits_by_digest.agg(F.flatten(F.collect_list("leaks")).alias("leaks"))
    )
    return docs.join(leaks, hash_text(docs, text) == leaks["digest"], "left").select(
        *columns_except(docs, ["leaks"]),
        F.coalesce(leaks["leaks"], F.array()).alias("leaks"),
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    data = pa.concat_arrays([texts]).buffers()[2]
    if data and np.frombuffer(data, np.uint8).max(initial=0) >= _MIN_UNSPACED_LEAD_BYTE:
        texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    return split_normalized_words(texts)


def _build_searcher(shard: DataFrame, edit_rate: float, recall: float) -> Callable:
    """Index a shard of items and return a function that finds the leaks in a batch of texts."""
    items = shard.toArrow().sort_by("text")
    words = _tokenize(sanitize_utf8(items["text"].combine_chunks()))
    index = ItemIndex.build(
        np.split(words.hashes(), words.bounds[1:-1]), edit_rate, recall
    )
    ids = items["item_id"].combine_chunks()

    def search(texts: pa.Array) -> list[pa.Array]:
        matches = np.array(index.search(_tokenize(texts)), np.int64).reshape(-1, 4)
        text_indices, item_indices, edits, ends = np.ascontiguousarray(matches.T)
        leaks = pa.StructArray.from_arrays(
            [edits, ids.take(item_indices), ends], ["edits", "item_id", "end"]
        )
        return [
            to_list_array(
                np.searchsorted(text_indices, np.arange(len(texts) + 1)), leaks
            )
        ]

    return search
