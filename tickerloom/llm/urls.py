"""Allow or block URLs by nested host and path rules, using a sort-merge range join.

Reversing its labels turns ``blog.example.org`` into ``org.example.blog.``, so a host and all its
subdomains share a key prefix and form an interval in the sort order. These intervals can nest but
never partially overlap. Their endpoints are sorted together with the URLs, and a sweep-line pass
tracks the stack of open intervals. The first pass finds the rule hosts matching each URL, and the
second finds the longest matching rule path for each of those hosts.

Neither the URLs nor the rules are broadcast, and a skewed host is range-partitioned like any other.
Only DataFrame functions are used.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.columns import columns_except, text_or_empty
from tickerloom.llm.sweeps import forward_fill, with_running_total
from tickerloom.operators.ordering import sort_into_slices
from tickerloom.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key with that prefix.
_PREFIX_UPPER_BOUND = b"\xff"


def filter_urls(
    pages: DataFrame, rules: DataFrame, *, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to each row of ``pages``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased, and the path from there to the next ``?`` or ``#``. Both are empty if the URL is null
    or has no ``://``. Duplicate rows get the same verdict.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path, and the longest host plus path wins. Ties
    go to the longer host, and then to ``block``. A null rule path is treated as empty, and rules
    with a null host or verdict are ignored. If no rule matches, ``rule`` is null and the verdict
    is ``default``.
    """
    url_text = text_or_empty(pages, url)
    parsed_pages = pages.select(
        *columns_except(pages, ["host", "path", "rule", "verdict"]),
        _ascii_lower(F.regexp_extract(url_text, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url_text, _HOST_AND_PATH, 2).alias("path"),
    )
    distinct_urls = materialize(parsed_pages.select("host", "path").distinct(), "urls")
    verdicts = materialize(
        _match_longest_rules(distinct_urls, _deduplicate_rules(rules)), "verdicts"
    )
    return parsed_pages.join(verdicts, ["host", "path"], "left").select(
        *columns_except(parsed_pages, []),
        verdicts["rule"],
        F.coalesce(verdicts["verdict"], F.lit(default)).alias("verdict"),
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(host: Column, path: Column) -> Column:
    return F.concat(_host_key(host), F.lit("#"), path)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Keep one verdict per host and path; ``block`` wins because it sorts after ``allow``."""
    valid = rules.filter(F.col("host").isNotNull() & F.col("verdict").isNotNull())
    return valid.groupBy(
        _ascii_lower(F.col("host")).alias("host"),
        text_or_empty(valid, "path").alias("path"),
    ).agg(F.max("verdict").alias("verdict"))


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching rule for each distinct host and path, omitting unmatched URLs."""
    host, path = F.col("host"), F.col("path")
    host_matches = _match_prefixes(
        urls.withColumn("key", _host_key(host)),
        rules.select(_host_key(host).alias("key"), host.alias("entry")).distinct(),
    ).select("host", "path", F.explode("stack").alias("rule_host"))

    rule = F.concat(host, path)
    ranked_rule = F.struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    path_matches = _match_prefixes(
        host_matches.select(
            "host", "path", _path_key(F.col("rule_host"), path).alias("key")
        ),
        rules.select(_path_key(host, path).alias("key"), ranked_rule.alias("entry")),
    )
    best_matches = path_matches.groupBy("host", "path").agg(
        F.max(F.element_at("stack", -1)).alias("best")
    )
    return best_matches.select("host", "path", "best.rule", "best.verdict")


def _match_prefixes(urls: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each URL's ``stack`` of entries whose ``key`` is a prefix of its key, shortest first.

    Unmatched URLs are dropped. An interval's start increments the stack depth and writes its entry
    at that level, and its end decrements the depth. The stack at any URL is therefore the last
    entry written at each level, up to the current depth.
    """
    key = F.col("key").cast("binary")
    starts = prefixes.withColumns({"key": key, "step": F.lit(1)})
    ends = prefixes.select(
        F.concat(key, F.lit(_PREFIX_UPPER_BOUND)).alias("key"), F.lit(-1).alias("step")
    )
    events = starts.unionByName(ends, True).unionByName(
        urls.withColumn("key", key), True
    )
    # Rule events have a null host and nulls sort first, so an interval opens before a URL with the same key.
    slices = sort_into_slices(
        materialize(events, "events"), ["key", "host", "path"]
    ).drop("key")

    endpoints = slices.filter(F.col("step").isNotNull())
    endpoints = materialize(with_running_total(endpoints, "step", "depth"), "depths")
    max_depth = endpoints.agg(F.max("depth")).first()[0] or 1
    levels = {
        f"level_{depth}": F.when(F.col("depth") == depth, F.col("entry"))
        for depth in range(1, max_depth + 1)
    }
    merged = endpoints.withColumns(levels).unionByName(
        slices.filter(F.col("step").isNull()), True
    )
    filled = forward_fill(merged, ["depth", *levels])
    return filled.filter(F.col("step").isNull() & (F.col("depth") > 0)).select(
        "host",
        "path",
        F.slice(F.array(*levels), 1, F.col("depth").cast("int")).alias("stack"),
    )
