"""Tests for URL filtering, checked against brute-force matching of every rule to every URL."""

import random
from collections import Counter

from tests.llm.corpus import (
    assert_other_columns_preserved,
    collect_row_counts,
    table,
    with_conflicting_columns,
)
from tickerloom.llm.urls import filter_urls

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def test_applies_longest_matching_rule(spark):
    rng = random.Random(1)

    def generate_host_path():
        host = ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/x", "/é"], k=rng.randint(0, 4)))

    rules = [
        (*generate_host_path(), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    host_paths = [generate_host_path() for _ in range(600)] + [("a.b", "/x")] * 300

    def match_rule(host, path):
        matches = [
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches)[2:] if matches else (None, "ask")

    pages_df = table(
        spark,
        [(n, f"http://{host}{path}?q=/x") for n, (host, path) in enumerate(host_paths)],
        PAGES,
    )
    result_df = filter_urls(pages_df, table(spark, rules, RULES), default="ask")
    expected = Counter(
        (n, *host_path, *match_rule(*host_path))
        for n, host_path in enumerate(host_paths)
    )
    assert (
        collect_row_counts(result_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_handles_edge_case_urls_and_rules(spark):
    long_host = "x." * 5000 + "org"
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "HTTP://WWW.Example.ORG/es/A#x": (
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.net#://example.org/es/": ("É.net", "", "net", "block"),
        f"a://{long_host}/\n": (long_host, "/\n", "org/", "allow"),
    }
    rules = [
        ("org", "/", "allow"),
        ("Example.org", "/es/", "block"),
        ("example.org", "/es/", "allow"),
        ("net", None, "block"),
        (None, "/", "block"),
        ("org", "/ES", None),
    ]
    pages_df = with_conflicting_columns(
        table(spark, [(None, url) for url in cases] * 2, PAGES)
    )
    result_df = filter_urls(pages_df, table(spark, rules, RULES))
    assert collect_row_counts(result_df, "url", "host", "path", "rule", "verdict") == {
        (u, *r): 2 for u, r in cases.items()
    }
    assert_other_columns_preserved(result_df, "rule")


def test_handles_empty_pages_or_rules(spark):
    pages_df = table(spark, [(1, "a://b/c")], PAGES)
    rules_df = table(spark, [("b", "/", "block")], RULES)
    assert collect_row_counts(
        filter_urls(pages_df, rules_df.limit(0)), "rule", "verdict"
    ) == {(None, "allow"): 1}
    assert filter_urls(pages_df.limit(0), rules_df).count() == 0
