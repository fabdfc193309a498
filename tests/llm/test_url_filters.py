"""Test URL filtering and the Bloom filter cascade against brute-force results."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from rookhouse.llm.bloom_cascade import build_cascade
from rookhouse.llm.jobs import URL_RULES
from rookhouse.llm.url_filters import apply_url_rules
from tests.llm.builders import get_physical_plan, with_conflicting_columns


def judged(spark, rows, rules, **options):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id BIGINT, url STRING")
    )
    return apply_url_rules(
        pages_df,
        spark.createDataFrame(rules, "host STRING, path STRING, verdict STRING"),
        **options,
    )


def test_applies_url_rules_to_edge_cases_without_shuffle(spark):
    # Synthetic test URLs.
    cases = {
        "https://WWW.Example.COM/en/A?x=/es/#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "://net/fr/x://com/": ("net", "/fr/x://com/", "net/fr/", "block"),
        "x://É\n.net/es/\n": ("É\n.net", "/es/\n", "net/es/", "block"),
        "x://"
        + "a." * 20_000
        + "net/es/": ("a." * 20_000 + "net", "/es/", "net/es/", "block"),
        "file:///en/": ("", "/en/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), *enumerate(cases), (None, None)]
    result_df = judged(spark, rows, URL_RULES)
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (page_id, *cases[url]) for page_id, url in rows
    )
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)


def test_random_rules_match_brute_force(spark):
    rng = random.Random(12)

    def generate_host_and_path(max_parts):
        labels, segments = (
            rng.choices(["a", "b", "c", "dd", "e"], k=rng.randint(min_parts, max_parts))
            for min_parts in (2, 0)
        )
        return ".".join(labels), "/" + "/".join(segments)

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = [generate_host_and_path(4) for _ in range(2000)]

    def find_expected_match(host, path):
        matches = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches)[:1:-1] if matches else (None, "block")

    rows = [
        (page_id, f"http://{host}{path}") for page_id, (host, path) in enumerate(urls)
    ]
    actual = sorted(judged(spark, rows, rules, default="block").collect())
    assert [(row.rule, row.verdict) for row in actual] == [
        find_expected_match(*url) for url in urls
    ]


def test_bloom_cascade_eliminates_false_positives(spark):
    universe_df = spark.range(100_000).selectExpr("concat('key ', id) AS key", "id")
    cascade = build_cascade(universe_df.filter("id % 10 = 0"), universe_df)
    keys = pa.array([f"key {i}" for i in range(100_000)])
    assert cascade.contains(keys).tolist() == [i % 10 == 0 for i in range(100_000)]
    assert len(cascade.levels) >= 3
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * 10_000
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(universe_df, universe_df, max_bytes=100)


def test_empty_rules_allow_urls_and_malformed_rules_raise(spark):
    assert [row.verdict for row in judged(spark, [(1, "http://a/")], []).collect()] == [
        "allow"
    ]
    for rule in [("a", "no-slash", "block"), (None, "/", "block"), ("a", "/", "maybe")]:
        with pytest.raises(PySparkException, match="Not a valid URL rule"):
            judged(spark, [], [rule])
