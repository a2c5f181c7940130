"""Tests for URL rules and blocklist filtering. All URLs are synthetic."""

import posixpath
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from stocklane.llm.url_filter import (
    ALLOW,
    BLOCK,
    BlockedBloomFilter,
    UrlRule,
    canonical_url,
    classify_urls,
)
from tests.llm.corpus import get_physical_plan

RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
]


def create_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    long_path = "/" + "x" * 200_000
    expected = {
        "https://Blog.EXAMPLE.com/en/1?x#y": (
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?to=http://example.com/en/": (
            "example.com",
            "",
            None,
            ALLOW,
        ),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, ALLOW),
        "x://É.org/a\nb#c": ("É.org", "/a\nb", None, ALLOW),
        "https://www.example.org/bad/?utm_source=x": (
            "www.example.org",
            "/bad/",
            None,
            BLOCK,
        ),
        f"http://example.org{long_path}": ("example.org", long_path, None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist_df = create_urls_df(
        spark,
        [
            "http://example.org/bad",
            "ftp://example.org/bad#a",
            "http://notexample.com/en/",
            None,
            "",
        ],
    )
    pages_df = create_urls_df(spark, [*expected] * 2).withColumns(
        dict.fromkeys(["host", "listed", "canonical", "row"], F.lit(1))
    )
    rows = classify_urls(pages_df, blocklist_df, RULES).collect()
    assert Counter(
        (r.url, (r.host, r.path, r.rule, r.verdict)) for r in rows
    ) == Counter([*expected.items()] * 2)
    assert {(row.canonical, row.row) for row in rows} == {(1, 1)}


def test_equivalent_urls_share_canonical_form(spark):
    equivalent_urls = [
        "http://example.org/a?x=1&y=2",
        "HTTPS://me@WWW.Example.org.:443//a/index.html?y=2&gclid=7&x=1#top",
    ]
    distinct_urls = [
        "http://example.org/A?x=1&y=2",
        "http://example.org:8080/a?x=1&y=2",
        "http://example.org/a?x=1",
    ]
    canonical_urls = [
        url
        for (url,) in create_urls_df(spark, equivalent_urls + distinct_urls)
        .select(canonical_url(F.col("url")))
        .collect()
    ]
    assert (
        canonical_urls[:2] == ["example.org/a?x=1&y=2"] * 2
        and len(set(canonical_urls)) == 4
    )


def test_percent_encoding_and_dot_segments_do_not_bypass_blocklist(spark):
    blocklist_df = create_urls_df(
        spark, ["http://example.org/~bad/caf%C3%A9%2Fbar?q=a%20b\r\n"]
    )
    expected = {
        "/%7E%62ad/café%2fbar?%71=a b": True,
        "/../good/./more/../../~bad/caf%c3%a9%2Fbar/.?q=a%20b": True,
        "/good/%2e%2E/~bad/café%2Fbar/x/../index.html?utm%5Fsource=x&q=a b": True,
        "/x" * 20_000 + "/.." * 20_000 + "/~bad/café%2Fbar?q=a b": True,
        "/~bad/café/bar?q=a b": False,
        "/~bad/caf%E9%2Fbar?q=a b": False,
        "/%257Ebad/café%2Fbar?q=a b": False,
        "/good/.../~bad/café%2Fbar?q=a b": False,
        "/~bad/café%2Fbar/..?q=a b": False,
        "/%/%z/%4?%": False,
    }
    rows = classify_urls(
        create_urls_df(spark, [f"http://example.org{suffix}" for suffix in expected]),
        blocklist_df,
    ).collect()
    assert {
        row.url.removeprefix("http://example.org"): row.listed for row in rows
    } == expected


def test_dot_segment_resolution_matches_posix_normpath(spark):
    paths = [
        "/" + "/".join(["root", *segments])
        for segments in product(["a", ".b", "", ".", ".."], repeat=5)
    ]
    rows = (
        create_urls_df(spark, [f"http://h{path}" for path in paths])
        .select(canonical_url(F.col("url")))
        .collect()
    )
    assert [url for (url,) in rows] == [
        "h" + posixpath.normpath(path).rstrip("/") for path in paths
    ]


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_bloom_filter_false_positives_are_not_blocked(spark, max_blocks):
    pages_df = spark.range(5000).selectExpr(
        "id", "concat('http://example.org/', id) AS url"
    )
    classified_df = classify_urls(
        pages_df, pages_df.filter("id < 1000"), max_blocks=max_blocks
    )
    assert dict(
        classified_df.groupBy("verdict").agg(F.count_if(F.col("id") < 1000)).collect()
    ) == {BLOCK: 1000, ALLOW: 0}
    assert classified_df.filter("listed").count() == 1000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(50_000).selectExpr(
        "string(id) AS value", "id < 3200 AS is_member"
    )
    probed_df = BlockedBloomFilter(values_df.filter("is_member"), n_blocks=100).probe(
        values_df, F.col("value"), "passes"
    )
    pass_rates = dict(
        probed_df.groupBy("is_member").agg(F.avg(F.col("passes").cast("int"))).collect()
    )
    assert pass_rates[True] == 1 and pass_rates[False] < 0.005


def test_handles_empty_tables_and_plan_has_no_python_udfs(spark):
    pages_df = spark.range(3).selectExpr("concat('http://example.org/', id) AS url")
    assert {
        row.verdict for row in classify_urls(pages_df, pages_df.limit(0)).collect()
    } == {ALLOW}
    assert classify_urls(pages_df.limit(0), pages_df, RULES).collect() == []
    plan = get_physical_plan(classify_urls(pages_df, pages_df, RULES))
    assert "ShuffledHashJoin" in plan and "Python" not in plan and "Arrow" not in plan
