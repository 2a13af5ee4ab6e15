"""All hosts and addresses here are made up for the tests."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from trendloom.llm.bloom_cascade import (
    build_cascade,
    estimate_cascade_bytes,
    filter_listed_keys,
)
from trendloom.llm.queries import URL_RULES
from trendloom.llm.url_filter import hosts_with_words, apply_url_rules

PAGE_SCHEMA = pa.schema([("url", pa.string())])
HOST_SCHEMA = pa.schema([("host", pa.string())])
RULE_SCHEMA = pa.schema([(name, pa.string()) for name in ("host", "path", "verdict")])
RESULT_COLUMNS = ["host", "path", "rule", "verdict"]


def reference_url_verdict(url, rules, blocklist):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()

    def matches_domain(domain):
        return bool(domain) and f".{host}".endswith(f".{domain.lower()}")

    matching_rules = [
        (
            len(domain + (path_prefix or "")),
            len(domain),
            verdict,
            domain.lower() + (path_prefix or ""),
        )
        for domain, path_prefix, verdict in rules
        if matches_domain(domain)
        and path.startswith(path_prefix or "")
        and verdict in ("allow", "block")
    ]
    fallback = (0, 0, "block" if any(map(matches_domain, blocklist)) else "allow", None)
    *_, verdict, rule = max(matching_rules, default=fallback)
    return url, host, path, rule, verdict


def test_bloom_cascade_is_exact_and_compact(spark):
    all_keys_df = spark.range(200_000).select(F.col("id").alias("key"))
    cascade = build_cascade(all_keys_df.filter("key % 10 = 3"), all_keys_df)
    assert len(cascade) > 3
    assert (
        sum(level.words.nbytes for level in cascade)
        < estimate_cascade_bytes(20_000) / 3
    )
    matched_df = all_keys_df.select(
        F.explode(filter_listed_keys(spark, cascade, F.array("key"))).alias("key")
    )
    assert sorted(matched_df.toArrow()["key"].to_pylist()) == list(
        range(3, 200_000, 10)
    )


@pytest.mark.parametrize("options", [{}, {"broadcast_bytes": 50}])
def test_verdicts_match_brute_force_reference(spark, options):
    rng = random.Random(6)
    rules = [
        *URL_RULES,
        *[
            ("Tie.test", "/a", "allow"),
            ("tie.test", "/a", "block"),
            ("test", "/a/bcd", "allow"),
        ],
        *[
            ("open.bad.test", None, "allow"),
            (None, "/", "block"),
            ("org", "/", "maybe"),
        ],
    ]
    blocklist = ["bad.test", "BAD.test", "deep.er.example.org", None, ""]
    hosts = [
        "net",
        "example.net",
        "A.Example.NET",
        "notexample.net",
        "example.net:80",
        "inter-net",
    ]
    hosts += [
        "x.example.com",
        "É.org",
        "tie.test",
        "a.bad.test",
        "open.bad.test",
        "notbad.test",
    ]
    hosts += [
        "a.deep.er.example.org",
        "er.example.org",
        "",
        ".net",
        "net.",
        "x." * 3000 + "net",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/en/x?y",
        "/de/#z",
        "/fr/é",
        "?/fr/",
        "/a/bcd",
        "/\n",
    ]
    urls = [
        f"{rng.choice(['http', ''])}://{host}{path}" for host in hosts for path in paths
    ]
    urls += [None, "", "example.net/en/", "a?b://c.net/x://y", urls[0]]

    result_df = apply_url_rules(
        corpus.with_conflicting_columns(
            corpus.create_df(spark, zip(urls), PAGE_SCHEMA), *RESULT_COLUMNS
        ),
        corpus.create_df(spark, rules, RULE_SCHEMA),
        corpus.create_df(spark, zip(blocklist), HOST_SCHEMA),
        **options,
    )
    expected = corpus.sort_rows(
        reference_url_verdict(url, rules, blocklist) for url in urls
    )
    assert corpus.collect_sorted_rows(result_df, "url", *RESULT_COLUMNS) == expected
    corpus.assert_passthrough_columns_unchanged(result_df)
    assert "Join" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_host_keywords_match_whole_words_only(spark):
    urls = [
        "http://a.Casino-win.test/",
        "http://occasinos.test/",
        "http://a.test/casino",
        None,
    ]
    matched_df = hosts_with_words(
        corpus.create_df(spark, zip(urls), PAGE_SCHEMA), ["casino"]
    )
    assert corpus.collect_sorted_rows(matched_df, "host") == [("a.casino-win.test",)]


def test_empty_pages_or_rules(spark):
    empty_df = corpus.create_df(spark, [], PAGE_SCHEMA)
    page_df = corpus.create_df(spark, [("x://a.net/",)], PAGE_SCHEMA)
    assert (
        corpus.collect_sorted_rows(
            apply_url_rules(empty_df, corpus.create_df(spark, URL_RULES, RULE_SCHEMA)),
            "rule",
        )
        == []
    )
    result_df = apply_url_rules(page_df, corpus.create_df(spark, [], RULE_SCHEMA))
    assert corpus.collect_sorted_rows(result_df, *RESULT_COLUMNS) == [
        ("a.net", "/", None, "allow")
    ]
