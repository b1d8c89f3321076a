"""Tests for the Bloom filter cascade and the URL rule lookup using it. All URLs are synthetic."""

import re

import pytest
from pyspark.sql.functions import col, sequence

from depotkit.llm import queries
from depotkit.llm.bloom_cascade import (
    build_cascade,
    cascade_contains,
    filter_keys_by_membership,
)
from depotkit.llm.url_filter import apply_url_rules, build_rule_table
from depotkit.specifications import load_specification
from tests.llm.support import (
    assert_extra_columns_kept,
    run_corpus_sql,
    get_physical_plan,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values


def keys(spark, *range_args):
    return spark.range(*range_args).select(col("id").cast("string").alias("key"))


def test_cascade_eliminates_first_level_false_positives(spark):
    universe = keys(spark, 30_000)
    levels = build_cascade(
        keys(spark, 0, 40_000, 7), universe.union(universe), first_probes=2
    )
    assert len(levels) >= 3
    assert universe.where(levels[0].may_hold(col("key"))).count() > 8_000
    matched_keys = values(universe.where(cascade_contains(levels, col("key"))), "key")
    assert sorted(map(int, matched_keys)) == list(range(0, 30_000, 7))


def test_large_key_set_is_split_across_cascades(spark):
    df = spark.range(1_000).select("id", sequence("id", col("id") + 5).alias("keys"))
    df = df.withColumn("keys", col("keys").cast("array<string>"))
    filtered_df = filter_keys_by_membership(
        df, "keys", keys(spark, 0, 2_000, 5), cascade_bytes=400
    )
    expected = [
        (n, [str(key) for key in range(n, n + 6) if key % 5 == 0]) for n in range(1_000)
    ]
    assert values(filtered_df) == expected


def test_longest_matching_rule_takes_precedence(spark):
    rules = build_rule_table(
        spark,
        allow=["org/", "Example.org/es/ok", "tie.net/", "casino.com"],
        block=["example.org/es/", "tie.net/", "example.org/es/"],
    )
    expected = [
        (
            "https://EXAMPLE.org/es/1?x#y",
            "example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://a.example.org/es/okay",
            "a.example.org",
            "/es/okay",
            "example.org/es/ok",
            "allow",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://tie.net/", "tie.net", "/", "tie.net/", "block"),
        ("http://tie.net/", "tie.net", "/", "tie.net/", "block"),
        ("http://big-casino.net/", "big-casino.net", "/", None, "block"),
        ("http://casino.com", "casino.com", "", "casino.com", "allow"),
        ("http://casinos.net#casino", "casinos.net", "", None, "allow"),
        ("a://É.Org/b://c", "É.org", "/b://c", "org/", "allow"),
        (f"http://org/{'x' * 100_000}", "org", f"/{'x' * 100_000}", "org/", "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame(
        [(row[0], 1) for row in expected], "url string, verdict int"
    )
    result_df = apply_url_rules(with_clashing_columns(pages), rules)
    rows = result_df.collect()
    assert_same_rows(
        [(r.url, r.host, r.path, r.rule, r.verdict) for r in rows], expected
    )
    assert_extra_columns_kept(rows)
    assert not re.search("Join|Exchange|Python|Arrow", get_physical_plan(result_df))


def test_handles_empty_rules_and_empty_pages(spark):
    pages = spark.createDataFrame([("http://casino.org/",)], "url string")
    assert values(
        apply_url_rules(pages, build_rule_table(spark), blocked_words=()), "verdict"
    ) == ["allow"]
    assert (
        apply_url_rules(
            pages.limit(0), build_rule_table(spark, block=["org"])
        ).collect()
        == []
    )


def test_unknown_verdict_raises(spark):
    rules = spark.createDataFrame([("org/", "maybe")], "rule string, verdict string")
    with pytest.raises(Exception, match="allow or block, not maybe"):
        apply_url_rules(spark.createDataFrame([], "url string"), rules)


def test_query_matches_sql_specification(spark, large):
    expected = run_corpus_sql(large, "pages", load_specification("url_verdicts"))
    assert_same_rows(queries.url_verdicts(spark, large).collect(), expected)
