"""URL filtering by allow and block rules, looked up through a Bloom filter cascade.

Each URL is expanded into lookup keys for the few rules that could match it. The cascade is built
over the keys of all URLs, so membership tests are exact. Only Spark SQL functions are used.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    translate,
    when,
)

from depotkit.llm.bloom_cascade import CASCADE_BYTES, filter_keys_by_membership

# Host name keywords that indicate gambling, adult, pharmacy and spam sites.
BLOCKED_HOST_WORDS = tuple(
    "adult bets betting casino pills porn spam viagra xxx".split()
)


def build_rule_table(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Build a (rule, verdict) DataFrame from in-memory allow and block lists."""
    allow_rules, block_rules = (
        _create_string_df(spark, rules, "rule").withColumn("verdict", lit(verdict))
        for verdict, rules in (("allow", allow), ("block", block))
    )
    return allow_rules.union(block_rules)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Iterable[str] = BLOCKED_HOST_WORDS,
    cascade_bytes: int = CASCADE_BYTES,
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule` and `verdict` columns on every row.

    `rules` has (rule, verdict): a host with an optional path, such as "example.org/es/", and
    "allow" or "block". A rule matches its host and all subdomains if its path is a prefix of the
    `url` path. The longest rule wins; ties go to the longer host, then to "block". With no match,
    `rule` is null and the URL is blocked only if a word in its host is in `blocked_words`.

    The host runs from the first "://" to "/", "?" or "#" and is ASCII-lowercased. The path runs
    from there to "?" or "#". Both are empty if `url` is null or has no "://". Duplicate rows get
    the same verdict, rules containing a null are ignored, and an unknown verdict raises an error.
    """
    rules = _parse_rules(rules)
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    keyed_pages = pages.select(
        struct("*").alias("row"), _ascii_lower(host).alias("host"), path.alias("path")
    ).withColumn("keys", concat(_rule_keys(rules), _host_word_keys()))

    blocked_words_df = _create_string_df(pages.sparkSession, blocked_words, "word")
    lookup_keys = rules.select(
        concat("verdict", lit(" "), "host", "path").alias("key")
    ).union(blocked_words_df.select(concat(lit("word "), _ascii_lower(col("word")))))
    lookup_results = filter_keys_by_membership(
        keyed_pages, "keys", lookup_keys, cascade_bytes
    )

    matched_rule_keys = F.filter("keys", lambda key: ~key.startswith("word "))
    fallback_verdict = when(size("keys") > 0, "block").otherwise("allow")
    output_row = (
        col("row")
        .withField("host", col("host"))
        .withField("path", col("path"))
        .withField("rule", col("winner.rule"))
        .withField("verdict", coalesce("winner.verdict", fallback_verdict))
    )
    return (
        lookup_results.withColumn(
            "winner", array_max(transform(matched_rule_keys, _rule_precedence))
        )
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _create_string_df(
    spark: SparkSession, values: Iterable[str], column_name: str
) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values)).cast("array<string>")).alias(column_name)
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_rules(rules: DataFrame) -> DataFrame:
    host = substring_index("rule", "/", 1)
    verdict = col("verdict")
    verdict_error = raise_error(
        concat(lit("a verdict must be allow or block, not "), verdict)
    )
    return rules.dropna(subset=["rule", "verdict"]).select(
        _ascii_lower(host).alias("host"),
        substr("rule", length(host) + 1).alias("path"),
        when(verdict.isin("allow", "block"), verdict)
        .otherwise(verdict_error)
        .alias("verdict"),
    )


def _rule_keys(rules: DataFrame) -> Column:
    """Build candidate keys by truncating the row's `host` and `path` to each distinct rule shape.

    A shape is (verdict, host label count, path length), so the number of shapes is bounded by
    the length of the longest rule rather than by the number of rules.
    """
    label_count = size(split("host", r"\."))
    shape = struct(
        "verdict", label_count.alias("labels"), length("path").alias("length")
    )
    shapes = from_json(
        lit(rules.agg(to_json(collect_set(shape))).first()[0]),
        "array<struct<verdict: string, labels: int, length: int>>",
    )
    return transform(
        F.filter(shapes, lambda shape: shape["length"] <= length("path")),
        lambda shape: concat(
            shape["verdict"],
            lit(" "),
            call_function("substring_index", col("host"), lit("."), -shape["labels"]),
            left("path", shape["length"]),
        ),
    )


def _host_word_keys() -> Column:
    return transform(split("host", "[^a-z]+"), lambda word: concat(lit("word "), word))


def _rule_precedence(key: Column) -> Column:
    """Convert a matched rule key to a sortable struct; the greatest value takes precedence."""
    verdict = substring_index(key, " ", 1)
    rule = substr(key, length(verdict) + 2)
    return struct(
        length(rule).alias("length"),
        length(substring_index(rule, "/", 1)).alias("host_length"),
        verdict.alias("verdict"),
        rule.alias("rule"),
    )
