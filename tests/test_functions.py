"""Tests for shared column expressions, covering nulls, empty arrays and boundary values."""

import pytest
from pyspark.sql.functions import col, expr, lit, transform
from depotkit.functions.lists import group_entries, concat_distinct, left_join_arrays
from depotkit.functions.names import normalize_name, normalize_phone


def evaluate(spark, expression):
    return spark.range(1).select(expression).first()[0]


def test_left_join_arrays_matches_keys_for_any_array_length(spark):
    lookup_keys = [None, *range(-1, 36)]
    right_arrays = [
        None,
        *[[(2 * n, n) for n in reversed(range(length))] for length in range(18)],
    ]
    right_arrays.append([(None, 0), (4, 1), (None, 2)])
    df = spark.createDataFrame(
        [([(key,) for key in lookup_keys], right) for right in right_arrays],
        "entries array<struct<names: long>>, others array<struct<key: long, value: long>>",
    )
    joined = left_join_arrays("entries", "others", on=("names", "key"), name="other")
    actual = [row[0] for row in df.select(joined["other"]["value"]).collect()]
    assert actual == [
        [None, *map(dict(right or []).get, lookup_keys[1:])] for right in right_arrays
    ]


def test_entries_with_null_keys_form_one_group(spark):
    df = spark.createDataFrame(
        [([(2, "b"), (None, "y"), (1, "c"), (2, "a"), (None, "x")],), ([],), (None,)],
        "entries array<struct<key: long, value: string>>",
    )
    groups = group_entries(col("entries"), lambda entry: entry["key"])
    actual = df.select(transform(groups, lambda group: group["value"])).collect()
    assert [row[0] for row in actual] == [[["x", "y"], ["c"], ["a", "b"]], [], None]


def test_key_can_be_any_struct_field(spark):
    df = spark.createDataFrame(
        [([("a", 2), ("b", 1), ("c", 2)], [("x", 3), ("y", 2), ("z", 1)])],
        "entries array<struct<value:string, key:int>>, others array<struct<tag:string, id:int>>",
    )
    joined = left_join_arrays("entries", "others", on=("key", "id"), name="other")
    groups = group_entries(col("entries"), lambda entry: entry["key"])
    result_df = df.select(
        joined["other"]["tag"], transform(groups, lambda group: group["value"])
    )
    assert result_df.first() == (["y", "z", "y"], [["b"], ["a", "c"]])


@pytest.mark.parametrize(
    ("numbers", "expected"), [("10, 9, null, 10", "9,10"), ("null", None)]
)
def test_concat_distinct_sorts_numerically(spark, numbers, expected):
    numbers = expr(f"array({numbers})").cast("array<long>")
    assert evaluate(spark, concat_distinct(numbers, ",")) == expected


# The phone numbers and company names below are synthetic test data.
@pytest.mark.parametrize(
    ("phone", "expected"),
    [
        ("(412) 555-0100", "4125550100"),
        ("555-010", None),
        ("000-000-0000", None),
        ("", None),
    ],
)
def test_normalize_phone_returns_null_for_placeholders(spark, phone, expected):
    assert evaluate(spark, normalize_phone(lit(phone))) == expected


@pytest.mark.parametrize(
    ("name", "expected"),
    [(' "Élan" & Co.\n2', "élanco2"), ("ELAN", "elan"), (" .,", None)],
)
def test_normalize_name_preserves_accents_and_digits(spark, name, expected):
    assert evaluate(spark, normalize_name(lit(name))) == expected
