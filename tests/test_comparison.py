"""Tests for value-level diffs between two snapshots."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from depotkit.operators.upkeep.comparison import diff_snapshots
from depotkit.operators.upkeep.queries import compare_snapshots
from depotkit.plans.checksums import SIGN_COLUMN, find_surplus_rows
from depotkit.plans.parallel import replicate_rows
from depotkit.sources import Snapshot, open_snapshot
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_same_rows, measure_shuffle_bytes, values

SWAPPED = {"added": "removed", "removed": "added", "changed": "changed"}


@pytest.fixture
def snapshot(spark, tables):
    """Return a factory for snapshots containing only the given tables."""

    def build(**rows_by_table):
        paths = open_snapshot(spark, tables(**rows_by_table)).paths
        return Snapshot(spark, {name: paths[name] for name in rows_by_table})

    return build


def assert_differences(old, new, expected):
    """Assert that the diff matches `expected` and that swapping the snapshots inverts it."""
    assert_same_rows(diff_snapshots(old, new).collect(), expected)
    inverse = [
        (t, label, SWAPPED[kind], column, b, a)
        for t, label, kind, column, a, b in expected
    ]
    assert_same_rows(diff_snapshots(new, old).collect(), inverse)


def test_equal_snapshots_have_empty_diff_and_are_not_modified(
    spark, awkward, tables, output
):
    reordered = tables(
        **{name: rows[::-1] for name, rows in generate_edge_case_tables(seed=1).items()}
    )
    files = sorted(Path(reordered).rglob("*"))
    assert compare_snapshots(spark, awkward, new=reordered, output=output).isEmpty()
    with pytest.raises(ValueError, match="cannot be written into a snapshot"):
        compare_snapshots(spark, awkward, new=reordered, output=f"{reordered}/")
    assert sorted(Path(reordered).rglob("*")) == files


def test_values_are_compared_and_formatted_by_type(snapshot):
    def make_item(text, modes, *suppliers):
        subs = [
            {"sub_inv_mast_uid": uid, "auto_discontinue": mode}
            for uid, mode in modes.items()
        ]
        return {
            "inv_mast_uid": 1,
            "item_desc": text,
            "substitutes": subs,
            "suppliers": suppliers,
        }

    # 02:30 on this date falls in the session time zone's DST gap.
    original = {"supplier_id": 5, "unit_cost": 0, "effective_date": "2024-03-10 02:30"}
    updated = original | {
        "unit_cost": "0.000000001",
        "effective_date": "2024-07-01 00:00:00.5",
    }
    old = snapshot(
        inv_mast=[
            make_item(None, {2: " a", 3: "s ", 4: None}, original, {"supplier_id": 6})
        ]
    )
    new = snapshot(
        inv_mast=[make_item("", {5: None, 3: "n", 2: "A"}, {"supplier_id": 6}, updated)]
    )
    dates = "2024-03-10 02:30:00.000000", "2024-07-01 00:00:00.500000"
    expected = [
        ("inv_mast", "1", "changed", "item_desc", None, ""),
        ("inv_sub", "1/3", "changed", "auto_discontinue", "S", "N"),
        ("inv_sub", "1/4", "removed", None, None, None),
        ("inv_sub", "1/5", "added", None, None, None),
        ("suppliers", "1/5", "changed", "unit_cost", "0.000000000", "0.000000001"),
        ("suppliers", "1/5", "changed", "effective_date", *dates),
        ("suppliers", "1/5", "changed", "supplier_position", "1", "2"),
        ("suppliers", "1/6", "changed", "supplier_position", "2", "1"),
    ]
    assert_differences(old, new, expected)


def test_duplicates_are_counted_and_labels_are_symmetric(snapshot):
    usage = {"inv_period_usage_uid": 9, "inv_mast_uid": 1, "location_id": 2}
    stock = [
        {"inv_mast_uid": 1, "location_id": 2, "inv_min": amount} for amount in range(3)
    ]
    old = snapshot(
        document_line_bin=[{"bin_id": "A"}] * 3 + [{}],
        inv_period_usage=[usage | {"demand_period": 202402}],
        inv_loc=stock[:2],
    )
    new = snapshot(
        document_line_bin=[{}, {"bin_id": "A"}, {"bin_id": "a"}],
        inv_period_usage=[usage | {"demand_period": 202401, "number_of_hits": 3}],
        inv_loc=stock[2:],
    )
    expected = [
        *[("document_line_bin", None, "removed", None, None, None)] * 2,
        ("document_line_bin", None, "added", None, None, None),
        (
            "inv_period_usage",
            "1/2/202401",
            "changed",
            "demand_period",
            "202402",
            "202401",
        ),
        ("inv_period_usage", "1/2/202401", "changed", "number_of_hits", None, "3"),
        *[("inv_loc", "1/2", "removed", None, None, None)] * 2,
        ("inv_loc", "1/2", "added", None, None, None),
    ]
    assert_differences(old, new, expected)


def test_single_change_does_not_shuffle_whole_table(spark, snapshot):
    # Use random synthetic descriptions so shuffle compression cannot shrink them.
    texts = [random.Random(n).randbytes(1000).hex() for n in range(2000)]
    items = [{"inv_mast_uid": n, "item_desc": text} for n, text in enumerate(texts)]
    old = snapshot(inv_mast=items)
    new = snapshot(inv_mast=[*items[:0:-1], items[0] | {"item_id": "A"}])
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: actual.extend(values(diff_snapshots(old, new)))
    )
    assert actual == [("inv_mast", "0", "changed", "item_id", None, "A")]
    assert 0 < shuffle_bytes < sum(map(len, texts)) / 10


def test_detects_values_swapped_between_rows_or_columns(snapshot):
    def make_payments(*checks):
        return [
            {"payment_no": key, "check_no": check}
            for key, check in zip((None, 1), checks)
        ]

    old = snapshot(
        document_line_bin=[{"document_no": 1}] * 2, payments=make_payments(7, 8)
    )
    new = snapshot(document_line_bin=[{"line_no": 1}] * 2, payments=make_payments(8, 7))
    expected = [
        *[
            ("document_line_bin", None, kind, None, None, None)
            for kind in ("added", "removed")
        ]
        * 2,
        ("payments", "", "changed", "check_no", "7", "8"),
        ("payments", "1", "changed", "check_no", "8", "7"),
    ]
    assert_differences(old, new, expected)


def test_duplicates_are_counted_in_keyed_tables(spark):
    signed_rows = [
        ("a", -1),
        ("a", 1),
        ("b", 1),
        ("b", 1),
        (None, -1),
        (None, -1),
        (None, 1),
    ]
    df = spark.createDataFrame(signed_rows, f"name string, {SIGN_COLUMN} int")
    for surplus_df in find_surplus_rows([df, df], keyed=[1]):
        assert_same_rows(surplus_df.collect(), [("b", 2), (None, -1)])


def test_compares_table_with_many_custom_columns(spark, snapshot):
    base_df = snapshot(invoice_changes=[{"change_id": 1}]).invoice_changes
    wide_df = base_df.withColumns({f"own_{n}": col("change_id") + n for n in range(60)})
    old, new = (
        Snapshot(spark, invoice_changes=df) for df in (wide_df, wide_df.union(wide_df))
    )
    assert values(diff_snapshots(old, new)) == [
        ("invoice_changes", None, "added", None, None, None)
    ]


def test_reports_schema_changes_and_compares_common_columns(spark, snapshot):
    base = snapshot(payments=[{"payment_no": 1, "amount": 2}], invoice_changes=[])
    payments_df = base.payments.withColumn("my.note", lit("a"))
    altered_df = payments_df.drop("check_no", "applications").withColumns(
        {
            "my.note": lit("b"),
            "owner": lit(1),
            "amount": col("amount").cast("decimal(9,2)"),
        }
    )
    new = Snapshot(spark, payments=altered_df, invoice_changes=base.invoice_changes)
    assert values(diff_snapshots(Snapshot(spark, payments=payments_df), new)) == [
        ("applications", None, "table_removed", None, None, None),
        ("invoice_changes", None, "table_added", None, None, None),
        ("payments", None, "column_added", "owner", None, "int"),
        ("payments", None, "column_removed", "check_no", "bigint", None),
        ("payments", None, "type_changed", "amount", "decimal(19,9)", "decimal(9,2)"),
        ("payments", "1", "changed", "my.note", "a", "b"),
    ]


def test_raises_when_neither_snapshot_has_tables(spark, tmp_path):
    with pytest.raises(LookupError, match="neither snapshot"):
        compare_snapshots(spark, str(tmp_path / "old"), new=str(tmp_path / "new"))


def test_row_replication_is_distributed_across_partitions(spark):
    df = spark.createDataFrame(
        [("a", 1001), ("b", 10), ("c", 0)], "name string, n long"
    )
    copies = replicate_rows(df, "n", copies_per_block=10).withColumn(
        "task", spark_partition_id()
    )
    assert values(copies.groupBy("name").count()) == [("a", 1001), ("b", 10)]
    assert max(values(copies.groupBy("task").count(), "count")) < 200
