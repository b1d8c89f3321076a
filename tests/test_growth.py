"""Scalability tests: scan pruning, bounded iteration counts and no join explosion on hot keys."""

import heapq
import random
import re
from itertools import combinations, permutations
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from depotkit import scratch_scope
from depotkit.catalog import ENTRY_POINTS
from depotkit.operators.accessories import closure
from depotkit.operators.bins import loss_trace
from depotkit.plans.graphs import connected_components
from depotkit.sources.files import allocate_scratch_folder
from tests.support import assert_meets_specification, ts, values
from tests.test_manifests import make_delivery_tables
from tests.test_reports import make_kit, make_move_legs, scan
from tests.test_streams import write_stream_input


@pytest.fixture
def scans(monkeypatch, capsys):
    """Return a helper that finds Parquet scans in the plans of a DataFrame and all prior writes."""
    original_init = DataFrameWriter.__init__

    def init_with_explain(writer, df):
        df.explain("formatted")
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_with_explain)

    def find_scans(df, *columns):
        """For each column, return the list of scans that read it."""
        df.explain("formatted")
        scan_nodes = re.findall(
            r"(?s)\) Scan parquet.*?ReadSchema[^\n]*", capsys.readouterr().out
        )
        return [
            [scan for scan in scan_nodes if f"{column}#" in scan] for column in columns
        ]

    return find_scans


@pytest.fixture
def results_of(monkeypatch):
    """Return a helper that patches a module's function to record its return values."""

    def spy_on(module, name):
        original, results = getattr(module, name), []

        def wrapper(*args):
            results.append(result := original(*args))
            return result

        monkeypatch.setattr(module, name, wrapper)
        return results

    return spy_on


def max_partition_fraction(df):
    partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


def test_single_delivery_keys_are_pushed_down_to_large_tables(spark, tables, scans):
    folder = make_delivery_tables(tables, [{"ship_quantity": 0}])
    manifest_df = ENTRY_POINTS["delivery_manifest"](spark, folder, delivery_no=100)
    (log_scan,), order_scans = scans(manifest_df, "document_no", "job_name")
    assert (
        "GreaterThanOrEqual(document_no,1)" in log_scan
        and "LessThanOrEqual(document_no,1)" in log_scan
    )
    order_scans = [scan for scan in order_scans if "oe_hdr" in scan]
    assert len(order_scans) == 2 and all(
        "LessThanOrEqual(order_no,7)" in scan for scan in order_scans
    )


@pytest.mark.parametrize(
    ("name", "column", "count"),
    [
        ("delivery_stops", "document_no", 0),
        ("delivery_warehouses", "document_no", 0),
        ("transfer_lines", "po_links", 1),
    ],
)
def test_large_tables_have_no_redundant_scans(spark, small, scans, name, column, count):
    assert len(scans(ENTRY_POINTS[name](spark, small), column)[0]) == count


def printed(number):
    timestamp = f"2024-06-0{number}"
    return {
        "change_id": number,
        "changed_by": "kim",
        "printed_date": timestamp,
        "changed_at": timestamp,
    }


def account(number):
    return {
        "address_id": number,
        "address_type": "C",
        "central_phone_number": "555-0100",
    }


@pytest.mark.parametrize(
    ("stream", "table", "row", "pushed"),
    [
        ("invoice_print_batches_stream", "invoice_changes", printed, "last_printed,"),
        ("duplicate_customer_alerts_stream", "address", account, "(bucket,"),
    ],
)
def test_micro_batch_pushes_filters_down_to_history_scan(
    spark, tables, output, scans, stream, table, row, pushed
):
    folder = tables(**{table: [row(1)]})
    write_stream_input(folder, table, [row(2)])
    ENTRY_POINTS[stream](spark, folder, output=output, files_per_batch=1)
    (history_scans,) = scans(spark.range(1), "_withdrawn")
    assert history_scans and all(
        pushed in scan.partition("PushedFilters")[2] for scan in history_scans
    )


def test_skewed_accessory_join_is_spread_across_partitions(
    spark, tables, monkeypatch, as_if_large
):
    monkeypatch.setattr(closure, "TILE_PATHS", 10)
    max_fractions, tiled_join = [], closure.tiled_join

    def join_and_record_skew(*args):
        joined_df = tiled_join(*args)
        if not max_fractions:
            max_fractions.append(max_partition_fraction(joined_df))
        return joined_df

    monkeypatch.setattr(closure, "tiled_join", join_and_record_skew)
    folder = tables(
        inv_mast=[
            make_kit(0, *range(100, 180)),
            *[make_kit(uid, 0) for uid in range(1, 81)],
        ]
    )
    result_df = ENTRY_POINTS["accessory_closure"](spark, folder)
    assert assert_meets_specification(result_df, folder, "accessory_closure") == 80 * 82
    assert max_fractions[0] < 1 / 3


def test_strongly_connected_accessories_avoid_self_join_explosion(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(closure, "PASS_ROWS", 0)
    join_sizes = []
    tiled_join = closure.tiled_join
    num_items = 120

    def join_and_record_size(*args):
        join_sizes.append((joined_df := tiled_join(*args)).count())
        return joined_df

    monkeypatch.setattr(closure, "tiled_join", join_and_record_size)
    # Item n reaches 3n to 3n + 2 in one hop, 9n to 9n + 8 in two, and all items in five.
    cyclic_kits = [
        make_kit(n, *[(3 * n + offset) % num_items for offset in range(3)])
        for n in range(num_items)
    ]
    acyclic_kits = [make_kit(n, *range(n + 1, 1009)) for n in range(1000, 1008)]
    result_df = ENTRY_POINTS["accessory_closure"](
        spark, tables(inv_mast=cyclic_kits + acyclic_kits)
    )

    def get_min_depth(parent, part):
        return next(n for n in range(1, 6) if (part - parent * 3**n) % num_items < 3**n)

    expected_cyclic = [
        (*pair, get_min_depth(*pair), True, None)
        for pair in permutations(range(num_items), 2)
    ]
    expected_acyclic = [
        (a, b, 1, False, 2 ** (b - a - 1))
        for a, b in combinations(range(1000, 1009), 2)
    ]
    assert values(result_df) == expected_cyclic + expected_acyclic
    assert max(join_sizes) < 4 * num_items**2


def test_200_hops_with_same_timestamp_take_two_iterations(spark, tables, results_of):
    hops = [(n, 7, n + 1, 7) for n in reversed(range(200))]
    folder = tables(
        document_line_bin=[scan("AJ", 1, 0, -1, 1000), *make_move_legs(*hops)]
    )
    iterations = results_of(loss_trace, "restage")
    trace_df = ENTRY_POINTS["bin_loss_trace"](spark, folder)
    assert (
        sorted(map(int, values(trace_df, "bin_id"))) == list(range(1, 201))
        and len(iterations) == 2
    )


def test_scratch_scope_keeps_only_last_iteration_and_cleans_up_on_exit(spark):
    with scratch_scope(spark):
        scratch_dir = Path(
            urlparse(allocate_scratch_folder(spark, "probe")).path
        ).parent
        chain_df = spark.range(20).selectExpr("id AS src", "id + 1 AS dst")
        assert connected_components(chain_df).count() == 21
        assert len(list(scratch_dir.iterdir())) == 1
    assert not scratch_dir.exists()
