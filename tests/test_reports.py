"""Hand-computed cases for the smaller reports, and single-key requests."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, mode

from depotkit.operators.accessories import queries as accessories
from depotkit.operators.accessories.suggestions import suggest_accessories
from depotkit.operators.bins import queries as bins
from depotkit.operators.bins.loss_trace import bin_loss_trace
from depotkit.operators.customers import queries as customers
from depotkit.operators.items import queries as items
from depotkit.operators.payments import queries as payments
from depotkit.operators.pricing import queries as pricing
from depotkit.sources import open_snapshot
from depotkit.streaming import queries as streams
from tests.support import assert_meets_specification, assert_same_rows, ts, values


@pytest.mark.parametrize(
    ("report", "parameter", "column"),
    [
        (bins.bin_audit, "item", "inv_mast_uid"),
        (items.serial_history, "serial", "serial_number"),
    ],
)
def test_single_key_report_matches_filtered_full_report(
    spark, small, report, parameter, column
):
    full_df = report(spark, small)
    key = full_df.agg(mode(column)).first()[0]
    raw_key = f" {key.lower()}" if isinstance(key, str) else key
    assert_same_rows(
        report(spark, small, **{parameter: raw_key}).collect(),
        full_df.where(col(column) == key).collect(),
    )


def test_detects_check_number_gaps_duplicates_and_nulls(spark, tables):
    folder = tables(
        payments=[
            {
                "payment_no": payment_no,
                "payment_type": "C",
                "bank_account": 1,
                "check_no": check_no,
            }
            for payment_no, check_no in enumerate([5, 9, 5, None, 10])
        ]
    )
    assert values(
        payments.check_number_exceptions(spark, folder).drop("bank_account")
    ) == [
        ("gap", 6, 8, 3, []),
        ("reused", 5, 5, 2, [0, 2]),
        ("unnumbered", None, None, 1, [3]),
    ]


def test_pricing_uses_most_specific_then_latest_rule_without_double_rounding(
    spark, tables
):
    fields = [
        "rule_scope",
        "scope_key",
        "price_method",
        "rule_value",
        "valid_from",
        "valid_to",
    ]
    rules = [
        ("default", None, "cost", "0.499999999", None, None),
        ("group", "A1", "list", 0.5, "2024-02-01", None),
        ("item", "1", "fixed", 3, "2024-03-01", "2024-06-01"),
        ("item", "1", "fixed", 4, "2024-04-01", "2024-05-01"),
        ("item", "01", "fixed", 99, None, None),
    ]
    expected = {
        None: 0,
        "2024-01-31": 0,
        "2024-02-01": 10,
        "2024-03-01": 3,
        "2024-04-01": 4,
        "2024-05-01": 3,
        "2024-06-01": 10,
    }
    supplier = {"supplier_id": 7, "list_price": 20, "unit_cost": "0.000000001"}
    price_rules = [
        {"rule_id": n, **dict(zip(fields, rule))} for n, rule in enumerate(rules)
    ]
    lines = [{"line_no": 1, "inv_mast_uid": 1}]
    folder = tables(
        address=[{"address_id": 1, "address_type": "C", "price_rules": price_rules}],
        inv_mast=[
            {"inv_mast_uid": 1, "product_group_id": "A1", "suppliers": [supplier]}
        ],
        oe_hdr=[
            {
                "order_no": order_no,
                "customer_id": 1,
                "order_date": order_date,
                "order_lines": lines,
            }
            for order_no, order_date in enumerate(expected, start=1)
        ],
    )
    prices = values(pricing.order_line_prices(spark, folder), "order_no", "price")
    assert prices == list(enumerate(expected.values(), start=1))


def test_large_duplicate_customer_group_is_counted_without_pairwise_join(spark, tables):
    num_accounts = 20_000
    account = {
        "address_type": "C",
        "phys_postal_code": "1",
        "central_phone_number": "555-0100",
    }
    folder = tables(
        address=[
            {**account, "address_id": uid, "address_name": ["Acme", "Akme"][uid % 2]}
            for uid in range(num_accounts)
        ]
    )
    groups_df = customers.duplicate_customer_groups(spark, folder)
    group_stats = set(values(groups_df, "group_id", "group_size", "direct_matches"))
    assert group_stats == {(0, num_accounts, num_accounts - 1)}
    alerts_df = streams.duplicate_customer_alerts_stream(spark, folder)
    assert values(alerts_df, "customer_id", "match_count") == [
        (n, n) for n in range(1, num_accounts)
    ]


def make_kit(uid, *accessory_uids, quantity=1):
    links = [
        {"accessory_uid": child, "quantity": quantity, "mandatory": "Y"}
        for child in accessory_uids
    ]
    return {"inv_mast_uid": uid, "accessories": links}


def test_closure_counts_exponentially_many_paths(spark, tables):
    last_uid = 70
    dag_kits = [
        make_kit(n, *range(n + 1, last_uid + 1), quantity="1.000000001")
        for n in range(last_uid)
    ]
    cyclic_kits = [make_kit(n, *range(100, 110)) for n in range(100, 110)]
    closure_df = accessories.accessory_closure(
        spark, tables(inv_mast=dag_kits + cyclic_kits)
    )
    root_to_leaf = closure_df.where(
        f"parent_uid = 0 and accessory_uid = {last_uid}"
    ).first()
    assert root_to_leaf.total_quantity == Decimal(
        f"{2 ** (last_uid - 1) * 1_000_000_001}E-9"
    )
    assert set(
        values(closure_df.where("parent_uid >= 100"), "has_loop", "total_quantity")
    ) == {(True, None)}


def test_quantity_overflow_raises(spark, tables):
    dag_kits = [make_kit(n, *range(n + 1, 81), quantity=10**9) for n in range(80)]
    large_pick = {
        "document_type": "PT",
        "document_no": 1,
        "line_no": 1,
        "rf_qty_picked": 10**9,
    }
    folder = tables(
        inv_mast=dag_kits, document_line_bin=[{**large_pick, "unit_size": 0.001}]
    )
    with pytest.raises(Exception, match="than can be stored"):
        accessories.accessory_closure(spark, folder).collect()
    with pytest.raises(Exception, match="OUT_OF_RANGE"):
        bins.latest_bin_pick(spark, folder).collect()


def test_closure_detects_cycle_at_end_of_long_chain(spark, tables):
    folder = tables(
        inv_mast=[make_kit(n, n + 1) for n in range(40)]
        + [make_kit(40, 20, 41), make_kit(41, 42)]
    )
    closure_df = accessories.accessory_closure(spark, folder)
    assert_meets_specification(closure_df, folder, "accessory_closure")


@pytest.mark.parametrize("large_basket", [1, 3, 10])
def test_suggestions_are_independent_of_large_basket_threshold(
    spark, sample, large_basket
):
    suggestions_df = suggest_accessories(open_snapshot(spark, sample), large_basket)
    assert (
        assert_meets_specification(suggestions_df, sample, "accessory_suggestions") > 0
    )


def scan(document_type, document_no, bin_id, quantity, minute):
    return {
        "inv_mast_uid": 1,
        "location_id": 10,
        "line_no": 1,
        "document_type": document_type,
        "document_no": document_no,
        "bin_id": str(bin_id),
        "quantity": quantity,
        "date_created": f"2024-01-01 {minute // 60:02d}:{minute % 60:02d}",
    }


def make_move_legs(*hops):
    return [
        leg
        for move_no, (source, departure, target, arrival) in enumerate(hops)
        for leg in (
            scan("MV", move_no, source, -1, departure),
            scan("MV", move_no, target, 1, arrival),
        )
    ]


def test_loss_trace_only_follows_moves_forward_in_time(spark, tables):
    adjustments = [scan("AJ", 1, "A", 1, 10), scan("AJ", 2, "A", -1, 50)]
    move_legs = make_move_legs(
        ("A", 10, "before the last count", 11),
        ("A", 20, "B", 30),
        ("B", 29, "left too early", 31),
        ("B", 30, "C", 30),
        ("A", 40, "C", 41),
        ("C", 35, "D", 50),
        ("D", 50, "after the shortage", 51),
    )
    trace_df = bins.bin_loss_trace(
        spark, tables(document_line_bin=adjustments + move_legs)
    )
    assert values(trace_df, "bin_id", "reached_at") == [
        ("B", ts("2024-01-01 00:30")),
        ("C", ts("2024-01-01 00:30")),
        ("D", ts("2024-01-01 00:50")),
    ]


@pytest.mark.parametrize(
    "hops",
    [
        [(n, n, n + 1, n + 1) for n in range(600)],
        [(n, 7, n + 1, 7) for n in reversed(range(4))],
    ],
    ids=["a very long route", "moves in one instant, numbered backwards"],
)
def test_loss_trace_traverses_full_path(spark, tables, hops):
    folder = tables(
        document_line_bin=[scan("AJ", 1, 0, -1, 1000), *make_move_legs(*hops)]
    )
    trace_df = bins.bin_loss_trace(spark, folder)
    assert assert_meets_specification(trace_df, folder, "bin_loss_trace") == len(hops)


def test_loss_trace_is_complete_when_max_swept_legs_is_exceeded(spark, awkward):
    trace_df = bin_loss_trace(open_snapshot(spark, awkward), max_swept_legs=5)
    assert assert_meets_specification(trace_df, awkward, "bin_loss_trace") > 0
