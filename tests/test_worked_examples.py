"""Boundary tests for each report, using small synthetic inputs and hand-computed expected rows."""

from datetime import date, timedelta

import pytest

from depotkit.catalog import ENTRY_POINTS
from tests.support import assert_same_rows, ts, values
from tests.test_reports import make_kit


@pytest.fixture
def check(spark, tables):
    """Return a function that runs a report on the given tables and checks all rows and columns."""

    def assert_report_rows(name, expected, options=None, **rows_by_table):
        result_df = ENTRY_POINTS[name](
            spark, tables(**rows_by_table), **(options or {})
        )
        assert_same_rows(result_df.collect(), expected)

    return assert_report_rows


def make_order(order_no, *lines, **fields):
    """Build an order from (item, quantity ordered[, quantity cancelled]) line tuples."""
    line_fields = ("line_no", "inv_mast_uid", "qty_ordered", "qty_cancelled")
    order_lines = [
        dict(zip(line_fields, (n, *line))) for n, line in enumerate(lines, start=1)
    ]
    return {
        "order_no": order_no,
        "customer_id": 50,
        "order_lines": order_lines,
        **fields,
    }


def make_shipment(shipment_no, ship_date, receipt_date, *lines, planned=None):
    """Build a shipment from (item, quantity shipped[, quantity received[, pallet lines]]) tuples."""
    line_fields = (
        "ts_line_no",
        "inv_mast_uid",
        "sku_qty_shipped",
        "sku_qty_received",
        "pallet_lines",
    )
    return {
        "transfer_shipment_no": shipment_no,
        "ship_date": ship_date,
        "planned_recpt_date": planned,
        "shipment_recpt_date": receipt_date,
        "shipment_lines": [
            dict(zip(line_fields, (n, *line))) for n, line in enumerate(lines, start=1)
        ],
    }


def make_transfer(transfer_no, *shipments, **fields):
    defaults = {
        "from_location_id": 10,
        "to_location_id": 20,
        "delete_flag": "N",
        "complete_flag": "N",
    }
    return {
        "transfer_no": transfer_no,
        **defaults,
        "shipments": list(shipments),
        **fields,
    }


def make_item_with_costs(uid, *costs, **fields):
    suppliers = [{"supplier_id": n, "unit_cost": cost} for n, cost in enumerate(costs)]
    return {"inv_mast_uid": uid, "suppliers": suppliers, **fields}


def test_overdue_transfer_shipments(check):
    check(
        "overdue_transfer_shipments",
        [
            (1, 1, 10, 20, ts("2024-06-01"), ts("2024-06-30 23:59"), 1, 3, 1),
            (2, 1, 10, 20, None, ts("2024-06-01"), 30, 0, 0),
        ],
        transfer_hdr=[
            make_transfer(
                1,
                make_shipment(
                    1, "2024-06-01", None, (1, 3), (1, None), planned="2024-06-30 23:59"
                ),
                make_shipment(2, None, None, planned="2024-06-01"),
                make_shipment(3, "2024-06-02", None, planned="2024-07-01"),
                make_shipment(4, "2024-06-01", "2024-06-03"),
            ),
            make_transfer(
                2, make_shipment(5, "2024-06-02", "2024-06-03"), complete_flag="Y"
            ),
            make_transfer(
                3, make_shipment(6, "2024-06-02", "2024-06-03"), delete_flag="Y"
            ),
        ],
    )


def test_in_transit_history(check):
    check(
        "in_transit_history",
        [
            (10, 20, date(2023, 7, 1), 1, 1, 0, ts("2023-06-01")),
            (10, 20, date(2024, 6, 28), 1, 1, 2, ts("2024-06-28 23:00")),
            (10, 20, date(2024, 6, 29), 2, 1, 7, ts("2024-06-28 23:00")),
            (10, 20, date(2024, 6, 30), 1, 1, 5, ts("2024-06-29")),
        ],
        transfer_hdr=[
            make_transfer(
                1,
                make_shipment(1, "2024-06-28 23:00", "2024-06-30 23:00", (1, 2)),
                make_shipment(2, "2024-06-29", None, (1, 5)),
                make_shipment(3, "2024-06-29 01:00", "2024-06-29 23:00", (1, 100)),
            ),
            make_transfer(
                2, make_shipment(4, "2023-06-01", "2023-07-02"), complete_flag="Y"
            ),
        ],
    )


def test_transfer_receipt_variances(check):
    lines = [(1, 10, 7), (1, 5, 6), (1, 2, 2), (1, 9, None), (2, 1, 2), (3, 4, 4)]
    shipments = make_shipment(1, None, "2024-01-01", *lines), make_shipment(
        2, None, None, (1, 8, 0)
    )
    check(
        "transfer_receipt_variances",
        [(10, 20, 1, 3, 2, 3, 1, 5.0), (10, 20, 2, 1, 1, 0, 1, None)],
        transfer_hdr=[make_transfer(1, *shipments)],
        inv_mast=[make_item_with_costs(1, 2.5, 99)],
    )


def test_bin_running_totals(check):
    scans = [
        ("RC", 5, "2024-01-01 08:00"),
        ("RC", 5, "2024-01-01 08:00"),
        (None, 5, "2024-01-01 23:59"),
        ("AJ", -2, "2024-01-01 09:00"),
        ("PT", -9, "2024-01-03"),
        ("PT", None, "2024-01-04"),
    ]
    bin_key = {"inv_mast_uid": 1, "location_id": 10, "bin_id": "A"}
    fields = ("document_type", "quantity", "date_created")
    check(
        "bin_running_totals",
        [
            (1, 10, "A", date(2024, 1, 1), 3, 10, 2, -2, 8),
            (1, 10, "A", date(2024, 1, 3), 1, 0, 9, 0, -1),
        ],
        document_line_bin=[bin_key | dict(zip(fields, scan)) for scan in scans],
    )


def test_busiest_bin_items(check):
    scans = (
        [(10, 1)] * 992
        + [(10, 2)] * 5
        + [(10, 3)] * 3
        + [(10, None), (20, 3), (None, 3)]
    )
    check(
        "busiest_bin_items",
        [(10, 1, 992, 1_000), (10, 2, 5, 1_000), (20, 3, 1, 1)],
        document_line_bin=[
            {"location_id": location, "inv_mast_uid": uid} for location, uid in scans
        ],
    )


def test_pick_discrepancies(check):
    lines = [
        {"line_number": line_no, "inv_mast_uid": 1, "ship_quantity": quantity}
        for line_no, quantity in enumerate([2, 2, 2, 2, 0], start=1)
    ]
    scans = [
        (2, 9, 4, 1),
        (2, 1, 4, 2),
        (3, 1, 6, 1),
        (3, 1, 6, 1),
        (4, 1, 1, 1),
        (4, None, 4, 2),
    ]
    check(
        "pick_discrepancies",
        [
            (1, 1, 7, 10, 1, 2, None, 0, "not_scanned"),
            (1, 2, 7, 10, 1, 2, 2, 2, "wrong_item"),
            (1, 3, 7, 10, 1, 2, 3, 1, "quantity"),
        ],
        oe_pick_ticket=[
            {
                "pick_ticket_no": 1,
                "order_no": 7,
                "location_id": 10,
                "ticket_lines": lines,
            }
        ],
        document_line_bin=[
            {
                "document_type": "PT",
                "document_no": 1,
                "line_no": line_no,
                "inv_mast_uid": uid,
            }
            | {
                "rf_qty_picked": qty_picked,
                "unit_size": 2,
                "date_created": f"2024-01-0{day}",
            }
            for line_no, uid, qty_picked, day in scans
        ],
    )


def test_stray_printed_invoices(spark, tables):
    print_times = {"1": "08:00", "2": "08:05", "3": "08:10:01", "4": "12:00"}
    folder = tables(
        invoice_hdr=[
            {
                "invoice_no": invoice_no,
                "printed_date": f"2024-06-29 {time}",
                "total_amount": 10,
            }
            | {"audit_row": {"printed_by": "kim"}}
            for invoice_no, time in print_times.items()
        ],
        payments=[
            {"payment_no": n, "payment_type": "R", "void_flag": void_flag}
            | {
                "applications": [{"invoice_no": invoice_no, "applied_amount": amount}]
                * 2
            }
            for n, invoice_no, amount, void_flag in [
                (1, "3", 2, None),
                (2, "3", 3, "y"),
                (3, "4", 5, "N"),
            ]
        ],
    )
    run_report = ENTRY_POINTS["stray_printed_invoices"]
    assert values(run_report(spark, folder)) == [
        ("3", "kim", None, ts("2024-06-29 08:10:01"), 2, 10, 4, 6)
    ]
    assert values(
        run_report(spark, folder, gap=timedelta(minutes=4)), "invoice_no"
    ) == ["1", "2", "3"]


def test_price_list_cost_impact(check):
    rules = [
        {"rule_id": uid, "rule_scope": "item", "scope_key": str(uid)}
        | {"price_method": method, "rule_value": value}
        for uid, method, value in [(1, "cost", 1.5), (2, "fixed", 11), (3, "fixed", 9)]
    ]
    supplier = {"supplier_id": 7, "unit_cost": 10, "future_cost": 12, "list_price": 20}
    check(
        "price_list_cost_impact",
        [
            (50, 1, 7, 1, 15, 18, 10, 12, True, False),
            (50, 2, 7, 2, 11, 11, 10, 12, False, True),
        ],
        address=[
            {
                "address_id": 50,
                "address_type": "C",
                "price_rules": rules,
                "price_requests": [{}],
            }
        ],
        inv_mast=[
            {
                "inv_mast_uid": uid,
                "suppliers": [supplier | {"effective_date": "2024-07-01"}],
            }
            for uid in (1, 2, 3, 4)
        ],
    )


@pytest.mark.parametrize(("per_unit", "quantity"), [(False, 2), (True, 6)])
def test_mandatory_accessories(check, per_unit, quantity):
    check(
        "mandatory_accessories",
        [
            (1, 1, 0, 1, None, 3),
            (1, 1, 1, 2, 1, quantity),
            (1, 1, 2, 9, 1, quantity),
            (1, 2, 0, 1, None, 0),
            (1, 3, 0, None, None, 1),
        ],
        {"per_unit": per_unit},
        inv_mast=[make_kit(1, 9, 2, quantity=2), make_kit(2, 3)],
        oe_hdr=[make_order(1, (1, 3), (1, 0), (None, 1), cancel_flag="Y")],
    )


def test_missing_accessories(check):
    check(
        "missing_accessories",
        [(1, 2, 50, 2, 4, 3, 1), (1, 4, 50, 1, 1, 0, 1)],
        inv_mast=[make_kit(1, 2, 3, quantity=2), make_kit(2, 4), make_kit(4, 5)],
        oe_hdr=[
            make_order(1, (1, 9), (1, 1), (1, 1, 1), (2, 5, 2), (3, 4)),
            make_order(2, (1, 1), is_quote=" y"),
        ],
    )


def test_serial_conflicts(check):
    def make_serial_order(order_no, uid, order_date, **document_types_by_serial):
        serials = [
            {"line_no": 1, "serial_number": serial, "document_type": document_type}
            for serial, document_types in document_types_by_serial.items()
            for document_type in document_types.split()
        ]
        return make_order(order_no, (uid, 1), order_date=order_date, serials=serials)

    pallets = [{"serial_number": serial} for serial in ("MOVED", "RETURNED")]
    check(
        "serial_conflicts",
        [
            ("TWICE", 2, 0, 1, True, False, False, ts("2024-03-01")),
            ("MOVED", 1, 0, 1, False, False, True, ts("2024-02-01")),
            ("MIXED", 1, 1, 2, False, True, False, ts("2024-01-01")),
        ],
        oe_hdr=[
            make_serial_order(
                1,
                1,
                "2024-01-01",
                twice="OR",
                returned="OR RM",
                moved="OR OR",
                mixed="OR",
            ),
            make_serial_order(2, 1, "2024-03-01", TWICE="OR", returned="OR"),
            make_serial_order(3, 2, None, mixed="RM"),
        ],
        transfer_hdr=[
            make_transfer(
                1, make_shipment(1, "2024-02-01", None, (1, 1, None, pallets))
            )
        ],
    )
