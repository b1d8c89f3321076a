"""Tests for delivery and transfer manifests against hand-computed results."""

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from depotkit.operators.deliveries import queries as deliveries
from depotkit.operators.transfers import queries as transfers
from tests.support import assert_same_rows, values

CONTACT = {"contact_id": 5, "first_name": "Ada", "last_name": "Lane"}


def make_delivery_tables(
    tables, lines, tickets_at_stops=([1],), order=None, **extra_tables
):
    stops = [
        {"stop_uid": uid, "delivery_order": uid, "pick_ticket_nos": tickets}
        for uid, tickets in enumerate(tickets_at_stops)
    ]
    ticket_lines = [
        {"line_number": line_no, "oe_line_no": 1, "inv_mast_uid": 1, **line}
        for line_no, line in enumerate(lines, start=1)
    ]
    return tables(
        delivery=[
            {"delivery_uid": 1, "delivery_no": 100, "driver_id": 5, "stops": stops}
        ],
        oe_pick_ticket=[
            {
                "pick_ticket_no": 1,
                "location_id": 10,
                "order_no": 7,
                "ticket_lines": ticket_lines,
            }
        ],
        oe_hdr=[{"order_no": 7, "contact_id": 5, **(order or {})}],
        inv_mast=[{"inv_mast_uid": 1, "net_weight": 1.5}, {"inv_mast_uid": 2}],
        address=[{"address_id": 10, "contacts": [CONTACT]}],
        **extra_tables,
    )


def make_pick(line_no, qty_picked, unit_size, date_created):
    return {
        "document_type": "PT",
        "document_no": 1,
        "line_no": line_no,
        "rf_qty_picked": qty_picked,
        "unit_size": unit_size,
        "date_created": date_created,
    }


def test_unconfirmed_line_falls_back_to_latest_pick_then_qty_to_pick(spark, tables):
    unconfirmed = {"ship_quantity": 0, "qty_to_pick": 9}
    folder = make_delivery_tables(
        tables,
        [
            unconfirmed,
            unconfirmed,
            unconfirmed,
            {"qty_to_pick": 9},
            {"ship_quantity": 0},
        ],
        document_line_bin=[
            make_pick(1, 12, 1, "2024-01-01"),
            make_pick(1, 24, 12, "2024-01-02"),
            make_pick(1, 1, 1, "2024-01-02"),
            make_pick(2, 3, 1, None),
            make_pick(2, 5, 0, "2024-01-01"),
            make_pick(3, 2, 3, None),
            make_pick(4, 8, 1, "2024-01-01"),
        ],
    )
    lines_df = deliveries.delivery_lines(spark, folder)
    assert values(lines_df, "line_number", "ship_quantity") == list(
        enumerate([2, 9, Decimal("0.666666667"), None, 0], start=1)
    )


def test_ticket_at_two_stops_doubles_totals_but_unloads_once_per_stop(spark, tables):
    lines = [{"ship_quantity": 2}, {"ship_quantity": 3, "inv_mast_uid": 2}]
    folder = make_delivery_tables(tables, lines, tickets_at_stops=([1], [], [1]))
    tickets_df = deliveries.delivery_pick_tickets(spark, folder)
    totals = values(
        tickets_df, "ship_quantity", "line_count", "total_weight", "ship2_contact"
    )
    assert totals == [(10, 4, 6, "Ada Lane")] * 2
    load_df = deliveries.delivery_load_by_stop(spark, folder)
    assert values(
        load_df, "stop_position", "weight_on_arrival", "weight_on_departure"
    ) == [
        (1, 6, 3),
        (2, 3, 3),
        (3, 3, 0),
    ]


def test_order_without_contact_has_lines_but_no_stop_or_ticket(spark, tables):
    serials = [
        {"line_no": 1, "document_type": "OR", "serial_number": serial}
        for serial in ("B&2", "A1", "A1", None)
    ]
    folder = make_delivery_tables(
        tables, [{"ship_quantity": 1}], order={"contact_id": 6, "serials": serials}
    )
    manifest_df = deliveries.delivery_manifest(spark, folder)
    assert values(manifest_df, "record_type", "serial_list", "route_name") == [
        ("L", "A1, B&2", None),
        ("W", None, ""),
    ]
    assert values(deliveries.delivery_manifest_gaps(spark, folder), "reason") == [
        "no_contact"
    ]


def test_single_delivery_matches_filtered_full_manifest(spark, small):
    full_df = deliveries.delivery_manifest(spark, small)
    delivery_no = full_df.agg(F.max("delivery_no")).first()[0]
    assert_same_rows(
        deliveries.delivery_manifest(spark, small, delivery_no=delivery_no).collect(),
        full_df.where(col("delivery_no") == delivery_no).collect(),
    )


def make_transfer_tables(tables, pallets_by_line, product_groups, **extra_tables):
    """Build one transfer with ten units of item n on line n, stocked if `product_groups` has an nth entry."""
    line_nos = range(1, len(pallets_by_line) + 1)
    shipment_lines = [
        {
            "ts_line_no": n,
            "transfer_line_no": n,
            "inv_mast_uid": n,
            "sku_qty_shipped": 10,
            "pallet_lines": [
                {"pallet_hdr_uid": uid, "sku_qty": qty} for uid, qty in pallets
            ],
        }
        for n, pallets in zip(line_nos, pallets_by_line)
    ]
    transfer = {
        "transfer_no": 1,
        "from_location_id": 10,
        "to_location_id": 20,
        "delete_flag": "N",
        "complete_flag": " n",
        "requested_lines": [
            {"line_no": n, "inv_mast_uid": n, "qty_to_transfer": 10} for n in line_nos
        ],
        "shipments": [{"transfer_shipment_no": 1, "shipment_lines": shipment_lines}],
    }
    return tables(
        transfer_hdr=[transfer],
        inv_mast=[{"inv_mast_uid": n} for n in line_nos],
        inv_loc=[
            {"inv_mast_uid": n, "location_id": 20, "product_group_id": group}
            for n, group in zip(line_nos, product_groups)
        ],
        **extra_tables,
    )


def test_line_on_two_pallets_counts_twice_except_in_lane_header(spark, tables):
    folder = make_transfer_tables(tables, [[(10, 4), (9, 5), (9, 1)]], ["A1"])
    manifest_df = transfers.transfer_manifest(spark, folder)
    assert values(
        manifest_df, "uid", "record_type", "pallet_qty", "qty_shipped", "notes"
    ) == [
        (1, "TL", 6, 10, None),
        (2, "TL", 4, 10, None),
        (3, "P", None, None, "1"),
        (4, "P", None, None, "1"),
        (5, "T", None, 20, "9,10"),
    ]
    header_df = transfers.transfer_lane_addresses(spark, folder)
    assert values(header_df, "line_count", "pallet_count") == [(1, 2)]


def test_family_percentages_are_rounded_independently(spark, tables):
    folder = make_transfer_tables(
        tables, [[(1, 1)]] * 8 + [[(2, 1)]] * 3, ["A1", *["B1"] * 7, None, "", "A1"]
    )
    assert values(
        transfers.pallet_family_mix(spark, folder), "pallet_hdr_uid", "family_mix"
    ) == [
        (1, "A:13%; B:88%"),
        (2, ":33%; :33%; A:33%"),
    ]


def test_summaries_group_by_linked_order_and_count_lines_excluded_from_manifest(
    spark, tables
):
    flags = {"cancel_flag": "N", "delete_flag": "N", "completed": "N"}
    link = {"po_no": 1, "po_line_number": 2, "connection_type": "T", **flags}
    folder = make_transfer_tables(
        tables, [[], [], []], ["A1", "A1"], oe_hdr=[{"order_no": 7, "po_links": [link]}]
    )
    summaries_df = transfers.transfer_summaries(spark, folder)
    assert values(
        summaries_df, "linked_order", "total_lines", "shipped_rows", "pallet_list"
    ) == [
        (0, 3, 1, None),
        (7, 3, 1, None),
    ]


def test_single_lane_matches_filtered_full_manifest(spark, small):
    all_rows = transfers.transfer_manifest(spark, small).collect()
    last_row = max(all_rows, key=lambda row: row.uid)
    source = last_row.from_location_id
    destination = last_row.to_location_id
    lane_df = transfers.transfer_manifest(
        spark, small, from_location=source, to_location=destination
    )
    assert_same_rows(
        lane_df.collect(),
        [
            r
            for r in all_rows
            if (r.from_location_id, r.to_location_id) == (source, destination)
        ],
    )
