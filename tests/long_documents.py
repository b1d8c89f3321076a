"""Test data with one order, ticket, transfer, receipt and delivery, each with very large arrays."""

OPEN_FLAGS = {"cancel_flag": "N", "delete_flag": "N", "completed": "N"}


def generate_long_documents(num_lines):
    """Return rows by table name for documents with `num_lines` lines each.

    Line n of each document has item n and serial Sn. Order line n depends on transfer line n.
    """
    line_nos = range(1, num_lines + 1)
    order = {
        "order_no": 1,
        "customer_id": 1,
        "contact_id": 1,
        "order_lines": [
            {"line_no": n, "inv_mast_uid": n, "qty_ordered": 2} for n in line_nos
        ],
        "serials": [
            {"line_no": n, "document_type": "OR", "serial_number": f"S{n}"}
            for n in line_nos
        ],
        "po_links": [
            {
                "line_number": n,
                "po_no": 1,
                "po_line_number": n,
                "connection_type": "T",
                **OPEN_FLAGS,
            }
            for n in line_nos
        ],
    }
    ticket_lines = [
        {"line_number": n, "oe_line_no": n, "inv_mast_uid": n, "ship_quantity": n % 2}
        for n in line_nos
    ]
    shipment_lines = [
        {
            "ts_line_no": n,
            "transfer_line_no": n,
            "inv_mast_uid": n,
            "sku_qty_shipped": n % 3,
            "pallet_lines": [
                {"pallet_hdr_uid": n // 9, "serial_number": f"S{n}", "sku_qty": 1}
            ],
        }
        for n in line_nos
    ]
    transfer = {
        "transfer_no": 1,
        "from_location_id": 10,
        "to_location_id": 20,
        "delete_flag": "N",
        "complete_flag": "N",
        "requested_lines": [
            {"line_no": n, "inv_mast_uid": n, "qty_to_transfer": 1} for n in line_nos
        ],
        "shipments": [{"transfer_shipment_no": 1, "shipment_lines": shipment_lines}],
    }
    applications = [{"invoice_no": str(n), "applied_amount": 1} for n in line_nos]
    pick = {"document_type": "PT", "document_no": 1, "rf_qty_picked": 6, "unit_size": 2}
    return {
        "inv_mast": [{"inv_mast_uid": n} for n in line_nos],
        "inv_loc": [{"inv_mast_uid": n, "location_id": 20} for n in line_nos],
        "address": [
            {"address_id": 1, "address_type": "C", "contacts": [{"contact_id": 1}]}
        ],
        "oe_hdr": [order],
        "oe_pick_ticket": [
            {"pick_ticket_no": 1, "order_no": 1, "ticket_lines": ticket_lines}
        ],
        "delivery": [
            {"delivery_uid": 1, "stops": [{"stop_uid": 1, "pick_ticket_nos": line_nos}]}
        ],
        "document_line_bin": [{**pick, "line_no": n} for n in line_nos],
        "transfer_hdr": [transfer],
        "payments": [
            {"payment_no": 1, "payment_type": "R", "applications": applications}
        ],
    }
