"""Tests for assigning load numbers to transfer shipments and reading archived loads."""

from decimal import Decimal

import pytest

from depotkit.operators.transfers import loads
from depotkit.operators.transfers.queries import archived_loads, transfer_load_archive
from depotkit.sources import Draft
from tests.support import ts, values

TOTALS = ["load_no", "transfer_count", "pallet_count", "last_ship_date", "load_weight"]


def make_line(line_no, quantity, *pallet_uids, requested=1):
    return {
        "ts_line_no": line_no,
        "transfer_line_no": requested,
        "inv_mast_uid": 9,
        "sku_qty_shipped": quantity,
        "pallet_lines": [{"pallet_hdr_uid": uid} for uid in pallet_uids] or None,
    }


def make_shipment(shipment_no, *lines, day=None):
    return {
        "transfer_shipment_no": shipment_no,
        "ship_date": day,
        "shipment_lines": lines or None,
    }


def make_transfer(transfer_no, *shipments, **overrides):
    return {
        "transfer_no": transfer_no,
        "from_location_id": 1,
        "to_location_id": 2,
        "delete_flag": "n ",
        "requested_lines": [
            {"line_no": 1, "inv_mast_uid": 1},
            {"line_no": 2, "inv_mast_uid": 7},
        ],
        "shipments": shipments,
        **overrides,
    }


def make_load_tables(tables, receipt_date=None):
    min_qty = "0.000000001"
    transfers = [
        make_transfer(
            1,
            make_shipment(12, make_line(1, 2, 1, 1, 2)),
            make_shipment(13, make_line(1, 4, 3), make_line(2, 2)),
        ),
        make_transfer(
            2,
            make_shipment(11, make_line(1, 6, 2, 3, None), day="2024-01-02"),
            complete_flag="Y",
        ),
        make_transfer(3, make_shipment(14, make_line(1, 8, 1)), to_location_id=3),
        make_transfer(4, make_shipment(10, make_line(1, 1, 3, 4)), delete_flag="Y"),
        make_transfer(
            5,
            make_shipment(
                15, make_line(1, 1, 4, None, requested=2), make_line(2, 1, requested=3)
            ),
        ),
        make_transfer(
            6,
            make_shipment(16),
            make_shipment(
                17, make_line(1, min_qty), make_line(2, min_qty), make_line(3, min_qty)
            ),
        ),
        make_transfer(7, make_shipment(18, make_line(1, 1, 1)), from_location_id=None),
    ]
    for row in transfers:
        row["shipments"] = [
            shipment | {"shipment_recpt_date": receipt_date}
            for shipment in row["shipments"]
        ]
    items = [
        {"inv_mast_uid": 1, "item_id": "A", "weight": 0.5},
        {"inv_mast_uid": 9, "weight": 99},
    ]
    return tables(transfer_hdr=transfers, inv_mast=items)


@pytest.mark.parametrize("received", [None, "2024-02-01"])
def test_shipments_sharing_pallets_in_same_lane_form_one_load(spark, tables, received):
    archive_df = transfer_load_archive(spark, make_load_tables(tables, received))
    assert values(archive_df, "transfer_shipment_no", *TOTALS) == [
        (11, 11, 2, 3, ts("2024-01-02"), 7),
        (12, 11, 2, 3, ts("2024-01-02"), 7),
        (13, 11, 2, 3, ts("2024-01-02"), 7),
        (14, 14, 1, 1, None, 4),
        (15, 15, 1, 1, None, 0),
        (16, 16, 1, 0, None, 0),
        (17, 17, 1, 0, None, Decimal("0.000000002")),
    ]


def test_archived_load_is_readable_after_failed_run(spark, tables, output, monkeypatch):
    transfer_load_archive(spark, make_load_tables(tables), output=output)
    original_replace = Draft.replace

    def fail_on_contents_write(draft, **table_dfs):
        if loads.LOAD_CONTENTS_TABLE in table_dfs:
            raise OSError("stopped")
        original_replace(draft, **table_dfs)

    monkeypatch.setattr(Draft, "replace", fail_on_contents_write)
    with pytest.raises(OSError, match="stopped"):
        transfer_load_archive(spark, tables(), output=output)

    columns = ["transfer_shipment_no", "ts_line_no", "item_id", "qty_shipped"]
    load_df = archived_loads(spark, output, load_no=11)
    assert values(load_df, *columns, "pallet_lines.pallet_hdr_uid") == [
        (11, 1, "A", 6, [2, 3, None]),
        (12, 1, "A", 2, [1, 1, 2]),
        (13, 1, "A", 4, [3]),
        (13, 2, "A", 2, None),
    ]
    assert values(archived_loads(spark, output, load_no=16), *columns) == [
        (16, None, None, None)
    ]
    assert archived_loads(spark, output).count() == 11


def test_long_chain_and_hot_pallet_key_each_form_one_load(spark, tables, as_if_large):
    chained_transfers = [
        make_transfer(n, make_shipment(n, make_line(1, 2, n, n + 1)))
        for n in range(1, 41)
    ]
    hot_key_transfers = [
        make_transfer(n, make_shipment(n, make_line(1, 2, 0)))
        for n in range(1000, 4000)
    ]
    archive_df = transfer_load_archive(
        spark, tables(transfer_hdr=chained_transfers + hot_key_transfers)
    )
    assert values(archive_df.groupBy(TOTALS[:3]).count()) == [
        (1, 40, 41, 40),
        (1000, 3000, 1, 3000),
    ]
