"""Tests for loading flat header and line tables: rejected rows, loaded rows and validation errors."""

import json
import re
from dataclasses import replace
from decimal import Decimal

import pytest

from depotkit import TableStore
from depotkit.sources import Draft, flat_tables, open_snapshot
from depotkit.sources.flat_layout import flatten_table, read_layout
from depotkit.sources.flat_tables import (
    LOAD_REPORT,
    REJECTED_ROWS_TABLE,
    make_file_reader,
    load_flat_tables,
)
from depotkit.sources.schemas import SCHEMAS, SchemaMismatch
from tests.support import ts, values
from tests.test_load_archive import make_line, make_shipment, make_transfer

LAYOUT = read_layout()
TICKETS = LAYOUT["oe_pick_ticket"]
TICKET_LINES = TICKETS.children["ticket_lines"]


def flatten_tables(spark, folder, *names):
    snapshot = open_snapshot(spark, folder)
    return {
        table: flat.rows
        for name in names
        for table, flat in flatten_table(snapshot, name).items()
    }


def load(spark, output, reader, *names):
    return load_flat_tables(
        TableStore(spark, output), reader, {name: LAYOUT[name] for name in names}
    )


def make_csv_reader(spark, folder, **tables):
    for name, lines in tables.items():
        (folder / f"{name}.csv").write_text("\n".join(lines) + "\n")
    return make_file_reader(spark, str(folder), "csv")


@pytest.fixture
def ticket_files(spark, tmp_path):
    # The malformed records are synthetic test data.
    return make_csv_reader(
        spark,
        tmp_path,
        oe_pick_ticket=[
            "order_no,pick_ticket_no,location_id",
            "7,1,",
            ",2,10",
            "x,3,10",
            "7,4",
        ],
        oe_pick_ticket_detail=[
            "pick_ticket_no,line_number,oe_line_no,inv_mast_uid,ship_quantity,qty_to_pick",
            *["1,10,1,5,0.000000001,", "1,2,1,5,1,1", "1,3,1,5,many,1"],
            *["2,1,1,5,1,1", "3,1,1,5,1,1", "9,1,1,5,1,1", ",1,1,5,1,1"],
        ],
    )


def test_default_layout_has_32_tables_without_nested_columns(spark, empty):
    tables = flatten_tables(spark, empty, *SCHEMAS)
    assert len(tables) == 32
    assert not [
        dtype for df in tables.values() for _, dtype in df.dtypes if "<" in dtype
    ]


def test_flat_table_scan_prunes_nested_arrays(spark, empty, capsys):
    flatten_tables(spark, empty, "transfer_hdr")["transfer_shipment_hdr"].explain(
        "formatted"
    )
    (read_schema,) = re.findall("ReadSchema: .*", capsys.readouterr().out)
    assert "ship_date" in read_schema and "_lines" not in read_schema


def test_invalid_rows_are_rejected_with_reason(spark, ticket_files, output):
    version = load(spark, output, ticket_files, "oe_pick_ticket")
    assert values(version.snapshot().oe_pick_ticket) == [
        (1, None, 7, [(2, 1, 5, 1, 1), (10, 1, 5, Decimal("0.000000001"), None)])
    ]
    assert values(version.table(LOAD_REPORT)) == [
        ("oe_pick_ticket", 4, 3, 0, 1),
        ("oe_pick_ticket_detail", 7, 1, 4, 2),
    ]
    rejected_df = version.table(REJECTED_ROWS_TABLE)
    assert values(rejected_df, "outcome", "reason") == [
        *[("orphaned", "no loaded parent has its pick_ticket_no")] * 4,
        ("quarantined", "order_no is no bigint"),
        ("quarantined", "order_no is null"),
        ("quarantined", "ship_quantity is no decimal(19,9)"),
        ("quarantined", "unparsable"),
    ]
    (invalid_record,) = values(
        rejected_df.where("reason = 'order_no is no bigint'"), "record"
    )
    assert json.loads(invalid_record) == {
        "order_no": "x",
        "pick_ticket_no": "3",
        "location_id": "10",
    }


def test_lossy_numeric_cast_is_rejected(spark, output):
    schema = "change_id decimal(5,1), invoice_no string, changed_at string"
    rows = [
        (Decimal("1.0"), "007", "2024-03-10 02:30:00"),
        (Decimal("1.5"), "008", None),
    ]
    changes_df = spark.createDataFrame(rows, schema)
    changes_df = changes_df.selectExpr(
        "*", "null AS printed_date", "' a' AS changed_by"
    )
    version = load(spark, output, lambda table: changes_df, "invoice_changes")
    loaded_df = version.snapshot().invoice_changes
    assert values(loaded_df) == [(1, "007", None, " a", ts("2024-03-10 02:30"))]
    assert values(version.table(REJECTED_ROWS_TABLE), "reason") == [
        "change_id is no bigint"
    ]


def test_row_counts_reconcile_with_nested_orphans_and_duplicates(
    spark, tables, output, as_if_large
):
    valid = make_transfer(
        1, make_shipment(11, make_line(1, 2, 5, 5)), requested_lines=None
    )
    no_destination = make_transfer(
        2,
        make_shipment(12, make_line(1, 2, 6)),
        to_location_id=None,
        requested_lines=None,
    )
    flat_dfs = flatten_tables(
        spark, tables(transfer_hdr=[valid, no_destination]), "transfer_hdr"
    )
    flat_dfs["transfer_hdr"] = flat_dfs["transfer_hdr"].union(flat_dfs["transfer_hdr"])
    for _ in range(2):
        version = load(spark, output, flat_dfs.get, "transfer_hdr")
        assert values(version.table(LOAD_REPORT)) == [
            ("pallet_line", 3, 0, 1, 2),
            ("transfer_hdr", 4, 2, 0, 2),
            ("transfer_line", 0, 0, 0, 0),
            ("transfer_shipment_hdr", 2, 0, 1, 1),
            ("transfer_shipment_line", 2, 0, 1, 1),
        ]
        assert values(version.snapshot().transfer_hdr, "transfer_no") == [1, 1]
        assert version.table(REJECTED_ROWS_TABLE).count() == 5


def test_children_of_duplicate_headers_attach_to_one_row(
    spark, tables, output, as_if_large
):
    order = {
        "order_no": 1,
        "order_lines": [{"line_no": 1}],
        "serials": [{}],
        "po_links": [{}, {}],
    }
    flat_dfs = flatten_tables(
        spark, tables(oe_hdr=[order, *[{"order_no": 1}] * 199]), "oe_hdr"
    )
    loaded_df = load(spark, output, flat_dfs.get, "oe_hdr").snapshot().oe_hdr
    sizes_df = loaded_df.selectExpr(
        [f"array_size({name})" for name in LAYOUT["oe_hdr"].children]
    )
    assert values(sizes_df) == [(None, None, None)] * 199 + [(1, 1, 2)]


def test_supplier_order_is_independent_of_row_and_column_order(spark, tables, output):
    ids = [7, 12, 3, 11, 10, 9, 8, 6, 5, 4, 2]
    item = {
        "inv_mast_uid": 1,
        "suppliers": [{"supplier_id": supplier_id} for supplier_id in ids],
    }
    flat_dfs = flatten_tables(spark, tables(inv_mast=[item]), "inv_mast")
    string_casts = [f"cast({name} AS string)" for name in flat_dfs["suppliers"].columns]
    flat_dfs["suppliers"] = (
        flat_dfs["suppliers"].sort("supplier_id").selectExpr(string_casts[::-1])
    )
    loaded_df = load(spark, output, flat_dfs.get, "inv_mast").snapshot().inv_mast
    assert values(loaded_df, "suppliers.supplier_id") == [ids]


@pytest.mark.parametrize(
    "layout",
    [
        {"absent": TICKETS},
        *[
            {"oe_pick_ticket": replace(TICKETS, **overrides)}
            for overrides in (
                {"table": "absent"},
                {"columns": {"order_no": "absent"}},
                {"columns": {"absent": "order_no"}},
                {"children": {"absent": TICKET_LINES}},
                {
                    "children": {
                        "ticket_lines": replace(
                            TICKET_LINES, on={"absent": "oe_line_no"}
                        )
                    }
                },
                {
                    "children": {
                        "ticket_lines": replace(TICKET_LINES, on={"order_no": "absent"})
                    }
                },
                {
                    "children": {
                        "ticket_lines": replace(TICKET_LINES, position="absent")
                    }
                },
            )
        ],
    ],
)
def test_layout_with_unknown_table_or_column_raises(
    spark, ticket_files, tmp_path, layout
):
    with pytest.raises(SchemaMismatch, match="absent"):
        load_flat_tables(
            TableStore(spark, str(tmp_path / "store")), ticket_files, layout
        )
    assert not (tmp_path / "store").exists()


def test_row_count_mismatch_prevents_publishing(
    spark, ticket_files, output, monkeypatch
):
    original_replace = Draft.replace

    def replace_without_rejected_rows(draft, **tables):
        original_replace(
            draft,
            **{
                name: df.where(str(name != REJECTED_ROWS_TABLE))
                for name, df in tables.items()
            },
        )

    monkeypatch.setattr(Draft, "replace", replace_without_rejected_rows)
    with pytest.raises(flat_tables.RowCountMismatch):
        load(spark, output, ticket_files, "oe_pick_ticket")
    assert not TableStore(spark, output).current().folders("oe_pick_ticket")
