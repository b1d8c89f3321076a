"""Tests for user-defined input layouts: reordered fields, custom fields and flat tables."""

import json
from decimal import Decimal

import pytest
from pyspark.sql.types import ArrayType, StructField, StructType

from depotkit.catalog import ENTRY_POINTS
from depotkit.operators.deliveries.manifest import delivery_manifest
from depotkit.operators.items.serials import serial_history
from depotkit.operators.payments.receipts import latest_receipts
from depotkit.operators.transfers.manifest import transfer_manifest
from depotkit.sources import Snapshot, open_snapshot
from depotkit.sources.flat_layout import read_layout
from depotkit.sources.schemas import SCHEMAS
from tests.support import assert_meets_specification, values


def reverse_fields(data_type):
    if isinstance(data_type, ArrayType):
        return ArrayType(reverse_fields(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, reverse_fields(f.dataType)) for f in data_type][::-1]
        )
    return data_type


@pytest.mark.parametrize(
    ("name", "report"),
    [
        ("delivery_manifest", delivery_manifest),
        ("transfer_manifest", transfer_manifest),
        ("serial_history", serial_history),
        ("payment_receipts", latest_receipts),
    ],
)
def test_reports_are_independent_of_field_order(spark, awkward, name, report):
    source = open_snapshot(spark, awkward)
    reordered_dfs = {
        table: source[table].to(reverse_fields(schema))
        for table, schema in SCHEMAS.items()
    }
    assert (
        assert_meets_specification(
            report(Snapshot(spark, **reordered_dfs)), awkward, name
        )
        > 0
    )


def test_default_layout_covers_all_tables_and_nested_fields():
    def covers_schema(table_layout, struct_type):
        field_types = {
            f.name: getattr(f.dataType, "elementType", f.dataType) for f in struct_type
        }
        nested_fields = {
            f.name
            for f in struct_type
            if isinstance(f.dataType, (ArrayType, StructType))
        }
        return set(table_layout.children) == nested_fields and all(
            covers_schema(child, field_types[name])
            for name, child in table_layout.children.items()
            if isinstance(field_types[name], StructType)
        )

    layout = read_layout()
    assert all(covers_schema(layout[name], schema) for name, schema in SCHEMAS.items())


def test_flat_tables_are_nested_using_custom_join_keys(spark, tmp_path, output):
    flat_tables = {
        "trip": (
            "id int, number int, deleted string",
            [(1, 100, "N"), (2, 200, "N"), (3, 3, "Y")],
        ),
        "trip_extra": ("trip_id int, route string", [(1, "North")]),
        "halt": (
            "id int, trip_id int, place int",
            [(11, 1, 2), (12, 1, 1), (13, 9, 1)],
        ),
        "halt_ticket": (
            "halt_id int, ticket decimal(9)",
            [(11, Decimal(8)), (11, Decimal(7))],
        ),
    }
    for name, (schema, rows) in flat_tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    ticket_layout = {
        "table": "halt_ticket",
        "on": {"id": "halt_id"},
        "columns": {"entry": "ticket"},
    }
    stop_layout = {
        "table": "halt",
        "on": {"id": "trip_id"},
        "columns": {"stop_uid": "id", "delivery_order": "place"},
        "order_by": ["place"],
        "children": {"pick_ticket_nos": ticket_layout},
    }
    route_join = {
        "table": "trip_extra",
        "on": {"id": "trip_id"},
        "columns": {"route_name": "route"},
    }
    null_columns = {"driver_id": "null", "vehicle_id": "null"}
    trip_layout = {
        "table": "trip",
        "where": "deleted = 'N'",
        "columns": {"delivery_uid": "id", "delivery_no": "number", **null_columns},
        "joins": [route_join],
        "children": {"stops": stop_layout},
    }
    layout_path = tmp_path / "layout.json"
    layout_path.write_text(json.dumps({"delivery": trip_layout}))

    report_df = ENTRY_POINTS["load_flat_tables"](
        spark, str(tmp_path), output=output, layout=layout_path
    )
    assert values(open_snapshot(spark, output).delivery) == [
        (1, 100, None, "North", None, [(12, 1, None), (11, 2, [7, 8])]),
        (2, 200, None, None, None, None),
    ]
    assert values(report_df) == [
        ("halt", 3, 0, 1, 2),
        ("halt_ticket", 2, 0, 0, 2),
        ("trip", 2, 0, 0, 2),
    ]
