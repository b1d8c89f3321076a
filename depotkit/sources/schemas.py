"""Declared schemas for the twelve ERP tables. Child tables are nested in the parent row."""

from collections.abc import Container, Mapping, Sequence

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
FLAG = StringType()
QTY = DecimalType(19, 9)
CNT = DecimalType(19, 0)
TIME = TimestampNTZType()


def record(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def entries(**fields: DataType) -> ArrayType:
    """Build an array-of-structs type for a nested child table."""
    return ArrayType(record(**fields))


AUDIT_COLUMNS = {
    "date_created": TIME,
    "created_by": TEXT,
    "date_last_modified": TIME,
    "last_maintained_by": TEXT,
}

SCHEMAS = {
    "inv_mast": record(
        inv_mast_uid=ID,
        item_id=TEXT,
        item_desc=TEXT,
        product_group_id=TEXT,
        net_weight=QTY,
        weight=QTY,
        substitutes=entries(sub_inv_mast_uid=ID, auto_discontinue=FLAG),
        accessories=entries(accessory_uid=ID, quantity=QTY, mandatory=FLAG),
        suppliers=entries(
            supplier_id=ID,
            unit_cost=QTY,
            list_price=QTY,
            future_cost=QTY,
            future_list_price=QTY,
            effective_date=TIME,
        ),
    ),
    "inv_loc": record(
        inv_mast_uid=ID,
        location_id=ID,
        qty_on_hand=QTY,
        qty_backordered=QTY,
        qty_allocated=QTY,
        qty_in_process=QTY,
        qty_in_transit=QTY,
        inv_min=QTY,
        inv_max=QTY,
        discontinued=FLAG,
        stockable=FLAG,
        sellable=FLAG,
        drp_item_flag=FLAG,
        replenishment_method=TEXT,
        purchase_class=TEXT,
        putaway_rank=TEXT,
        product_group_id=TEXT,
    ),
    "inv_period_usage": record(
        inv_period_usage_uid=ID,
        inv_mast_uid=ID,
        location_id=ID,
        demand_period=ID,
        inv_period_usage=QTY,
        inv_period_usage_this_location=QTY,
        filtered_usage=QTY,
        number_of_orders=CNT,
        number_of_hits=CNT,
        edited=FLAG,
        date_created=TIME,
        date_last_modified=TIME,
        last_maintained_by=TEXT,
        ledger=entries(
            sub_inv_mast_uid=ID,
            usage_copied=QTY,
            orders_copied=CNT,
            hits_copied=CNT,
            filtered_usage_copied=QTY,
            **AUDIT_COLUMNS,
        ),
    ),
    "address": record(
        address_id=ID,
        address_type=TEXT,
        address_name=TEXT,
        phys_address1=TEXT,
        phys_address2=TEXT,
        phys_city=TEXT,
        phys_state=TEXT,
        phys_postal_code=TEXT,
        central_phone_number=TEXT,
        email=TEXT,
        date_created=TIME,
        contacts=entries(contact_id=ID, first_name=TEXT, last_name=TEXT),
        price_rules=entries(
            rule_id=ID,
            rule_scope=TEXT,
            scope_key=TEXT,
            price_method=TEXT,
            rule_value=QTY,
            valid_from=TIME,
            valid_to=TIME,
        ),
        price_requests=entries(supplier_id=ID, product_group_id=TEXT),
        reviews=entries(other_id=ID, is_duplicate=BooleanType()),
    ),
    "oe_hdr": record(
        order_no=ID,
        customer_id=ID,
        contact_id=ID,
        order_date=TIME,
        expiration_date=TIME,
        is_quote=FLAG,
        cancel_flag=FLAG,
        po_no=TEXT,
        job_name=TEXT,
        ship2_name=TEXT,
        ship2_add1=TEXT,
        ship2_add2=TEXT,
        ship2_city=TEXT,
        ship2_state=TEXT,
        ship2_zip=TEXT,
        ship_to_phone=TEXT,
        order_lines=entries(
            line_no=ID,
            inv_mast_uid=ID,
            qty_ordered=QTY,
            qty_invoiced=QTY,
            qty_cancelled=QTY,
            disposition=TEXT,
        ),
        serials=entries(line_no=ID, document_type=TEXT, serial_number=TEXT),
        po_links=entries(
            line_number=ID,
            po_no=ID,
            po_line_number=ID,
            quantity_on_po=QTY,
            connection_type=TEXT,
            cancel_flag=FLAG,
            delete_flag=FLAG,
            completed=FLAG,
        ),
    ),
    "oe_pick_ticket": record(
        pick_ticket_no=ID,
        location_id=ID,
        order_no=ID,
        ticket_lines=entries(
            line_number=ID,
            oe_line_no=ID,
            inv_mast_uid=ID,
            ship_quantity=QTY,
            qty_to_pick=QTY,
        ),
    ),
    "delivery": record(
        delivery_uid=ID,
        delivery_no=ID,
        driver_id=ID,
        route_name=TEXT,
        vehicle_id=TEXT,
        stops=entries(stop_uid=ID, delivery_order=ID, pick_ticket_nos=ArrayType(ID)),
    ),
    "document_line_bin": record(
        document_no=ID,
        line_no=ID,
        document_type=TEXT,
        inv_mast_uid=ID,
        location_id=ID,
        bin_id=TEXT,
        quantity=QTY,
        rf_qty_picked=QTY,
        unit_size=QTY,
        user_id=TEXT,
        date_created=TIME,
    ),
    "transfer_hdr": record(
        transfer_no=ID,
        from_location_id=ID,
        to_location_id=ID,
        transfer_date=TIME,
        printed_date=TIME,
        delete_flag=FLAG,
        complete_flag=FLAG,
        requested_lines=entries(line_no=ID, inv_mast_uid=ID, qty_to_transfer=QTY),
        shipments=entries(
            transfer_shipment_no=ID,
            ship_date=TIME,
            planned_recpt_date=TIME,
            shipment_recpt_date=TIME,
            shipment_lines=entries(
                ts_line_no=ID,
                transfer_line_no=ID,
                inv_mast_uid=ID,
                sku_qty_shipped=QTY,
                sku_qty_received=QTY,
                pallet_lines=entries(
                    pallet_hdr_uid=ID,
                    pallet_status=TEXT,
                    serial_number=TEXT,
                    sku_qty=QTY,
                ),
            ),
        ),
    ),
    "invoice_hdr": record(
        invoice_no=TEXT,
        order_no=ID,
        customer_id=ID,
        invoice_date=TIME,
        total_amount=QTY,
        printed_date=TIME,
        audit_row=record(
            printed_by=TEXT,
            created_by=TEXT,
            date_created=TIME,
            last_maintained_by=TEXT,
            date_last_modified=TIME,
        ),
    ),
    "invoice_changes": record(
        change_id=ID,
        invoice_no=TEXT,
        printed_date=TIME,
        changed_by=TEXT,
        changed_at=TIME,
    ),
    "payments": record(
        payment_no=ID,
        payment_type=TEXT,
        address_id=ID,
        payment_date=TIME,
        amount=QTY,
        pay_method=TEXT,
        bank_account=ID,
        check_no=ID,
        void_flag=FLAG,
        applications=entries(invoice_no=TEXT, applied_amount=QTY),
    ),
}

# Primary key columns. The two log tables have none because rows may be delivered twice.
KEYS = {
    "inv_mast": ["inv_mast_uid"],
    "inv_loc": ["inv_mast_uid", "location_id"],
    "inv_period_usage": ["inv_period_usage_uid"],
    "address": ["address_id"],
    "oe_hdr": ["order_no"],
    "oe_pick_ticket": ["pick_ticket_no"],
    "delivery": ["delivery_uid"],
    "document_line_bin": [],
    "transfer_hdr": ["transfer_no"],
    "invoice_hdr": ["invoice_no"],
    "invoice_changes": [],
    "payments": ["payment_no"],
}

# Unique key of the elements in each nested array. Arrays not listed here may contain duplicates.
ENTRY_KEYS = {
    "substitutes": "sub_inv_mast_uid",
    "accessories": "accessory_uid",
    "suppliers": "supplier_id",
    "ledger": "sub_inv_mast_uid",
    "contacts": "contact_id",
    "price_rules": "rule_id",
    "reviews": "other_id",
    "order_lines": "line_no",
    "ticket_lines": "line_number",
    "stops": "stop_uid",
    "pick_ticket_nos": "pick_ticket_no",
    "requested_lines": "line_no",
    "shipments": "transfer_shipment_no",
    "shipment_lines": "ts_line_no",
}


def _flag_fields(data_type: DataType) -> set[str]:
    element_type = getattr(data_type, "elementType", data_type)
    fields = element_type.fields if isinstance(element_type, StructType) else []
    # FLAG and TEXT are equal as types, so compare by identity to tell them apart.
    flag_names = {field.name for field in fields if field.dataType is FLAG}
    return flag_names.union(*[_flag_fields(field.dataType) for field in fields])


# Names of all fields declared as flags, including nested fields.
FLAG_FIELDS = _flag_fields(record(**SCHEMAS))

# Status columns written by the last supersession run. These are not user-defined columns.
RUN_STATUS_COLUMNS = {
    "inv_period_usage": ["change_type", "amounts_changed"],
    "inv_loc": ["retired", "enabled"],
}


def reorder_fields(expected: DataType | None, actual: DataType) -> DataType:
    """Recursively reorder the fields of `actual` to match `expected`, with extra fields last."""
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        element_type = reorder_fields(expected.elementType, actual.elementType)
        return ArrayType(element_type, actual.containsNull)
    if not (isinstance(expected, StructType) and isinstance(actual, StructType)):
        return actual
    types = {field.name: field.dataType for field in expected}
    fields = [
        actual[name]
        for name in dict.fromkeys([*types, *actual.names])
        if name in actual.names
    ]
    return StructType(
        [
            StructField(
                f.name, reorder_fields(types.get(f.name), f.dataType), f.nullable
            )
            for f in fields
        ]
    )


def narrowed(
    schema: StructType, array_fields: Mapping[str, Sequence[str]]
) -> StructType:
    """Recursively prune each array named in `array_fields` to the listed fields."""

    def prune(field: StructField) -> DataType:
        element_type = getattr(field.dataType, "elementType", None)
        if not isinstance(element_type, StructType):
            return field.dataType
        selected = array_fields.get(field.name, element_type.names)
        return ArrayType(
            narrowed(
                StructType([f for f in element_type if f.name in selected]),
                array_fields,
            )
        )

    return record(**{field.name: prune(field) for field in schema})


def drop_fields(data_type: DataType, names: Container[str]) -> DataType:
    """Recursively drop the named fields from a data type."""
    if isinstance(data_type, ArrayType):
        return ArrayType(drop_fields(data_type.elementType, names))
    if not isinstance(data_type, StructType):
        return data_type
    remaining = [field for field in data_type if field.name not in names]
    return record(
        **{field.name: drop_fields(field.dataType, names) for field in remaining}
    )


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def find_schema_mismatches(
    expected: DataType, actual: DataType | None, path: str
) -> list[str]:
    """Recursively list missing fields and type mismatches. Extra fields are allowed."""
    if actual is None:
        return [f"{path} is missing"]
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        return find_schema_mismatches(expected.elementType, actual.elementType, path)
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        types = {field.name: field.dataType for field in actual}
        return [
            mismatch
            for field in expected
            for mismatch in find_schema_mismatches(
                field.dataType, types.get(field.name), f"{path}.{field.name}"
            )
        ]
    if expected != actual:
        return [f"{path} is {actual.simpleString()}, not {expected.simpleString()}"]
    return []
