"""Delivery manifests: the warehouse, stops, pick tickets and line items for each truck."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, lit, row_number

from depotkit.functions.decimals import QUANTITY_TYPE, exact_product, zero_if_null
from depotkit.operators.deliveries.lines import (
    DELIVERY_KEY,
    STOP_KEY,
    delivery_lines,
    get_stops,
)
from depotkit.operators.masters import get_contact_names
from depotkit.plans.staging import stage
from depotkit.sources import Snapshot

# Maps each manifest address column to its source columns in the order and address tables.
ADDRESS_SOURCES = {
    "ship2_name": ("ship2_name", "address_name"),
    "ship2_add1": ("ship2_add1", "phys_address1"),
    "ship2_add2": ("ship2_add2", "phys_address2"),
    "ship2_city": ("ship2_city", "phys_city"),
    "ship2_state": ("ship2_state", "phys_state"),
    "ship2_postal_code": ("ship2_zip", "phys_postal_code"),
    "ship2_phone": ("ship_to_phone", "central_phone_number"),
}

MANIFEST_COLUMNS = [
    "record_type",
    "record_sequence",
    *STOP_KEY,
    "pick_ticket_no",
    "location_id",
    "order_no",
    "inv_mast_uid",
    "ship_quantity",
    "line_number",
    "oe_line_no",
    "item_id",
    "item_desc",
    "weight",
    "serial_list",
    *ADDRESS_SOURCES,
    "ship2_contact",
    "po_no",
    "job_name",
    "driver_id",
    "driver_name",
    "route_name",
    "vehicle_id",
]


def _line_weight() -> Column:
    return exact_product(zero_if_null("ship_quantity"), zero_if_null("weight"))


def aggregate_stop_tickets(lines: DataFrame) -> DataFrame:
    """Aggregate quantity, line count and weight by stop and ticket."""
    return lines.groupBy(*STOP_KEY, "pick_ticket_no", "location_id", "order_no").agg(
        F.sum("ship_quantity").alias("ship_quantity"),
        count("*").alias("line_count"),
        F.sum(_line_weight()).alias("total_weight"),
    )


def with_recipients(erp: Snapshot, tickets: DataFrame) -> DataFrame:
    """Add order references, ship-to address and contact, dropping tickets with no order."""
    address_columns = [
        col(source).alias(name) for name, (source, _) in ADDRESS_SOURCES.items()
    ]
    orders = erp.oe_hdr.select(
        "order_no", "contact_id", "po_no", "job_name", *address_columns
    )
    contacts = get_contact_names(erp, "contact_id", "ship2_contact")
    return tickets.join(orders, "order_no").join(
        contacts.withColumn("has_contact", lit(True)), "contact_id", "left"
    )


def compute_ticket_totals(tickets: DataFrame) -> DataFrame:
    """Compute totals for tickets with a known contact, given the output of `with_recipients`.

    Totals are summed across the whole delivery, so a ticket listed at two stops of the same
    delivery shows doubled totals at both.
    """
    ticket_window = Window.partitionBy("delivery_uid", "pick_ticket_no")
    return tickets.where("has_contact").select(
        *STOP_KEY,
        "pick_ticket_no",
        "order_no",
        F.sum("ship_quantity")
        .over(ticket_window)
        .cast(QUANTITY_TYPE)
        .alias("ship_quantity"),
        F.sum("line_count").over(ticket_window).alias("line_count"),
        F.sum("total_weight")
        .over(ticket_window)
        .cast(QUANTITY_TYPE)
        .alias("total_weight"),
        "po_no",
        "job_name",
        "ship2_contact",
    )


def get_stop_addresses(tickets: DataFrame) -> DataFrame:
    """Return the distinct ship-to addresses per stop for orders with a known contact."""
    return tickets.where("has_contact").select(*STOP_KEY, *ADDRESS_SOURCES).distinct()


def get_trip_warehouses(erp: Snapshot, tickets: DataFrame) -> DataFrame:
    """Return each trip's origin warehouses, where the driver and warehouse address are known."""
    address_columns = [
        col(source).alias(name) for name, (_, source) in ADDRESS_SOURCES.items()
    ]
    warehouses = erp.address.select(
        col("address_id").alias("location_id"), *address_columns
    )
    return (
        tickets.select("delivery_uid", "location_id")
        .distinct()
        .join(erp.delivery, "delivery_uid")
        .join(get_contact_names(erp, "driver_id", "driver_name"), "driver_id")
        .join(warehouses, "location_id")
        .select(
            *DELIVERY_KEY,
            "location_id",
            *ADDRESS_SOURCES,
            "driver_id",
            "driver_name",
            "route_name",
            "vehicle_id",
        )
        .fillna("", ["route_name", "vehicle_id"])
    )


def delivery_manifest(erp: Snapshot) -> DataFrame:
    """Build the manifest by unioning warehouse (W), stop (S), ticket (P) and line (L) records.

    On P records `line_number` holds the ticket's line count and `weight` its total weight.
    """
    lines = stage(delivery_lines(erp))
    tickets = stage(with_recipients(erp, aggregate_stop_tickets(lines)))
    totals = compute_ticket_totals(tickets).withColumnsRenamed(
        {"line_count": "line_number", "total_weight": "weight"}
    )
    record_dfs = [
        _with_record_type("W", 0, get_trip_warehouses(erp, tickets)),
        _with_record_type("S", 10, get_stop_addresses(tickets)),
        _with_record_type("P", 10, totals),
        _with_record_type("L", 30, lines),
    ]
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union, record_dfs).select(MANIFEST_COLUMNS)


def _with_record_type(record_type: str, sequence: int, df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"record_type": lit(record_type), "record_sequence": lit(sequence).cast("long")}
    )


def compute_load_by_stop(erp: Snapshot) -> DataFrame:
    """Compute the load weight before and after each stop, including stops with no lines."""
    stop_totals = (
        delivery_lines(erp)
        .groupBy("stop_uid")
        .agg(
            count("*").alias("line_count"),
            count_if(zero_if_null("weight") == 0).alias("unweighed_lines"),
            F.sum(_line_weight()).cast(QUANTITY_TYPE).alias("stop_weight"),
        )
    )
    measure_columns = stop_totals.drop("stop_uid").columns
    route_window = Window.partitionBy("delivery_uid").orderBy(
        asc_nulls_last("delivery_order"), "stop_uid"
    )
    full_route_window = route_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_weight = F.sum("stop_weight").over(full_route_window) - F.sum(
        "stop_weight"
    ).over(route_window)
    return (
        get_stops(erp)
        .join(stop_totals, "stop_uid", "left")
        .withColumns({name: zero_if_null(name) for name in measure_columns})
        .select(
            *DELIVERY_KEY,
            "stop_uid",
            row_number().over(route_window).cast("long").alias("stop_position"),
            *measure_columns,
            (remaining_weight + col("stop_weight"))
            .cast(QUANTITY_TYPE)
            .alias("weight_on_arrival"),
            remaining_weight.cast(QUANTITY_TYPE).alias("weight_on_departure"),
        )
    )
