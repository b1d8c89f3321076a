"""Detect missing data that causes silent omissions from delivery manifests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, inline, lit

from depotkit.functions.lists import length, true_condition_names
from depotkit.operators.deliveries.lines import (
    DELIVERY_KEY,
    get_listed_tickets,
    get_stops,
)
from depotkit.sources import Snapshot

GAP_COLUMNS = [*DELIVERY_KEY, "stop_uid", "pick_ticket_no", "line_number", "reason"]


def find_manifest_gaps(snapshot: Snapshot) -> DataFrame:
    """Return one row per missing driver, stop, ticket, line, address, order, contact or item."""
    contacts = snapshot.address.select(explode("contacts.contact_id"))
    pick_tickets = snapshot.narrowed(
        "oe_pick_ticket", ticket_lines=["line_number", "inv_mast_uid"]
    )
    tickets = get_listed_tickets(snapshot).join(
        pick_tickets.withColumn("ticket_found", lit(True)), "pick_ticket_no", "left"
    )

    delivery_gaps = _with_key_found_flag(
        snapshot.delivery, "driver_id", contacts
    ).select(
        *DELIVERY_KEY,
        _explode_reasons(
            no_driver=_is_missing("driver_id"), no_stops=length("stops") == 0
        ),
    )
    stop_gaps = get_stops(snapshot).select(
        *DELIVERY_KEY,
        "stop_uid",
        _explode_reasons(empty_stop=length("pick_ticket_nos") == 0),
    )
    line_gaps = (
        tickets.select(
            *DELIVERY_KEY, "stop_uid", "pick_ticket_no", inline("ticket_lines")
        )
        .join(snapshot.inv_mast, "inv_mast_uid", "left_anti")
        .withColumn("reason", lit("no_item"))
        .select(GAP_COLUMNS)
    )
    gaps = line_gaps
    for parent_gaps in (
        _find_ticket_gaps(snapshot, tickets, contacts),
        stop_gaps,
        delivery_gaps,
    ):
        gaps = gaps.unionByName(parent_gaps, allowMissingColumns=True)
    return gaps


def _find_ticket_gaps(
    snapshot: Snapshot, tickets: DataFrame, contacts: DataFrame
) -> DataFrame:
    orders = snapshot.oe_hdr.select(
        "order_no", "contact_id", lit(True).alias("order_found")
    )
    tickets = _with_key_found_flag(
        tickets.join(orders, "order_no", "left"), "contact_id", contacts
    )
    tickets = _with_key_found_flag(
        tickets, "location_id", snapshot.address.select("address_id")
    )
    ticket_found = col("ticket_found")
    return tickets.select(
        *DELIVERY_KEY,
        "stop_uid",
        "pick_ticket_no",
        _explode_reasons(
            no_ticket=ticket_found.isNull(),
            no_lines=ticket_found & (length("ticket_lines.line_number") == 0),
            no_address=ticket_found & _is_missing("location_id"),
            no_order=ticket_found & col("order_found").isNull(),
            no_contact=col("order_found") & _is_missing("contact_id"),
        ),
    )


def _with_key_found_flag(df: DataFrame, key: str, lookup_keys: DataFrame) -> DataFrame:
    """Add the `<key>_found` flag for `_is_missing`: true if `key` is in the lookup, else null."""
    return df.join(
        lookup_keys.toDF(key).withColumn(f"{key}_found", lit(True)), key, "left"
    )


def _is_missing(key: str) -> Column:
    return col(f"{key}_found").isNull()


def _explode_reasons(**conditions: Column) -> Column:
    return explode(true_condition_names(**conditions)).alias("reason")
