"""Delivery line items, the base dataset for all other delivery reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    inline,
    struct,
    transform,
    when,
)

from depotkit.functions.lists import group_entries, concat_distinct, left_join_arrays
from depotkit.operators.bins.picks import get_unconfirmed_picks
from depotkit.plans.joins import join_summary
from depotkit.plans.staging import stage_measured
from depotkit.sources import Snapshot

DELIVERY_KEY = ["delivery_uid", "delivery_no"]
STOP_KEY = [*DELIVERY_KEY, "stop_uid", "delivery_order"]


def filter_to_delivery(erp: Snapshot, delivery_no: int | None) -> Snapshot:
    """Filter the snapshot to one delivery, or return it unchanged if `delivery_no` is None.

    The delivery's tickets are staged so that Spark knows their size and can filter the large
    tables without shuffling them. Min/max key filters let the scans skip row groups.
    """
    if delivery_no is None:
        return erp
    erp = erp.with_tables(
        delivery=erp.delivery.where(col("delivery_no") == delivery_no)
    )
    listed_tickets, ticket_bounds = stage_measured(
        get_listed_tickets(erp), _key_bounds("pick_ticket_no")
    )
    tickets = erp.oe_pick_ticket.where(col("pick_ticket_no").between(*ticket_bounds))
    tickets, order_bounds = stage_measured(
        tickets.join(listed_tickets, "pick_ticket_no", "left_semi"),
        _key_bounds("order_no"),
    )
    orders = erp.oe_hdr.where(col("order_no").between(*order_bounds))
    lines = tickets.select(inline("ticket_lines"))
    return erp.with_tables(
        oe_pick_ticket=tickets,
        oe_hdr=orders.join(tickets, "order_no", "left_semi"),
        inv_mast=erp.inv_mast.join(lines, "inv_mast_uid", "left_semi"),
        document_line_bin=erp.document_line_bin.where(
            col("document_no").between(*ticket_bounds)
        ),
    )


def _key_bounds(key: str) -> Column:
    return struct(F.min(key), F.max(key))


def get_stops(erp: Snapshot) -> DataFrame:
    """Return one row per stop, with its array of pick ticket numbers."""
    return erp.delivery.select(*DELIVERY_KEY, inline("stops"))


def get_listed_tickets(erp: Snapshot) -> DataFrame:
    """Explode each stop into one row per listed pick ticket number."""
    return get_stops(erp).select(
        *STOP_KEY, explode("pick_ticket_nos").alias("pick_ticket_no")
    )


def get_loaded_tickets(erp: Snapshot) -> DataFrame:
    """Return one row per stop and ticket with a known item, without reading the scanner log."""
    lines = erp.narrowed("oe_pick_ticket", ticket_lines=["inv_mast_uid"]).select(
        "pick_ticket_no", "location_id", "order_no", inline("ticket_lines")
    )
    tickets = (
        lines.join(erp.inv_mast, "inv_mast_uid", "left_semi")
        .drop("inv_mast_uid")
        .distinct()
    )
    return join_summary(get_listed_tickets(erp), tickets, "pick_ticket_no")


def _serial_lists() -> Column:
    """Group an order's sold serial numbers into an array of (oe_line_no, serial_list) structs."""
    sold_serials = F.filter(
        "serials",
        lambda serial: (serial["document_type"] == "OR")
        & serial["line_no"].isNotNull()
        & serial["serial_number"].isNotNull(),
    )
    return transform(
        group_entries(sold_serials, lambda serial: serial["line_no"]),
        lambda serials: struct(
            serials[0]["line_no"].alias("oe_line_no"),
            concat_distinct(serials["serial_number"], ", ").alias("serial_list"),
        ),
    )


def get_order_line_serials(erp: Snapshot) -> DataFrame:
    """Return the serial numbers sold on each order line, omitting lines with none."""
    return erp.oe_hdr.select("order_no", inline(_serial_lists()))


def delivery_lines(erp: Snapshot) -> DataFrame:
    """Return each delivery's ticket lines, excluding those with a missing ticket, order or item.

    Unconfirmed lines have a shipped quantity of 0, so they fall back to the last scanned quantity,
    then to the quantity to pick. Serial numbers are recorded per order line, so a line split
    across two tickets lists all of its serial numbers on both.
    """
    orders = erp.oe_hdr.select(
        "order_no", "po_no", "job_name", _serial_lists().alias("sold")
    )
    items = erp.inv_mast.select(
        "inv_mast_uid", "item_id", "item_desc", col("net_weight").alias("weight")
    )
    lines = left_join_arrays(
        "ticket_lines", "picks", on=("line_number", "line_number"), name="pick"
    )
    lines = left_join_arrays(
        lines, "sold", on=("oe_line_no", "oe_line_no"), name="serials"
    )
    quantity = when(
        col("ship_quantity") == 0,
        coalesce("pick.qty_picked", "qty_to_pick", "ship_quantity"),
    ).otherwise(col("ship_quantity"))
    listed_tickets = join_summary(
        get_listed_tickets(erp), get_unconfirmed_picks(erp), "pick_ticket_no", "left"
    )
    # Join everything except items before exploding the lines, to shuffle far fewer rows.
    return (
        join_summary(erp.oe_pick_ticket, listed_tickets, "pick_ticket_no")
        .join(orders, "order_no")
        .select("*", inline(lines))
        .withColumns(
            {"ship_quantity": quantity, "serial_list": col("serials.serial_list")}
        )
        .join(items, "inv_mast_uid")
        .select(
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
            "po_no",
            "job_name",
            "serial_list",
        )
    )
