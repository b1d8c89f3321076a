"""Transfer and shipment queries and column expressions shared by the transfer reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, flatten, inline, transform

from depotkit.functions.flags import all_not_null, is_no
from depotkit.functions.lists import list_sum, empty_if_null
from depotkit.functions.times import hours_between
from depotkit.sources import Snapshot

LANE_KEY = ["from_location_id", "to_location_id"]
SHIPMENT_HEADER_FIELDS = [
    "transfer_shipment_no",
    "ship_date",
    "planned_recpt_date",
    "shipment_recpt_date",
]
LINE_CONTENT_FIELDS = ["inv_mast_uid", "sku_qty_shipped", "sku_qty_received"]


def is_open() -> Column:
    """Check whether a transfer is flagged as neither deleted nor complete."""
    return is_no("delete_flag") & is_no("complete_flag")


def is_unreceived() -> Column:
    """Check whether a shipment belongs to an open transfer and has not been received."""
    return is_open() & col("shipment_recpt_date").isNull()


def get_shipments(erp: Snapshot, *line_fields: str) -> DataFrame:
    """Return one row per shipment of each non-deleted transfer, with the transfer's columns.

    `shipment_lines` accounts for most of the table's size, so it is pruned to `line_fields`.
    """
    nested_fields = (
        {"shipment_lines": line_fields}
        if line_fields
        else {"shipments": SHIPMENT_HEADER_FIELDS}
    )
    transfers = erp.narrowed("transfer_hdr", **nested_fields).where(
        is_no("delete_flag")
    )
    return transfers.select("*", inline("shipments")).drop("shipments")


def get_lane_shipments(erp: Snapshot, *line_fields: str) -> DataFrame:
    """Return the shipments with a non-null source and destination."""
    return get_shipments(erp, *line_fields).where(all_not_null(*LANE_KEY))


def flatten_shipment_lines(shipments: Column | str) -> Column:
    """Flatten a transfer's shipment lines into one array, adding a `shipment` header to each."""

    def add_header_to_lines(shipment: Column) -> Column:
        header = shipment.dropFields("shipment_lines")
        lines = empty_if_null(shipment["shipment_lines"])
        return transform(lines, lambda line: line.withField("shipment", header))

    return flatten(transform(shipments, add_header_to_lines))


def shipped_quantity() -> Column:
    """Sum the shipped quantity across a shipment's lines."""
    return list_sum("shipment_lines.sku_qty_shipped")


def transit_hours() -> Column:
    """Return hours from shipping to receipt; null if unreceived, negative if dates are reversed."""
    return hours_between("ship_date", "shipment_recpt_date")
