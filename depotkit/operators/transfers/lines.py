"""In-transit (shipped but unreceived) lines, the input to the transfer manifest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    explode,
    inline,
    inline_outer,
    struct,
    substring,
    transform,
    when,
)

from depotkit.functions.decimals import QUANTITY_TYPE, zero_if_null
from depotkit.functions.flags import all_not_null, is_no
from depotkit.functions.lists import (
    group_entries,
    length,
    list_sum,
    concat_distinct,
    left_join_arrays,
)
from depotkit.operators.masters import get_customer_names, filter_by_values
from depotkit.operators.transfers.shipments import (
    LANE_KEY,
    is_open,
    flatten_shipment_lines,
)
from depotkit.plans.staging import stage
from depotkit.sources import Snapshot

TRANSFER_LINE_KEY = ["transfer_no", "transfer_line_no"]
SHIPMENT_LINE_KEY = ["transfer_shipment_no", "ts_line_no"]
LINK_NUMERIC_COLUMNS = ["linked_order", "linked_order_line", "linked_qty"]
LINK_DETAIL_COLUMNS = [
    "linked_customer_id",
    "linked_customer_name",
    "linked_po_no",
    "linked_job_name",
]


def filter_to_lane(
    erp: Snapshot, from_location: int | None, to_location: int | None
) -> Snapshot:
    """Filter the snapshot's transfers by source and destination; None matches any location."""
    transfers = filter_by_values(
        erp.transfer_hdr, from_location_id=from_location, to_location_id=to_location
    )
    return erp.with_tables(transfer_hdr=transfers)


def _sum_non_null(values: Column) -> Column:
    """Sum an array of quantities, returning null if it has no non-null elements."""
    return when(array_max(values).isNotNull(), list_sum(values)).cast(QUANTITY_TYPE)


def _pallet_entries() -> Column:
    """Aggregate a shipment line's `pallet_lines` into one struct per pallet."""
    return transform(
        group_entries(col("pallet_lines"), lambda line: line["pallet_hdr_uid"]),
        lambda lines: struct(
            lines[0]["pallet_hdr_uid"].alias("pallet_hdr_uid"),
            lines[0]["pallet_status"].alias("pallet_status"),
            _sum_non_null(lines["sku_qty"]).alias("pallet_qty"),
        ),
    )


def _serial_list() -> Column:
    return concat_distinct("pallet_lines.serial_number", ", ").alias("serial_list")


def _explode_shipment_lines(erp: Snapshot, *pallet_fields: str) -> DataFrame:
    shipments = erp.narrowed(
        "transfer_hdr",
        shipment_lines=["ts_line_no", "pallet_lines"],
        pallet_lines=pallet_fields,
    ).select(inline("shipments"))
    return shipments.select("transfer_shipment_no", inline("shipment_lines"))


def get_pallet_line_quantities(erp: Snapshot) -> DataFrame:
    """Return the quantity of each shipment line on each pallet."""
    lines = _explode_shipment_lines(erp, "pallet_hdr_uid", "pallet_status", "sku_qty")
    return lines.select(*SHIPMENT_LINE_KEY, inline(_pallet_entries()))


def get_shipment_line_serials(erp: Snapshot) -> DataFrame:
    """Return the palletised serial numbers per shipment line, omitting lines without any."""
    lines = _explode_shipment_lines(erp, "serial_number").select(
        *SHIPMENT_LINE_KEY, _serial_list()
    )
    return lines.where(col("serial_list").isNotNull())


def compute_transfer_totals(erp: Snapshot) -> DataFrame:
    """Compute each transfer's requested line count and quantity, whether shipped or not."""
    requested_quantities = col("requested_lines.qty_to_transfer")
    return erp.transfer_hdr.select(
        "transfer_no",
        length(requested_quantities).alias("total_lines"),
        _sum_non_null(requested_quantities).alias("total_qty_to_transfer"),
    )


def is_transfer_link(link: Column) -> Column:
    """Check whether an order's `po_links` entry is an open link to a transfer, not a purchase."""
    return (
        (link["connection_type"] == "T")
        & is_no(link["cancel_flag"])
        & is_no(link["delete_flag"])
        & is_no(link["completed"])
    )


def _get_requested_lines(transfers: DataFrame) -> DataFrame:
    lines = transfers.select("transfer_no", explode("requested_lines.line_no"))
    return lines.toDF(*TRANSFER_LINE_KEY)


def get_order_links(erp: Snapshot) -> DataFrame:
    """Return one row per link between a transfer line and a customer order."""
    link = col("link")
    order_links = (
        erp.oe_hdr.select("*", explode("po_links").alias("link"))
        .where(is_transfer_link(link))
        .select(
            link["po_no"],
            link["po_line_number"],
            "order_no",
            zero_if_null(link["line_number"]),
            zero_if_null(link["quantity_on_po"]),
            "customer_id",
            "po_no",
            "job_name",
        )
        .toDF(
            *TRANSFER_LINE_KEY,
            *LINK_NUMERIC_COLUMNS,
            "customer_id",
            "linked_po_no",
            "linked_job_name",
        )
    )
    return (
        order_links.join(
            _get_requested_lines(erp.transfer_hdr), TRANSFER_LINE_KEY, "left_semi"
        )
        .join(get_customer_names(erp), "customer_id", "left")
        .withColumnsRenamed(
            {name: f"linked_{name}" for name in ("customer_id", "customer_name")}
        )
        .select(*TRANSFER_LINE_KEY, *LINK_NUMERIC_COLUMNS, *LINK_DETAIL_COLUMNS)
    )


def get_lines_in_transit(erp: Snapshot) -> DataFrame:
    """Return one row per unreceived shipment line whose requested item the destination stocks.

    `inv_mast_uid` identifies the shipped item; the item ID, description and weight come from the
    requested item.
    """
    unreceived = F.filter(
        "shipments", lambda shipment: shipment["shipment_recpt_date"].isNull()
    )
    lines = left_join_arrays(
        flatten_shipment_lines(unreceived),
        "requested_lines",
        on=("transfer_line_no", "line_no"),
        name="requested",
    )
    stocked = erp.inv_loc.select(
        "inv_mast_uid", "location_id", "product_group_id"
    ).toDF("requested_uid", "to_location_id", "product_group_id")
    items = erp.inv_mast.select(
        col("inv_mast_uid").alias("requested_uid"), "item_id", "item_desc", "weight"
    )
    return (
        erp.transfer_hdr.where(is_open() & all_not_null(*LANE_KEY))
        .select("*", inline(lines))
        .select("*", "shipment.*", "requested.qty_to_transfer")
        .withColumn("requested_uid", col("requested.inv_mast_uid"))
        .drop("requested_lines", "shipments", "shipment", "requested")
        .join(stocked, ["requested_uid", "to_location_id"])
        .join(items, "requested_uid")
    )


def _get_links_with_placeholders(erp: Snapshot) -> DataFrame:
    """Return the order links of open transfers, plus a placeholder row for each unlinked line.

    A line can have any number of linked orders, so the join key may be skewed. Spark cannot split
    skewed partitions on the right side of a left join; the placeholders allow an inner join instead.
    """
    erp = erp.with_tables(transfer_hdr=erp.transfer_hdr.where(is_open()))
    links = stage(get_order_links(erp))
    placeholders = _get_requested_lines(erp.transfer_hdr).join(
        links.select(TRANSFER_LINE_KEY).distinct(), TRANSFER_LINE_KEY, "left_anti"
    )
    return links.unionByName(placeholders, allowMissingColumns=True)


def transfer_lines(erp: Snapshot) -> DataFrame:
    """Build one row per combination of in-transit line, pallet and linked order."""
    return (
        get_lines_in_transit(erp)
        .join(_get_links_with_placeholders(erp), TRANSFER_LINE_KEY)
        .select("*", _serial_list())
        .select("*", inline_outer(_pallet_entries()))
        .select(
            "transfer_no",
            *LANE_KEY,
            "transfer_date",
            "printed_date",
            "transfer_shipment_no",
            "ship_date",
            "planned_recpt_date",
            "shipment_recpt_date",
            "inv_mast_uid",
            "item_id",
            "item_desc",
            substring("product_group_id", 1, 1).alias("product_family"),
            "product_group_id",
            "weight",
            "transfer_line_no",
            "ts_line_no",
            "qty_to_transfer",
            col("sku_qty_shipped").alias("qty_shipped"),
            col("sku_qty_received").alias("qty_received"),
            "pallet_hdr_uid",
            "pallet_status",
            "pallet_qty",
            "serial_list",
            *[zero_if_null(name).alias(name) for name in LINK_NUMERIC_COLUMNS],
            *LINK_DETAIL_COLUMNS,
        )
    )
