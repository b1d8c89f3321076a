"""Serial number history across sales, returns and transfers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    stack,
    upper,
    when,
)

from depotkit.functions.flags import holds
from depotkit.functions.lists import length, left_join_arrays
from depotkit.functions.names import trim_to_null
from depotkit.plans.ordered import with_row_number_in_groups
from depotkit.sources import Snapshot

# Event type codes.
SOLD = "OR"
RETURNED = "RM"
SHIPPED = "TS"
RECEIVED = "TR"

EVENT_ORDER = ["event_at", "event_type", "document_no", "line_no"]
DETAIL_COLUMNS = ["inv_mast_uid", "customer_id", "transfer_no", "location_id"]


def _normalise_serial(serial: Column) -> Column:
    return upper(trim_to_null(serial))


def get_serial_events(erp: Snapshot) -> DataFrame:
    """Return one row per serial number event on an order or transfer, keeping duplicates."""
    serials = left_join_arrays(
        "serials", "order_lines", on=("line_no", "line_no"), name="line"
    )
    order_events = (
        erp.narrowed("oe_hdr", order_lines=["line_no", "inv_mast_uid"])
        .where(length("serials") > 0)
        .select("*", inline(serials))
        .where(col("document_type").isin(SOLD, RETURNED))
        .select(
            "serial_number",
            col("document_type").alias("event_type"),
            col("order_date").alias("event_at"),
            col("order_no").alias("document_no"),
            "line_no",
            "line.inv_mast_uid",
            "customer_id",
        )
    )
    ship_and_receive_events = stack(
        lit(2),
        *(lit(SHIPPED), "ship_date", "from_location_id"),
        *(lit(RECEIVED), "shipment_recpt_date", "to_location_id"),
    ).alias("event_type", "event_at", "location_id")
    transfer_events = (
        erp.narrowed(
            "transfer_hdr",
            shipment_lines=["ts_line_no", "inv_mast_uid", "pallet_lines"],
            pallet_lines=["serial_number"],
        )
        .select("*", inline("shipments"))
        .select("*", inline("shipment_lines"))
        .withColumn("serial_number", explode("pallet_lines.serial_number"))
        .select(
            "serial_number",
            ship_and_receive_events,
            col("transfer_shipment_no").alias("document_no"),
            col("ts_line_no").alias("line_no"),
            "inv_mast_uid",
            "transfer_no",
        )
        .where((col("event_type") == SHIPPED) | col("event_at").isNotNull())
    )
    return (
        order_events.unionByName(transfer_events, allowMissingColumns=True)
        .withColumn("serial_number", _normalise_serial(col("serial_number")))
        .where(col("serial_number").isNotNull())
    )


def serial_history(erp: Snapshot, serial: str | None = None) -> DataFrame:
    """Return deduplicated events for one or all serial numbers, numbered chronologically."""
    events = get_serial_events(erp)
    if serial is not None:
        events = events.where(col("serial_number") == _normalise_serial(lit(serial)))
    sort_order = [asc_nulls_last(name) for name in EVENT_ORDER]
    events = events.distinct()
    return with_row_number_in_groups(
        events, ["serial_number"], sort_order, "event_no"
    ).select(
        "serial_number",
        "event_no",
        "event_type",
        "event_at",
        "document_no",
        "line_no",
        *DETAIL_COLUMNS,
    )


def serial_conflicts(erp: Snapshot) -> DataFrame:
    """Find serial numbers sold twice, transferred after sale, or recorded under multiple items."""
    event_type = col("event_type")
    order_no = when(event_type.isin(SOLD, RETURNED), col("document_no"))
    # Use grouping sets to aggregate events by order and by item in a single pass.
    per_order_and_item = (
        get_serial_events(erp)
        .withColumn("order_no", order_no)
        .groupingSets(
            [["serial_number", "order_no"], ["serial_number", "inv_mast_uid"]],
            "serial_number",
            "order_no",
            "inv_mast_uid",
        )
        .agg(
            F.max(event_type == SOLD).alias("sold"),
            F.max(event_type == RETURNED).alias("returned"),
            F.max("event_at").alias("event_at"),
            F.max(when(event_type == SHIPPED, col("event_at"))).alias("shipped_at"),
        )
    )
    is_order = col("order_no").isNotNull()
    is_unreturned_sale = is_order & col("sold") & ~col("returned")
    return (
        per_order_and_item.groupBy("serial_number")
        .agg(
            count_if(is_order & col("sold")).alias("orders_sold"),
            count_if(is_order & col("returned")).alias("orders_returned"),
            count("inv_mast_uid").alias("item_count"),
            (count_if(is_unreturned_sale) > 1).alias("sold_twice"),
            (count("inv_mast_uid") > 1).alias("several_items"),
            holds(
                F.max("shipped_at") > F.min(when(is_unreturned_sale, col("event_at")))
            ).alias("moved_after_sale"),
            F.max("event_at").alias("last_event_at"),
        )
        .where(col("sold_twice") | col("several_items") | col("moved_after_sale"))
    )
