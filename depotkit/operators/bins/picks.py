"""Match scans to pick ticket lines and report discrepancies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    struct,
    try_divide,
    when,
)

from depotkit.functions.decimals import QUANTITY_TYPE, SUBTOTAL_TYPE, zero_if_null
from depotkit.sources import Snapshot

TICKET_LINE_KEY = ["pick_ticket_no", "line_number"]


def get_pick_scans(snapshot: Snapshot) -> DataFrame:
    """Return the scanner rows that reference a pick ticket line."""
    return (
        snapshot.document_line_bin.where(col("document_type") == "PT")
        .where(col("document_no").isNotNull() & col("line_no").isNotNull())
        .withColumnsRenamed({"document_no": "pick_ticket_no", "line_no": "line_number"})
        .drop("document_type")
    )


def _latest_scan_agg() -> Column:
    """Build an aggregate that selects the latest scan, breaking ties by the larger quantity.

    Nulls rank lowest in both fields. Fails if the selected quantity overflows the ERP's type.
    """
    # Most unit sizes are 1, so skip the wide decimal division, the most expensive step per scan.
    quantity = when(col("unit_size") == 1, col("rf_qty_picked")).otherwise(
        try_divide("rf_qty_picked", "unit_size").cast(SUBTOTAL_TYPE)
    )
    latest = F.max(
        struct(col("date_created").alias("picked_at"), quantity.alias("qty_picked"))
    )
    return latest.cast(f"struct<picked_at: timestamp_ntz, qty_picked: {QUANTITY_TYPE}>")


def get_latest_picks(scans: DataFrame) -> DataFrame:
    """Return the latest scan per ticket line. Rescans are corrections, so scans are never summed.

    This is a plain aggregation, so it also supports streaming input.
    """
    latest = scans.groupBy(TICKET_LINE_KEY).agg(_latest_scan_agg().alias("newest"))
    return latest.select(*TICKET_LINE_KEY, "newest.*")


def get_unconfirmed_picks(snapshot: Snapshot) -> DataFrame:
    """Return (pick_ticket_no, picks) with the latest pick for each unconfirmed ticket line."""
    unconfirmed = (
        snapshot.narrowed(
            "oe_pick_ticket", ticket_lines=["line_number", "ship_quantity"]
        )
        .select("pick_ticket_no", inline("ticket_lines"))
        .where(col("ship_quantity") == 0)
    )
    # Grouping by a struct forces a separate shuffle, so the join can still split skewed partitions.
    latest = (
        get_pick_scans(snapshot)
        .join(unconfirmed, TICKET_LINE_KEY, "left_semi")
        .groupBy(struct(*TICKET_LINE_KEY).alias("line"))
        .agg(_latest_scan_agg()["qty_picked"].alias("qty_picked"))
    )
    # The size of each collected array is bounded by the ticket's line count.
    picks = collect_list(struct("line.line_number", "qty_picked")).alias("picks")
    return latest.groupBy("line.pick_ticket_no").agg(picks)


def pick_discrepancies(snapshot: Snapshot) -> DataFrame:
    """Find confirmed ticket lines with no scan, or with a mismatched item or quantity."""
    confirmed = snapshot.oe_pick_ticket.select(
        "pick_ticket_no", "order_no", "location_id", inline("ticket_lines")
    ).where(col("ship_quantity") != 0)
    # A wrong item was scanned if and only if the min or max scanned ID differs from the line's.
    scan_summary = (
        get_pick_scans(snapshot)
        .distinct()
        .groupBy(TICKET_LINE_KEY)
        .agg(
            count("*").alias("scan_count"),
            F.min("inv_mast_uid").alias("lowest_item"),
            F.max("inv_mast_uid").alias("highest_item"),
            _latest_scan_agg()["qty_picked"].alias("picked_quantity"),
        )
    )
    item = col("inv_mast_uid")
    reason = (
        when(col("scan_count").isNull(), "not_scanned")
        .when(
            (col("lowest_item") != item) | (col("highest_item") != item), "wrong_item"
        )
        .when(col("picked_quantity") != col("ship_quantity"), "quantity")
    )
    return (
        confirmed.join(scan_summary, TICKET_LINE_KEY, "left")
        .select(
            *TICKET_LINE_KEY,
            "order_no",
            "location_id",
            "inv_mast_uid",
            "ship_quantity",
            "picked_quantity",
            zero_if_null("scan_count").alias("scan_count"),
            reason.alias("reason"),
        )
        .where(col("reason").isNotNull())
    )
