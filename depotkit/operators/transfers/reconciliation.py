"""Reconcile shipments against stock records and receipts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, lit, when

from depotkit.functions.decimals import TOTAL_TYPE, zero_if_null, total, estimate_amount
from depotkit.functions.flags import all_not_null, holds
from depotkit.operators.masters import primary_supplier
from depotkit.operators.transfers.shipments import (
    LANE_KEY,
    LINE_CONTENT_FIELDS,
    is_unreceived,
    get_lane_shipments,
    get_shipments,
)
from depotkit.sources import Snapshot


def find_in_transit_differences(erp: Snapshot) -> DataFrame:
    """Find items and locations whose `qty_in_transit` differs from unreceived inbound shipments."""
    join_key = ["inv_mast_uid", "location_id"]
    shipped_totals = (
        get_shipments(erp, "inv_mast_uid", "sku_qty_shipped")
        .where(is_unreceived())
        .select(col("to_location_id").alias("location_id"), inline("shipment_lines"))
        .where(all_not_null(*join_key))
        .groupBy(join_key)
        .agg(F.sum("sku_qty_shipped").alias("shipped"))
    )
    stock_records = erp.inv_loc.select(
        *join_key, "qty_in_transit", lit(True).alias("found")
    )
    recorded_qty = zero_if_null("qty_in_transit")
    shipped_qty = zero_if_null("shipped")
    return (
        stock_records.join(shipped_totals, join_key, "full")
        .where(recorded_qty != shipped_qty)
        .select(
            *join_key,
            recorded_qty.cast(TOTAL_TYPE).alias("qty_recorded"),
            shipped_qty.cast(TOTAL_TYPE).alias("qty_on_shipments"),
            (recorded_qty - shipped_qty).cast(TOTAL_TYPE).alias("difference"),
            holds(col("found")).alias("has_inv_loc"),
        )
    )


def compute_receipt_variances(erp: Snapshot) -> DataFrame:
    """Compute shortages and overages per lane and item, valued at the primary supplier's cost."""
    group_key = [*LANE_KEY, "inv_mast_uid"]
    shortfall = col("sku_qty_shipped") - col("sku_qty_received")
    variances = (
        get_lane_shipments(erp, *LINE_CONTENT_FIELDS)
        .where(col("shipment_recpt_date").isNotNull())
        .select(*LANE_KEY, inline("shipment_lines"))
        .where(all_not_null(*LINE_CONTENT_FIELDS))
        .groupBy(group_key)
        .agg(
            count("*").alias("line_count"),
            count_if(shortfall != 0).alias("variance_lines"),
            total(when(shortfall > 0, shortfall)).alias("qty_short"),
            total(when(shortfall < 0, -shortfall)).alias("qty_over"),
            F.sum(shortfall).alias("net_missing"),
        )
        .where(col("variance_lines") > 0)
    )
    costs = erp.inv_mast.select("inv_mast_uid", primary_supplier("unit_cost"))
    return variances.join(costs, "inv_mast_uid", "left").select(
        *variances.drop("net_missing").columns,
        estimate_amount(col("net_missing"), col("unit_cost")).alias("net_loss"),
    )
