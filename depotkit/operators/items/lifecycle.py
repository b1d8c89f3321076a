"""Item lifecycle reports: deletion blockers and the customer impact of discontinuing an item."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    every,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    stack,
)

from depotkit.functions.decimals import any_nonzero, zero_if_null
from depotkit.functions.flags import is_yes
from depotkit.functions.lists import true_condition_names
from depotkit.operators.masters import primary_supplier
from depotkit.operators.orders.open_lines import is_live_order, open_quantity
from depotkit.operators.orders.quotes import has_lapsed, is_active_quote
from depotkit.operators.transfers.shipments import is_open
from depotkit.sources import Snapshot

# Sketches have 2^14 registers, for a standard error below 1%.
SKETCH_PRECISION = 14


def find_delete_blockers(erp: Snapshot, run_date: date) -> DataFrame:
    """Count active documents and stocked locations for each item discontinued at all locations."""
    discontinued_items = (
        erp.inv_loc.groupBy("inv_mast_uid")
        .agg(
            every(is_yes("discontinued")).alias("retired"),
            count_if(col("qty_on_hand") != 0).alias("locations_with_stock"),
        )
        .where("retired")
    )
    order_conditions = {
        "expired_quotes": has_lapsed(run_date),
        "live_quotes": is_active_quote() & ~has_lapsed(run_date),
        "open_orders": is_live_order() & (open_quantity() > 0),
    }
    order_counts = (
        erp.oe_hdr.select("*", inline("order_lines"))
        .select(
            "inv_mast_uid",
            "order_no",
            explode(true_condition_names(**order_conditions)).alias("kind"),
        )
        .distinct()
        .groupBy("inv_mast_uid")
        .agg(*[count_if(col("kind") == name).alias(name) for name in order_conditions])
    )
    transfer_counts = (
        erp.transfer_hdr.where(is_open())
        .select(
            explode(array_distinct("requested_lines.inv_mast_uid")).alias(
                "inv_mast_uid"
            )
        )
        .groupBy("inv_mast_uid")
        .agg(count("*").alias("open_transfers"))
    )
    blocker_columns = [
        "live_quotes",
        "open_orders",
        "open_transfers",
        "locations_with_stock",
    ]
    return (
        discontinued_items.join(order_counts, "inv_mast_uid", "left")
        .join(transfer_counts, "inv_mast_uid", "left")
        .select(
            "inv_mast_uid",
            *[
                zero_if_null(name).alias(name)
                for name in ("expired_quotes", *blocker_columns)
            ],
            (~any_nonzero(blocker_columns)).alias("can_delete"),
        )
    )


def estimate_customer_reach(erp: Snapshot) -> DataFrame:
    """Estimate distinct customer counts per item, primary supplier, product group and overall.

    Order lines are pre-aggregated into one HyperLogLog sketch per item before any join.
    Higher-level rollups are unions of those sketches.
    """
    item_sketches = (
        erp.narrowed("oe_hdr", order_lines=["inv_mast_uid", "qty_ordered"])
        .where(is_live_order() & col("customer_id").isNotNull())
        .select("customer_id", inline("order_lines"))
        .where(col("qty_ordered") > 0)
        .groupBy("inv_mast_uid")
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers"),
        )
    )
    items = erp.inv_mast.select(
        "inv_mast_uid", "product_group_id", primary_supplier("supplier_id")
    )
    rollup_levels = stack(
        lit(4),
        *(lit("item"), col("inv_mast_uid").cast("string")),
        *(lit("supplier"), col("supplier_id").cast("string")),
        *(lit("group"), col("product_group_id")),
        *(lit("all"), lit("")),
    ).alias("reach_level", "reach_key")
    estimate = hll_sketch_estimate(hll_union_agg("customers"))
    return (
        item_sketches.join(items, "inv_mast_uid")
        .select(rollup_levels, "lines", "customers")
        .where(col("reach_key").isNotNull())
        .groupBy("reach_level", "reach_key")
        .agg(
            F.sum("lines").alias("line_count"),
            least(estimate, F.sum("lines")).alias("customers_estimate"),
        )
    )
