"""Add mandatory accessories to orders and find orders that are missing them.

By default, an accessory uses its configured quantity regardless of the parent line's quantity.
Accessories are not expanded recursively.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from depotkit.functions.decimals import (
    QUANTITY_TYPE,
    TOTAL_TYPE,
    exact_product,
    zero_if_null,
)
from depotkit.functions.flags import is_yes
from depotkit.functions.lists import length, empty_if_null
from depotkit.operators.orders.open_lines import ORDER_LINE, is_live_order
from depotkit.sources import Snapshot


def mandatory_lists(snapshot: Snapshot) -> DataFrame:
    """Return (inv_mast_uid, required) for items with mandatory accessories, listed in ID order."""
    mandatory = F.filter(
        "accessories", lambda accessory: is_yes(accessory["mandatory"])
    )
    items = snapshot.inv_mast.select(
        "inv_mast_uid", sort_array(mandatory).alias("required")
    )
    return items.where(length("required") > 0)


def lines_with_accessories(snapshot: Snapshot, per_unit: bool = False) -> DataFrame:
    """Return each order line as `accessory_no` 0, followed by its mandatory accessories.

    Supports streaming input, since orders are read once and nothing is aggregated.
    """
    accessories = empty_if_null(when(col("qty_ordered") > 0, col("required")))
    is_accessory = col("position") > 0
    accessory = get("required", col("position") - 1)
    quantity = accessory["quantity"]
    if per_unit:
        quantity = exact_product(quantity, col("qty_ordered")).cast(QUANTITY_TYPE)
    return (
        snapshot.narrowed(
            "oe_hdr", order_lines=["line_no", "inv_mast_uid", "qty_ordered"]
        )
        .select("order_no", inline("order_lines"))
        .join(mandatory_lists(snapshot), "inv_mast_uid", "left")
        .withColumn("position", explode(sequence(lit(0), size(accessories))))
        .select(
            *ORDER_LINE,
            col("position").cast("long").alias("accessory_no"),
            coalesce(accessory["accessory_uid"], "inv_mast_uid").alias("inv_mast_uid"),
            when(is_accessory, col("inv_mast_uid")).alias("parent_uid"),
            when(is_accessory, quantity)
            .otherwise(col("qty_ordered"))
            .alias("qty_ordered"),
        )
    )


def missing_accessories(snapshot: Snapshot) -> DataFrame:
    """Return each live order's accessories whose net quantity is below the required quantity."""
    lines = (
        snapshot.narrowed(
            "oe_hdr", order_lines=["inv_mast_uid", "qty_ordered", "qty_cancelled"]
        )
        .where(is_live_order())
        .select("order_no", "customer_id", inline("order_lines"))
        .withColumn("net", zero_if_null("qty_ordered") - zero_if_null("qty_cancelled"))
        .where(col("net") > 0)
    )
    join_keys = ["order_no", "accessory_uid"]
    requirements = (
        lines.join(mandatory_lists(snapshot), "inv_mast_uid")
        .select("order_no", "customer_id", inline("required"))
        .groupBy(join_keys)
        .agg(
            F.min("customer_id").alias("customer_id"),
            count("*").alias("parent_lines"),
            F.sum("quantity").alias("required"),
        )
    )
    on_order = (
        lines.groupBy("order_no", "inv_mast_uid")
        .agg(F.sum("net"))
        .toDF(*join_keys, "ordered")
    )
    required_qty = zero_if_null("required")
    ordered_qty = zero_if_null("ordered")
    return (
        requirements.join(on_order, join_keys, "left")
        .where(required_qty > ordered_qty)
        .select(
            *join_keys,
            "customer_id",
            "parent_lines",
            required_qty.cast(TOTAL_TYPE).alias("qty_required"),
            ordered_qty.cast(TOTAL_TYPE).alias("qty_on_order"),
            (required_qty - ordered_qty).cast(TOTAL_TYPE).alias("qty_missing"),
        )
    )
