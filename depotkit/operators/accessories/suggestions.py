"""Accessory suggestions based on market basket analysis of customer orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    size,
    stack,
    when,
    zip_with,
)

from depotkit.functions.flags import is_yes
from depotkit.functions.lists import sorted_distinct
from depotkit.operators.orders.open_lines import is_live_order
from depotkit.plans.joins import tiled_join
from depotkit.plans.parallel import repartition_for_fanout
from depotkit.plans.staging import stage, stage_measured
from depotkit.sources import Snapshot

MIN_JOINT_ORDERS = 3
# Minimum confidence is 1/N: the accessory must appear in at least 1/N of the parent's orders.
MIN_CONFIDENCE_DENOMINATOR = 10
MIN_LIFT = 2

# Orders with more items than this are not expanded into pairs.
LARGE_BASKET_THRESHOLD = 64

PAIR_KEYS = ["item", "other"]


def suggest_accessories(
    snapshot: Snapshot, large_basket_threshold: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return the (parent, accessory) pairs that meet the minimum support, confidence and lift."""
    baskets = stage(_build_baskets(snapshot))
    basket_count = baskets.count()
    is_large = size("items") > large_basket_threshold
    items, max_large_orders = stage_measured(
        baskets.select(is_large.alias("is_large"), explode("items").alias("item"))
        .groupBy("item")
        .agg(count("*").alias("orders"), count_if("is_large").alias("large_orders")),
        F.max("large_orders"),
    )
    pair_counts = _count_item_pairs(baskets.where(~is_large))
    if max_large_orders:
        pair_counts = _add_large_basket_counts(
            pair_counts, baskets.where(is_large), items
        )

    both_directions = stack(lit(2), "item", "other", "other", "item")
    item_counts = items.select("item", "orders")
    joint_orders, parent_orders, accessory_orders = (
        col(name).cast("decimal(19,0)")
        for name in ("joint_orders", "parent_orders", "accessory_orders")
    )
    confidence = col("joint_orders") / col("parent_orders")
    return (
        pair_counts.where(col("joint_orders") >= MIN_JOINT_ORDERS)
        .select(both_directions.alias("parent_uid", "accessory_uid"), "joint_orders")
        .join(item_counts.toDF("parent_uid", "parent_orders"), "parent_uid")
        .where(joint_orders * MIN_CONFIDENCE_DENOMINATOR >= parent_orders)
        .join(item_counts.toDF("accessory_uid", "accessory_orders"), "accessory_uid")
        .where(
            joint_orders * basket_count >= MIN_LIFT * parent_orders * accessory_orders
        )
        .join(_get_accessory_setup(snapshot), ["parent_uid", "accessory_uid"], "left")
        .select(
            "parent_uid",
            "accessory_uid",
            "parent_orders",
            "accessory_orders",
            "joint_orders",
            confidence.alias("confidence"),
            (confidence * basket_count / col("accessory_orders")).alias("lift"),
            coalesce("setup", lit("none")).alias("setup"),
        )
    )


def _build_baskets(snapshot: Snapshot) -> DataFrame:
    """Return the distinct items of each live order, sorted ascending."""
    ordered_items = zip_with(
        "order_lines.inv_mast_uid",
        "order_lines.qty_ordered",
        lambda item, quantity: when(quantity > 0, item),
    )
    orders = snapshot.oe_hdr.where(is_live_order())
    return orders.select(
        "order_no", sorted_distinct(ordered_items).alias("items")
    ).where(size("items") > 0)


def _count_item_pairs(baskets: DataFrame) -> DataFrame:
    """Return (item, other, joint_orders), lower ID first. Expects baskets of bounded size."""
    later_items = F.slice("items", col("index") + 2, size("items"))
    return (
        repartition_for_fanout(baskets.where(size("items") > 1), "order_no")
        .select("items", posexplode("items").alias("index", "item"))
        .select("item", explode(later_items).alias("other"))
        .groupBy(PAIR_KEYS)
        .agg(count("*").alias("joint_orders"))
    )


def _meets_support_and_confidence(joint_orders: Column, item_orders: Column) -> Column:
    """Check whether `joint_orders` out of `item_orders` meets minimum support and confidence."""
    return (joint_orders >= MIN_JOINT_ORDERS) & (
        joint_orders * MIN_CONFIDENCE_DENOMINATOR >= item_orders
    )


def _add_large_basket_counts(
    pair_counts: DataFrame, large_baskets: DataFrame, items: DataFrame
) -> DataFrame:
    """Add large-basket co-occurrences to the counts of every pair that can still qualify.

    An item is frequent (`regular`) if its large baskets alone could meet the support and confidence
    thresholds; all its co-occurrences in them are counted. Any other pair is a candidate only if
    its small-basket count is high enough, and is looked up in its rarer item's large baskets.
    Counts are exact for qualifying pairs, and a single very large order never causes a full
    self-join.
    """
    items = items.where(col("orders") >= MIN_JOINT_ORDERS).withColumn(
        "regular", _meets_support_and_confidence(col("large_orders"), col("orders"))
    )
    basket_items = stage(
        large_baskets.select("order_no", explode("items").alias("item")).join(
            items, "item"
        )
    )
    other_items = basket_items.select("order_no", "item", "regular").toDF(
        "order_no", "other", "both"
    )
    frequent_item_pairs = tiled_join(
        basket_items.where("regular"),
        other_items,
        "order_no",
        row_ids=("item", "other"),
    ).where(~col("both") | (col("item") < col("other")))

    can_qualify = _meets_support_and_confidence(
        col("joint_orders") + least("large_orders", "other_large_orders"),
        least("orders", "other_orders"),
    )
    infrequent_items = items.where(~col("regular") & (col("large_orders") > 0)).drop(
        "regular"
    )
    rarer_first = when(
        col("large_orders") <= col("other_large_orders"), array(*PAIR_KEYS)
    )
    pair = rarer_first.otherwise(array("other", "item"))
    candidate_pairs = (
        pair_counts.join(infrequent_items, "item")
        .join(
            infrequent_items.toDF("other", "other_orders", "other_large_orders"),
            "other",
        )
        .where(can_qualify)
        .select(pair[0].alias("item"), pair[1].alias("other"))
        .join(basket_items, "item")
        .join(other_items, ["order_no", "other"], "left_semi")
    )
    cooccurrences = frequent_item_pairs.select(PAIR_KEYS).union(
        candidate_pairs.select(PAIR_KEYS)
    )
    return (
        pair_counts.union(
            cooccurrences.select(least(*PAIR_KEYS), greatest(*PAIR_KEYS), lit(1))
        )
        .groupBy(PAIR_KEYS)
        .agg(F.sum("joint_orders").alias("joint_orders"))
    )


def _get_accessory_setup(snapshot: Snapshot) -> DataFrame:
    accessories = snapshot.inv_mast.select("inv_mast_uid", inline("accessories"))
    setup = when(is_yes("mandatory"), "mandatory").otherwise("optional").alias("setup")
    return accessories.select(
        col("inv_mast_uid").alias("parent_uid"), "accessory_uid", setup
    )
