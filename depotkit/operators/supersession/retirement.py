"""Retire superseded items that are out of stock and mark their substitutes as sellable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, when

from depotkit.defaults import LOCATION_THRESHOLD
from depotkit.functions.decimals import all_zero
from depotkit.functions.flags import normalize_flag, holds
from depotkit.operators.supersession.links import (
    RETIRE_BY_LOCATION,
    RETIRE_EVERYWHERE,
    RETIRING_MODES,
)
from depotkit.plans.staging import stage
from depotkit.sources import Snapshot

STOCK_KEY = ["inv_mast_uid", "location_id"]
STOCK_QUANTITIES = [
    "qty_on_hand",
    "qty_backordered",
    "qty_allocated",
    "qty_in_process",
    "qty_in_transit",
]
FLAG_COLUMNS = ["discontinued", "stockable", "sellable", "drp_item_flag"]

# Column values that prevent a retired item from being purchased or restocked.
RETIRED_VALUES = {
    "discontinued": "Y",
    "stockable": "N",
    "drp_item_flag": "N",
    "replenishment_method": "Min/Max",
    "inv_min": 0,
    "inv_max": 0,
    "purchase_class": None,
    "putaway_rank": None,
}


def find_network_stockouts(
    erp: Snapshot, candidates: DataFrame, location_threshold: int = LOCATION_THRESHOLD
) -> DataFrame:
    """Return the candidates' old items whose stock quantities each sum to 0 across branches."""
    old_items = candidates.select(
        col("old_inv_mast_uid").alias("inv_mast_uid")
    ).distinct()
    return (
        erp.inv_loc.where(col("location_id") < location_threshold)
        .join(old_items, "inv_mast_uid", "left_semi")
        .groupBy("inv_mast_uid")
        .agg(*[F.sum(name).alias(name) for name in STOCK_QUANTITIES])
        .where(all_zero(STOCK_QUANTITIES))
        .select("inv_mast_uid")
    )


def compute_updated_locations(
    erp: Snapshot, candidates: DataFrame, location_threshold: int = LOCATION_THRESHOLD
) -> DataFrame:
    """Return the full updated `inv_loc` table, with changed rows flagged `retired` or `enabled`.

    An item in the middle of a chain can have both flags. Stock quantities are never modified.
    """
    should_retire = col("retire") & (col("discontinued") == "N")
    should_enable = (col("enable_here") & (col("sellable") == "N")) | (
        col("enable_everywhere") & ~col("sellable").eqNullSafe("Y")
    )
    column_updates = {
        name: when(col("retired"), lit(value)).otherwise(col(name))
        for name, value in RETIRED_VALUES.items()
    }
    column_updates["sellable"] = when(col("enabled"), "Y").otherwise(col("sellable"))
    # Stage the decisions so Spark knows their size and can avoid shuffling `inv_loc` if it is small.
    decisions = stage(_compute_decisions(erp, candidates, location_threshold))
    return (
        erp.inv_loc.withColumns({name: normalize_flag(name) for name in FLAG_COLUMNS})
        .join(decisions, STOCK_KEY, "left")
        .withColumns({"retired": holds(should_retire), "enabled": holds(should_enable)})
        .withColumns(column_updates)
        .select(*erp.inv_loc.columns, "retired", "enabled")
    )


def _compute_decisions(
    erp: Snapshot, candidates: DataFrame, location_threshold: int
) -> DataFrame:
    """Aggregate the retire flag and per-mode enable flags of all links by item and location."""
    links = stage(
        candidates.where(col("link_mode").isin(RETIRING_MODES))
        .select("old_inv_mast_uid", "new_inv_mast_uid", "link_mode", "location_id")
        .distinct()
    )
    return (
        _compute_local_decisions(erp, links)
        .unionByName(
            _compute_network_decisions(erp, links, location_threshold),
            allowMissingColumns=True,
        )
        .groupBy(STOCK_KEY)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("retire", "enable_here", "enable_everywhere")
            ]
        )
    )


def _compute_local_decisions(erp: Snapshot, links: DataFrame) -> DataFrame:
    """Compute retire and enable decisions for links that apply per location.

    The new item is enabled when the old item has nothing on hand. The old item is retired when all
    its stock quantities are zero.
    """
    zero_on_hand = erp.inv_loc.where(col("qty_on_hand") == 0).select(
        col("inv_mast_uid").alias("old_inv_mast_uid"),
        "location_id",
        all_zero(STOCK_QUANTITIES).alias("gone"),
    )
    links = links.where(col("link_mode") == RETIRE_BY_LOCATION)
    eligible_links = links.join(zero_on_hand, ["old_inv_mast_uid", "location_id"])
    return eligible_links.select(
        _explode_item_decisions(col("gone"), "enable_here"), "location_id"
    )


def _compute_network_decisions(
    erp: Snapshot, links: DataFrame, location_threshold: int
) -> DataFrame:
    """Compute decisions for links whose old item is out of stock across the branch network.

    The decisions apply to every location, including damaged-goods locations.
    """
    links = links.where(col("link_mode") == RETIRE_EVERYWHERE)
    stockouts = find_network_stockouts(erp, links, location_threshold).toDF(
        "old_inv_mast_uid"
    )
    eligible_links = links.join(stockouts, "old_inv_mast_uid")
    item_decisions = eligible_links.select(
        _explode_item_decisions(lit(True), "enable_everywhere")
    ).distinct()
    return item_decisions.join(erp.inv_loc.select(STOCK_KEY), "inv_mast_uid")


def _explode_item_decisions(retire_old: Column, enable_column: str) -> Column:
    """Unpivot a link into two rows: one that may retire the old item, one that enables the new."""
    return stack(
        lit(2),
        *("old_inv_mast_uid", retire_old, lit(False)),
        *("new_inv_mast_uid", lit(False), lit(True)),
    ).alias("inv_mast_uid", "retire", enable_column)
