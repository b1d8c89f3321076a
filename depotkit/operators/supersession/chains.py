"""Supersession chain resolution and cycle detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array

from depotkit.operators.supersession.links import get_active_links
from depotkit.plans.graphs import compute_distances_to_sinks, find_cycle_edges
from depotkit.plans.joins import join_summary
from depotkit.sources import Snapshot


def _get_edges(erp: Snapshot) -> DataFrame:
    return (
        get_active_links(erp)
        .select("inv_mast_uid", "sub_inv_mast_uid")
        .toDF("src", "dst")
    )


def find_chain_ends(erp: Snapshot) -> DataFrame:
    """Find all terminal items for each superseded item, or null if it only leads to cycles."""
    edges = _get_edges(erp)
    chain_ends = compute_distances_to_sinks(edges).toDF(
        "inv_mast_uid", "end_inv_mast_uid", "hops"
    )
    labels = erp.inv_mast.select("inv_mast_uid", "item_id")
    return (
        labels.join(
            edges.select(col("src").alias("inv_mast_uid")), "inv_mast_uid", "left_semi"
        )
        .join(chain_ends, "inv_mast_uid", "left")
        .join(
            labels.toDF("end_inv_mast_uid", "end_item_id"), "end_inv_mast_uid", "left"
        )
        .select("inv_mast_uid", "item_id", "end_inv_mast_uid", "end_item_id", "hops")
    )


def find_cycles(erp: Snapshot) -> DataFrame:
    """Find items that supersede themselves, directly or transitively, grouped by cycle."""
    # The collected list is bounded by the size of the item's own `substitutes` array.
    members = (
        find_cycle_edges(_get_edges(erp))
        .groupBy(col("src").alias("inv_mast_uid"), "component")
        .agg(sort_array(collect_list("dst")).alias("next_uids"))
    )
    cycles = members.groupBy("component").agg(
        F.min("inv_mast_uid").alias("cycle_id"), count("*").alias("cycle_size")
    )
    return (
        join_summary(members, cycles, "component")
        .join(erp.inv_mast, "inv_mast_uid")
        .select("inv_mast_uid", "item_id", "cycle_id", "cycle_size", "next_uids")
    )
