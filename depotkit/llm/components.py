"""Connected components. Tasks reduce their edges to spanning forests, which Spark then merges."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from depotkit.plans.graphs import connected_components
from depotkit.plans.joins import join_summary


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into a union-find forest in place.

    `roots` maps each index to the smallest index in its component.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def assign_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `leader`, the minimum `first` in each node's connected component, including its own.

    `nodes` has one row per integer `node`, and `edges` holds (src, dst) pairs of those ids.
    """
    components = connected_components(edges)
    leaders = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    node_leaders = join_summary(components, leaders, "component").select(
        "node", "leader"
    )
    return nodes.join(node_leaders, "node", "left").withColumn(
        "leader", coalesce("leader", "first")
    )
