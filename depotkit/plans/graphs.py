"""Graph algorithms built on iterative joins. Edges are (src, dst) pairs of integer ids.

Every loop runs to convergence, with no iteration limit, and stages its state after each iteration.
The iteration count grows with the logarithm of a path's length and with the number of hubs on it.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from depotkit.plans.joins import join_summary
from depotkit.plans.parallel import run_concurrently
from depotkit.plans.staging import (
    release_staged,
    restage,
    stage,
    stage_counted,
    stage_measured,
)

# A node is a hub if its in-degree and out-degree in the pointer graph both exceed this.
HUB_DEGREE_THRESHOLD = 4
# Skip hub detection up to this many pointers, since doubling yields at most a few million rows.
SMALL_POINTER_COUNT = 4_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node connected to another, ignoring edge direction.

    The component id is its smallest node id. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never add edges
    and need only each node's smallest neighbour, an aggregate that combines map-side.
    """
    links, changed_count = stage_counted(
        edges.where(col("src") != col("dst"))
        .select(
            greatest("src", "dst").alias("child"), least("src", "dst").alias("parent")
        )
        .distinct()
    )
    while changed_count:
        links, changed_count = restage(
            links, _small_star(_large_star(links)), count_if("moved")
        )
    roots = links.select(col("parent").alias("child"), "parent").distinct()
    return links.select("child", "parent").unionByName(roots).toDF("node", "component")


def _large_star(links: DataFrame) -> DataFrame:
    """Reparent each child to its parent's smallest parent, if there is one."""
    grandparents = (
        links.groupBy("child").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return join_summary(links, grandparents, "parent", "left").select(
        "child",
        coalesce("grandparent", "parent").alias("parent"),
        col("grandparent").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each child and its other parents to the child's smallest parent."""
    min_parents = links.groupBy("child").agg(F.min("parent").alias("smallest"))
    is_other_parent = col("parent") != col("smallest")
    return (
        join_summary(links, min_parents, "child")
        .select(
            when(is_other_parent, col("parent")).otherwise(col("child")).alias("child"),
            col("smallest").alias("parent"),
            (col("moved") | is_other_parent).alias("moved"),
        )
        .groupBy("child", "parent")
        .agg(F.max("moved").alias("moved"))
    )


def compute_distances_to_sinks(edges: DataFrame) -> DataFrame:
    """Return (node, sink, hops): the shortest path length from each node to each reachable sink.

    A sink has no outgoing edges and is 0 hops from itself.
    """
    edges = stage(edges)
    sinks = (
        edges.select(col("dst").alias("node"))
        .distinct()
        .join(edges.select(col("src").alias("node")), "node", "left_anti")
    )
    seeds = sinks.withColumns({"sink": col("node"), "label": lit(0)})
    distances, _ = _propagate_min_labels(edges, seeds, per=["sink"])
    return distances.select("node", "sink", "hops")


def find_cycle_edges(edges: DataFrame) -> DataFrame:
    """Return (src, dst, component) for every edge on a cycle, including self-loops.

    `component` is one member of the edge's strongly connected component. Each node gets the
    minimum label reachable forward and the minimum reachable backward. If they match, it is in the
    same component as that label's node. Nodes that differ on either label cannot share a component,
    so edges between them are dropped and the search repeats on the rest. Labels are hashed ids, so
    a long chain of components is split at random points rather than one component at a time.
    """
    cycle_edge_dfs = []
    remaining_edges = stage(edges.select("src", "dst"))
    while True:
        labels = _propagate_labels_bidirectionally(remaining_edges)
        candidate_edges = remaining_edges.join(
            labels.toDF("src", "labels"), "src"
        ).join(labels.toDF("dst", "labels"), ["dst", "labels"])
        is_resolved = col("labels.ahead") == col("labels.behind")
        candidate_edges, unresolved_count = stage_measured(
            candidate_edges, count_if(~is_resolved)
        )
        release_staged(labels)
        cycle_edge_dfs.append(
            candidate_edges.where(is_resolved).select(
                "src", "dst", col("labels.ahead.node").alias("component")
            )
        )
        if not unresolved_count:
            return reduce(DataFrame.unionByName, cycle_edge_dfs)
        remaining_edges = candidate_edges.where(~is_resolved).select("src", "dst")


def _propagate_labels_bidirectionally(edges: DataFrame) -> DataFrame:
    """Return (node, labels): the minimum forward and backward labels of possible cycle nodes."""
    bidirectional_edges = edges.withColumn("forward", lit(True)).union(
        edges.select("dst", "src", lit(False))
    )
    seeds = bidirectional_edges.select("forward", col("src").alias("node")).distinct()
    seeds = seeds.withColumn("label", struct(xxhash64("node").alias("rank"), "node"))
    min_labels, pointers = _propagate_min_labels(
        bidirectional_edges, seeds, layer=["forward"]
    )
    # A node on a cycle starts walks of every length, so exclude nodes with no outgoing pointer.
    candidate_nodes = pointers.select("forward", col("src").alias("node"))
    labels = stage(
        min_labels.join(candidate_nodes, ["forward", "node"], "left_semi")
        .groupBy("node")
        .agg(
            F.min(when(col("forward"), col("label"))).alias("ahead"),
            F.min(when(~col("forward"), col("label"))).alias("behind"),
        )
        .dropna()
        .select("node", struct("ahead", "behind").alias("labels"))
    )
    release_staged(min_labels, pointers)
    return labels


def _propagate_min_labels(
    edges: DataFrame,
    seeds: DataFrame,
    per: Sequence[str] = (),
    layer: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Find each node's minimum reachable seed label and its distance, using pointer doubling.

    `seeds` has (node, label) plus the `per` columns, and a separate result is kept for each `per`
    value. The `layer` columns, on both edges and seeds, identify independent graphs processed
    together. A node's pointers lead to the nodes from which a better label may still be reachable.
    Returns the labels and the final pointers.
    """
    node_key = [*layer, *per, "node"]
    min_labels = seeds.withColumn("hops", lit(0).cast("long"))
    pointers = edges.withColumn("length", lit(1).cast("long"))
    pointer_count = edges.count()
    improved = True
    while improved and pointer_count:
        candidate_labels = (
            pointers.withColumnRenamed("src", "node")
            .join(min_labels.withColumnRenamed("node", "dst"), [*layer, "dst"])
            .select(*node_key, "label", (col("hops") + col("length")).alias("hops"))
        )
        updated_labels = (
            min_labels.withColumn("improved", lit(False))
            .unionByName(candidate_labels.withColumn("improved", lit(True)))
            .groupBy(node_key)
            .agg(F.min(struct("label", "hops", "improved")).alias("best"))
            .select(*node_key, "best.*")
        )
        previous_state = min_labels, pointers
        (min_labels, improved), (pointers, pointer_count) = run_concurrently(
            edges.sparkSession,
            [
                partial(stage_measured, updated_labels, count_if("improved")),
                partial(
                    stage_counted, _double_pointers(pointers, pointer_count, layer)
                ),
            ],
        )
        release_staged(*previous_state)
    return min_labels, pointers


def _double_pointers(
    pointers: DataFrame, pointer_count: int, layer: Sequence[str]
) -> DataFrame:
    """Compose each pair of consecutive pointers into one.

    Pointers ending at a hub are not extended, to avoid an incoming-by-outgoing cross product.
    """
    join_keys = [*layer, "via"]
    incoming = pointers.withColumnRenamed("dst", "via")
    outgoing = pointers.withColumnsRenamed({"src": "via", "length": "more"})
    if pointer_count > SMALL_POINTER_COUNT:
        endpoints = incoming.select(*join_keys, lit(True).alias("enters")).union(
            outgoing.select(*join_keys, lit(False))
        )
        min_degree = least(count_if("enters"), count_if(~col("enters")))
        hubs = stage(
            endpoints.groupBy(join_keys)
            .agg(min_degree.alias("fan"))
            .where(col("fan") > HUB_DEGREE_THRESHOLD)
        )
        hub_self_loops = hubs.select(
            *join_keys, col("via").alias("dst"), lit(0).alias("more")
        )
        outgoing = outgoing.join(hubs, join_keys, "left_anti").unionByName(
            hub_self_loops
        )
    return (
        incoming.join(outgoing, join_keys)
        .groupBy("src", "dst", *layer)
        .agg(F.min(col("length") + col("more")).alias("length"))
    )
