"""Tests for distributed primitives against brute-force results, covering hot keys and long chains."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from depotkit.plans import graphs
from depotkit.plans.joins import tiled_join
from depotkit.plans.ordered import (
    running_max,
    running_min,
    running_sum,
    with_row_number_in_groups,
    with_running_aggregates,
)
from depotkit.plans.sessions import sessionize_spans
from tests.support import assert_same_rows, ts, values


@pytest.mark.parametrize("group", [["key"], []])
def test_running_aggregates_match_native_window(spark, as_if_large, group):
    df = spark.range(3000).selectExpr(
        "id",
        "case when id % 3 = 0 then 7 when id % 3 = 1 then null else id % 50 end as key",
        "nullif(hash(id) % 20, 0) as time",
        "nullif(hash(id, 1) % 9, 0) as amount",
    )
    order_by = [desc_nulls_first("time"), "id"]
    amount = col("amount")
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*",
        zeroifnull(F.sum(amount).over(preceding_window)),
        F.min("id").over(preceding_window),
        F.max("id").over(preceding_window),
    )
    aggregates = {
        "total": running_sum(amount),
        "lowest": running_min(col("id")),
        "highest": running_max(col("id")),
    }
    assert_same_rows(
        with_running_aggregates(df, group, order_by, **aggregates).collect(),
        expected_df.collect(),
    )


def test_row_numbering_splits_large_groups_across_partitions(spark, as_if_large):
    df = spark.range(3000).selectExpr("id", "if(id % 2 = 0, null, id % 100) as key")
    numbered_df = with_row_number_in_groups(
        df, ["key"], ["id"], "position", rows_per_window=100
    )
    expected_df = df.select(
        "*", row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    rows_with_partition = numbered_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows([row[:3] for row in rows_with_partition], expected_df.collect())
    assert len({row.task for row in rows_with_partition if row.key is None}) > 3


@pytest.mark.parametrize("hot_rows", [(100, 100), (600, 5), (5, 600)])
def test_tiled_join_matches_native_join_and_distributes_hot_key(
    spark, as_if_large, hot_rows
):
    left_df, right_df = (
        spark.range(-num_rows, 30).selectExpr(
            f"id as {name}", "nullif(greatest(id, 0), 7) as key"
        )
        for name, num_rows in zip("ab", hot_rows)
    )
    joined_df = tiled_join(
        left_df, right_df, "key", row_ids=("a", "b"), rows_per_tile=10
    )
    assert_same_rows(joined_df.collect(), left_df.join(right_df, "key").collect())
    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_session_gap_is_inclusive(spark):
    times = ["23:50:00", "23:55:00", "23:55:00", "23:44:59.999999"]
    events = [("a", ts(f"1969-12-31 {time}")) for time in times]
    events += [("a", ts("1970-01-01")), ("b", ts("1969-12-31 23:47"))]
    spans_df = spark.createDataFrame(events, "user string, start timestamp_ntz")
    spans_df = spans_df.withColumns({"end": col("start"), "events": lit(1)})
    sessions_df = sessionize_spans(
        spans_df, "user", "start", "end", timedelta(minutes=5), events=F.sum
    )
    assert values(sessions_df, "user", "events") == [("a", 1), ("a", 4), ("b", 1)]


def _shuffled_ids(edges):
    ids = random.Random(1).sample(range(-2000, 2000), 2000)
    return sorted({(ids[src], ids[dst]) for src, dst in edges})


def _random_graph(num_nodes, num_edges):
    randrange = random.Random(num_edges).randrange
    return [(randrange(num_nodes), randrange(num_nodes)) for _ in range(num_edges)]


GRAPHS = {
    "long chain into a long ring with a way out": [
        *[(n, n + 1) for n in range(300)],
        (300, 150),
        (200, 301),
    ],
    "row of small cycles": [(n, n + 1) for n in range(41)]
    + [(n + 1, n) for n in range(0, 40, 3)],
    "hub": [(n, 0) for n in range(1, 500)] + [(0, 500), (501, 501)],
    "sparse": _random_graph(200, 230),
    "dense": _random_graph(80, 240),
}


def _distances(edges):
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    distances = {}
    for start in list(successors):
        frontier, hops = successors[start], 1
        while frontier:
            distances.update({(start, node): hops for node in frontier})
            reached = {dst for node in frontier for dst in successors.get(node, ())}
            frontier, hops = {
                node for node in reached if (start, node) not in distances
            }, hops + 1
    return distances


@pytest.fixture(params=GRAPHS)
def graph(spark, request):
    edges = _shuffled_ids(GRAPHS[request.param])
    return edges, spark.createDataFrame(edges, "src long, dst long")


def test_connected_components(graph):
    edges, edges_df = graph
    undirected_edges = [
        (a, b) for src, dst in edges if src != dst for a, b in ((src, dst), (dst, src))
    ]
    component_ids = {}
    for node, other in _distances(undirected_edges):
        component_ids[node] = min(other, component_ids.get(node, node))
    assert values(graphs.connected_components(edges_df)) == sorted(
        component_ids.items()
    )


def test_distances_to_sinks(graph):
    edges, edges_df = graph
    sinks = {dst for _, dst in edges} - {src for src, _ in edges}
    expected = [
        (*pair, hops) for pair, hops in _distances(edges).items() if pair[1] in sinks
    ]
    assert values(
        graphs.compute_distances_to_sinks(edges_df).where("hops > 0")
    ) == sorted(expected)


def test_find_cycle_edges(graph):
    edges, edges_df = graph
    reachable = _distances(edges)
    cycle_edges = graphs.find_cycle_edges(edges_df).collect()
    assert sorted(row[:2] for row in cycle_edges) == [
        edge for edge in edges if edge[::-1] in reachable
    ]
    component_ids = {row.src: row.component for row in cycle_edges}
    for a, b in combinations(component_ids, 2):
        assert (component_ids[a] == component_ids[b]) == (
            (a, b) in reachable and (b, a) in reachable
        )


def test_hub_avoids_cross_product_of_incoming_and_outgoing_edges(spark):
    num_spokes, chain_length = 30_000, 100
    incoming_df = spark.range(1, num_spokes + 1).selectExpr("id as src", "0L as dst")
    outgoing_df = incoming_df.selectExpr("0L", "-src")
    fan_in_df = incoming_df.selectExpr("-src", f"{num_spokes} + 1L")
    chain_df = spark.range(num_spokes + 1, num_spokes + 1 + chain_length).selectExpr(
        "id", "id + 1"
    )
    distances_df = graphs.compute_distances_to_sinks(
        incoming_df.union(outgoing_df).union(fan_in_df).union(chain_df)
    )
    assert (
        values(distances_df.where(col("node").between(1, num_spokes)), "hops")
        == [chain_length + 3] * num_spokes
    )

    bidirectional_df = incoming_df.union(incoming_df.select("dst", "src"))
    cycle_edges_df = graphs.find_cycle_edges(bidirectional_df.union(outgoing_df))
    assert values(cycle_edges_df, "src", "dst") == values(bidirectional_df)


def _misspelt_words(alphabet, lengths, prefix=""):
    """Generate synthetic words, each in several variants with up to three random edits."""
    rng, words = random.Random(3), set()
    for length in lengths:
        original = prefix + "".join(rng.choices(alphabet, k=length))
        for _ in range(8):
            word = original
            for _ in range(rng.randint(0, 3)):
                position = rng.randrange(len(word) + 1)
                inserted = rng.choice(["", *alphabet])
                word = word[:position] + inserted + word[position + rng.randint(0, 1) :]
            words.add(word)
    return sorted(words - {""})
