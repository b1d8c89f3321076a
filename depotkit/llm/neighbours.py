"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every row is then assigned to a leaf. Leaves are
concatenated and split into evenly sized shards, so small leaves share a shard and a large leaf
spans several. Queries traverse the tree in blocks, and each block is joined only to the shards it
probes. The number of leaves to probe is calibrated against brute-force search on sampled queries.

Identical vectors are deduplicated to their smallest id for both indexing and querying, and their
other ids are restored afterwards. This avoids pairwise comparisons within a duplicate group,
regardless of its size.

Rows dropped by `filter_valid_vectors` are excluded from both queries and candidates. Duplicate ids
are reduced to one row, keeping the greatest vector. Other columns are ignored.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from depotkit.llm.kmeans_tree import KMeansTree, fit_kmeans_tree
from depotkit.llm.sampling import hash_sample
from depotkit.llm.texts import as_numpy
from depotkit.llm.vectors import (
    as_lists,
    as_matrix,
    paired_dot_products,
    filter_valid_vectors,
)
from depotkit.plans.joins import join_summary
from depotkit.plans.parallel import get_shuffle_partitions
from depotkit.plans.staging import stage, stage_counted

TARGET_RECALL = 0.95
QUERIES_PER_BLOCK = 256
LEAF_VISIT_GROWTH_FACTOR = 1.1
MATCHES_SCHEMA = "query_id long, vec_id long, leaf int, score double"

logger = logging.getLogger(__name__)


class IndexSettings(NamedTuple):
    """Index parameters. The tree is fitted on up to `sample_rows` vectors, `leaf_size` per leaf."""

    sample_rows: int = 50_000
    branching: int = 16
    leaf_size: int = 48
    shard_rows: int = 8_192


class IndexLayout(NamedTuple):
    """The k-means tree and the mapping from its leaves to row offsets and shards."""

    tree: KMeansTree
    leaf_rows: np.ndarray
    shard_rows: int

    def starts(self) -> np.ndarray:
        """Return the starting row offset of each leaf."""
        return np.cumsum(self.leaf_rows) - self.leaf_rows

    def shards_of(self, leaves: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Yield each shard overlapping `leaves` (sorted ascending), with its full leaf range."""
        ends, next_shard = np.cumsum(self.leaf_rows), 0
        for start, end in zip(self.starts()[leaves].tolist(), ends[leaves].tolist()):
            for shard in range(
                max(next_shard, start // self.shard_rows), -(-end // self.shard_rows)
            ):
                next_shard = shard + 1
                row_bounds = [shard * self.shard_rows, next_shard * self.shard_rows - 1]
                first_leaf, last_leaf = np.searchsorted(ends, row_bounds, side="right")
                yield shard, slice(first_leaf, last_leaf + 1)


class NeighbourIndex(NamedTuple):
    """Distinct vectors in `shards` (shard, members); duplicate ids in `copies` (first, vec_id)."""

    layout: IndexLayout
    dimension: int
    shards: DataFrame
    copies: DataFrame


class SearchCalibration(NamedTuple):
    """The number of leaves to probe per query, and the recall measured at that setting."""

    leaf_visits: int
    recall: float


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Build, calibrate and `search` an index. Both DataFrames have (vec_id, embedding)."""
    index = build_index(embeddings, settings)
    calibration = calibrate(index, queries, k, target_recall)
    logger.info("%s of %d leaves", calibration, index.layout.tree.leaf_count)
    return search(index, queries, k, calibration.leaf_visits)


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> NeighbourIndex:
    """Fit the k-means tree and index the (vec_id, embedding) rows by leaf."""
    vectors_df, dimension = _deduplicate_by_id(embeddings)
    vectors_df = stage(vectors_df)
    sample = as_matrix(_collect_sample(vectors_df, settings.sample_rows)["vector"])
    if not len(sample):
        sample = np.zeros((1, dimension))
    tree = fit_kmeans_tree(sample, settings.branching, settings.leaf_size)

    @arrow_udf("int")
    def assign_leaf(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(as_matrix(vectors)))

    assigned_df = stage(
        _distinct_vectors(vectors_df).withColumn("leaf", assign_leaf("vector"))
    )
    duplicate_ids = _map_to_canonical_ids(vectors_df, assigned_df.where("has_copies"))
    counts = assigned_df.groupBy("leaf").count().toArrow()
    layout = IndexLayout(tree, np.zeros(tree.leaf_count, np.int64), settings.shard_rows)
    layout.leaf_rows[counts["leaf"].to_numpy()] = counts["count"].to_numpy()

    # Small enough to broadcast: one row per leaf, and the sample size bounds the leaf count.
    leaf_offsets = pa.table(
        {
            "leaf": range(tree.leaf_count),
            "start": layout.starts(),
            "rows": layout.leaf_rows,
        }
    )
    row_offset = col("start") + pmod(xxhash64("vec_id"), "rows")
    shards = (
        assigned_df.join(
            broadcast(vectors_df.sparkSession.createDataFrame(leaf_offsets)), "leaf"
        )
        .groupBy(floor(row_offset / settings.shard_rows).alias("shard"))
        .agg(
            sort_array(collect_list(struct("leaf", "vec_id", "vector"))).alias(
                "members"
            )
        )
    )
    return NeighbourIndex(
        layout, dimension, shards, stage(duplicate_ids.where("vec_id != first"))
    )


def calibrate(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    sample_queries: int = QUERIES_PER_BLOCK,
) -> SearchCalibration:
    """Increase the leaves probed until mean recall minus two standard errors reaches the target.

    Recall is measured on `sample_queries` queries against their exact neighbours among all rows.
    An exact neighbour is found if and only if its leaf is probed, so one brute-force scan is
    enough to evaluate every probe count.
    """
    _validate_k(k)
    tree = index.layout.tree
    sample = _collect_sample(
        _deduplicate_by_id(queries, index.dimension)[0], sample_queries
    )
    query_ids = sample["vec_id"].to_numpy()
    vectors = as_matrix(sample["vector"])

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch["members"]:
                candidates = as_matrix(members.values.field("vector"))
                yield _select_top_matches(
                    query_ids, vectors, members.values, vectors @ candidates.T, k + 1
                )

    if not len(query_ids):
        return SearchCalibration(1, 1.0)
    nearest = _nearest_rows(
        index, index.shards.mapInArrow(brute_force_search, MATCHES_SCHEMA), k + 1
    )
    ground_truth = _rank_excluding_self(nearest, k).toArrow()
    match_query_ids = ground_truth["query_id"].to_numpy()
    match_leaves = ground_truth["leaf"].to_numpy()
    probe_ranks = [
        np.argsort(list(tree.best_bins(vector)))[
            match_leaves[match_query_ids == query_id]
        ]
        for query_id, vector in zip(query_ids, vectors)
    ]
    leaf_visits = 1
    while True:
        recalls = np.array(
            [(ranks < leaf_visits).mean() if len(ranks) else 1 for ranks in probe_ranks]
        )
        recall_lower_bound = recalls.mean() - 2 * recalls.std() / math.sqrt(
            len(recalls)
        )
        if recall_lower_bound >= target_recall or leaf_visits == tree.leaf_count:
            return SearchCalibration(leaf_visits, float(recalls.mean()))
        leaf_visits = min(
            math.ceil(leaf_visits * LEAF_VISIT_GROWTH_FACTOR), tree.leaf_count
        )


def search(
    index: NeighbourIndex, queries: DataFrame, k: int, leaf_visits: int
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top k matches in its probed leaves.

    The score is the double-precision inner product, with ties broken by the smaller id. The row
    with the query's own id is excluded. Probing continues past `leaf_visits` if needed to cover
    k other rows.
    """
    _validate_k(k)
    layout = index.layout

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), QUERIES_PER_BLOCK):
                yield from _route_queries_to_shards(
                    layout, batch.slice(start, QUERIES_PER_BLOCK), k, leaf_visits
                )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_queries, first_leaf, members in zip(*batch.columns):
                yield _search_shard(
                    shard_queries.values, first_leaf.as_py(), members.values, k + 1
                )

    queries = stage(_deduplicate_by_id(queries, index.dimension)[0])
    distinct_queries, num_queries = stage_counted(_distinct_vectors(queries))
    # Queries are small but compute-heavy, so repartition by the number of query blocks.
    num_partitions = min(
        get_shuffle_partitions(distinct_queries.sparkSession),
        num_queries // QUERIES_PER_BLOCK + 1,
    )
    probes = distinct_queries.repartition(num_partitions).mapInArrow(
        route_queries,
        "shard long, first_leaf long, "
        "visitors array<struct<vec_id: long, vector: array<double>, visits: array<boolean>>>",
    )
    # Force a sort-merge join: Spark cannot estimate the routing fan-out and must not broadcast it.
    probed_shards = probes.hint("merge").join(index.shards, "shard")
    matches = probed_shards.select("visitors", "first_leaf", "members").mapInArrow(
        search_shards, MATCHES_SCHEMA
    )
    nearest = _nearest_rows(index, matches, k + 1).withColumnRenamed(
        "query_id", "first"
    )
    query_id_map = _map_to_canonical_ids(queries, distinct_queries).withColumnRenamed(
        "vec_id", "query_id"
    )
    return _rank_excluding_self(join_summary(query_id_map, nearest, "first"), k).drop(
        "leaf"
    )


def _validate_k(k: int) -> None:
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")


def _deduplicate_by_id(
    embeddings: DataFrame, dimension: int | None = None
) -> tuple[DataFrame, int]:
    vectors_df = embeddings.select(
        col("vec_id").cast("long"), col("embedding").alias("vector")
    )
    valid_df, dimension = filter_valid_vectors(vectors_df, dimension)
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector")), dimension


def _distinct_vectors(df: DataFrame) -> DataFrame:
    """Return (vector, vec_id, has_copies) for each distinct vector, keeping its smallest id."""
    return df.groupBy("vector").agg(
        F.min("vec_id").alias("vec_id"), (F.count("*") > 1).alias("has_copies")
    )


def _map_to_canonical_ids(df: DataFrame, distinct_df: DataFrame) -> DataFrame:
    """Return (first, vec_id) for vectors in `distinct_df`, where `first` is the canonical id."""
    canonical_ids = distinct_df.select("vector", col("vec_id").alias("first"))
    return df.join(canonical_ids, "vector").select("first", "vec_id")


def _collect_sample(df: DataFrame, limit: int) -> pa.Table:
    """Collect at most `limit` rows, sampled by id hash. Sampling sorts only the ids."""
    sampled_ids = hash_sample(df.select("vec_id"), "vec_id", limit)
    return (
        df.join(broadcast(sampled_ids), "vec_id", "left_semi")
        .toArrow()
        .sort_by("vec_id")
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _nearest_rows(index: NeighbourIndex, matches: DataFrame, k: int) -> DataFrame:
    """Return (query_id, nearest): the top `k` matches in rank order, with duplicates restored.

    Duplicates have equal scores and ties are broken by the smaller id, so only a vector's `k`
    smallest ids can qualify. Spark applies that limit within each partition before the shuffle.
    """
    duplicate_rank = row_number().over(Window.partitionBy("first").orderBy("vec_id"))
    duplicate_ids = (
        index.copies.withColumn("place", duplicate_rank)
        .where(col("place") < k)
        .groupBy("first")
        .agg(collect_list("vec_id"))
        .toDF("vec_id", "copies")
    )
    all_ids = array_prepend(coalesce("copies", array()), col("vec_id"))
    candidates = join_summary(
        _top_k_per_query(matches, k), duplicate_ids, "vec_id", "left"
    )
    nearest = sort_array(collect_list(struct("rank", "vec_id", "leaf", "score")))
    top_matches = _top_k_per_query(candidates.withColumn("vec_id", explode(all_ids)), k)
    return top_matches.groupBy("query_id").agg(nearest.alias("nearest"))


def _rank_excluding_self(nearest: DataFrame, k: int) -> DataFrame:
    """Return (query_id, rank, vec_id, leaf, score) for the top k, excluding self-matches."""
    non_self_matches = F.filter("nearest", lambda row: row["vec_id"] != col("query_id"))
    exploded_df = nearest.select(
        "query_id", posexplode(F.slice(non_self_matches, 1, k)).alias("place", "row")
    )
    rank = (col("place") + 1).alias("rank")
    return exploded_df.select("query_id", rank, "row.vec_id", "row.leaf", "row.score")


def _route_queries_to_shards(
    layout: IndexLayout, block: pa.RecordBatch, k: int, leaf_visits: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per probed shard, containing its queries and their leaf probe masks."""
    query_ids = as_numpy(block["vec_id"])
    vectors = as_matrix(block["vector"])
    leaf_rows = layout.leaf_rows.tolist()
    probe_mask = np.zeros((len(query_ids), len(leaf_rows)), bool)
    for query_idx, vector in enumerate(vectors):
        leaves, num_candidates = [], 0
        for leaf in layout.tree.best_bins(vector):
            leaves.append(leaf)
            num_candidates += leaf_rows[leaf]
            if len(leaves) >= leaf_visits and num_candidates > k:
                break
        probe_mask[query_idx, leaves] = True
    probed_leaves = np.flatnonzero(probe_mask.any(axis=0) & (layout.leaf_rows > 0))
    for shard, leaves in layout.shards_of(probed_leaves):
        query_mask = probe_mask[:, leaves].any(axis=1)
        shard_queries = pa.StructArray.from_arrays(
            [
                query_ids[query_mask],
                as_lists(vectors[query_mask]),
                as_lists(probe_mask[query_mask, leaves]),
            ],
            ["vec_id", "vector", "visits"],
        )
        query_list = pa.ListArray.from_arrays([0, len(shard_queries)], shard_queries)
        yield pa.record_batch(
            {"shard": [shard], "first_leaf": [leaves.start], "visitors": query_list}
        )


def _search_shard(
    shard_queries: pa.StructArray, first_leaf: int, members: pa.StructArray, k: int
) -> pa.RecordBatch:
    """Return each query's top k matches in a shard, scoring only the leaves it probes."""
    queries = as_matrix(shard_queries.field("vector"))
    candidates = as_matrix(members.field("vector"))
    probe_mask = as_numpy(shard_queries.field("visits").flatten()).reshape(
        len(queries), -1
    )
    scores = np.full((len(queries), len(candidates)), -np.inf)
    leaves = np.unique_all(as_numpy(members.field("leaf")))
    for leaf, start, count in zip(leaves.values, leaves.indices, leaves.counts):
        query_mask = probe_mask[:, leaf - first_leaf]
        member_slice = slice(start, start + count)
        scores[query_mask, member_slice] = (
            queries[query_mask] @ candidates[member_slice].T
        )
    return _select_top_matches(
        as_numpy(shard_queries.field("vec_id")), queries, members, scores, k
    )


def _select_top_matches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    members: pa.StructArray,
    scores: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Select each query's top k, rescoring candidates above or within tolerance of the k-th."""
    candidate_ids = as_numpy(members.field("vec_id"))
    candidates = as_matrix(members.field("vector"))
    kth = max(len(candidate_ids) - k, 0)
    tolerance = (
        1e-12
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(candidates, axis=1).max()
    )
    min_scores = np.partition(scores, kth, axis=1)[:, kth] - tolerance
    query_idx, member_idx = np.nonzero(
        (scores >= min_scores[:, None]) & (scores > -np.inf)
    )
    exact_scores = paired_dot_products(queries, candidates, query_idx, member_idx)
    top_idx = np.lexsort((candidate_ids[member_idx], -exact_scores, query_idx))
    top_idx = top_idx[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    ]
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx[top_idx]],
            "vec_id": candidate_ids[member_idx[top_idx]],
            "leaf": members.field("leaf").take(member_idx[top_idx]),
            "score": exact_scores[top_idx],
        }
    )
