"""Tests for embedding deduplication and nearest-neighbour search against brute-force results."""

import math

import numpy as np
import pytest

from depotkit.llm import queries
from depotkit.llm.embedding_dedup import find_embedding_duplicates
from depotkit.llm.kmeans_tree import fit_kmeans_tree
from depotkit.llm.neighbours import (
    IndexSettings,
    build_index,
    calibrate,
    nearest_neighbours,
    search,
)
from depotkit.specifications import load_specification
from tests.llm.support import (
    run_corpus_sql,
    connected_components,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
DIMENSION = 12
INVALID_ROWS = [
    (9000, None, 0),
    (9020, [], 0),
    (9040, [0.0] * DIMENSION, 0),
    (9060, [None] + [1.0] * (DIMENSION - 1), 0),
    (9080, [math.nan] + [1.0] * (DIMENSION - 1), 0),
    (9100, [-math.inf] + [1.0] * (DIMENSION - 1), 0),
]


def clustered_rows(count):
    """Generate clustered vectors with varying norms. Every tenth vector duplicates the first."""
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(25, DIMENSION)) * np.linspace(2, 0.3, DIMENSION)
    vectors = centres[rng.integers(25, size=count)] + rng.normal(
        0, 0.4, (count, DIMENSION)
    )
    vectors = (vectors * rng.uniform(0.5, 2, (count, 1))).astype(np.float32)
    vectors[::10] = vectors[0]
    return [(n, vector.tolist(), int(n % 4 == 3)) for n, vector in enumerate(vectors)]


def exact_neighbours(rows, k):
    vectors = np.array([vector for _, vector, _ in rows])
    for query_id in range(0, len(rows), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        nearest = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ][:k]
        yield from (
            (query_id, rank, n, float(scores[n])) for rank, n in enumerate(nearest, 1)
        )


@pytest.mark.parametrize("tile_rows", [4_096, 9])
def test_duplicates_match_brute_force(spark, tile_rows):
    rows = clustered_rows(700)
    rows += [rows[1], rows[2], (5, *rows[6][1:])]
    singletons = [
        *INVALID_ROWS,
        (9120, [1.0], 0),
        (9140, rows[0][1], None),
        (None, rows[0][1], 0),
    ]
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    canonical_ids = [
        ids[list(group)].min()
        for group in connected_components(len(rows), np.argwhere(adjacency))
    ]
    expected = [
        *zip(
            ids.tolist(),
            (adjacency.sum(axis=1) - 1).tolist(),
            canonical_ids,
            ids == canonical_ids,
        ),
        *[(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons],
    ]
    df = with_clashing_columns(
        spark.createDataFrame(rows + singletons, EMBEDDINGS_SCHEMA)
    )
    assert_same_rows(
        find_embedding_duplicates(df, tile_rows=tile_rows).collect(), expected
    )


def test_cosine_similarity_threshold_is_inclusive(spark):
    rows = [(1, [4.0, 3.0], 1), (2, [1.0, 0.0], 2), (3, [4.0, -3.0001], None)]
    groups_df = find_embedding_duplicates(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), 0.8, within=None
    )
    assert values(groups_df) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_duplicates_query_matches_sql_specification(spark, tmp_path):
    df = spark.createDataFrame(clustered_rows(150) + INVALID_ROWS, EMBEDDINGS_SCHEMA)
    df.toPandas().to_parquet(
        tmp_path / "embeddings.parquet", schema=df.toArrow().schema
    )
    result_df = queries.embedding_duplicate_groups(spark, str(tmp_path))
    sql = load_specification("embedding_duplicate_groups")
    assert_same_rows(result_df.collect(), run_corpus_sql(tmp_path, "embeddings", sql))


def test_best_bin_first_visits_every_leaf_once():
    sample = np.array([vector for _, vector, _ in clustered_rows(900)])
    tree = fit_kmeans_tree(sample, branching=4, leaf_size=10)
    assert len(tree.branches) > 5
    assert sorted(tree.best_bins(sample[3])) == list(range(tree.leaf_count))
    assert set(tree.leaves_of(sample)) == set(range(tree.leaf_count))


def test_exhaustive_search_is_exact_and_calibrated_search_meets_recall_target(spark):
    rows = clustered_rows(3_000)
    df = with_clashing_columns(
        spark.createDataFrame(rows + rows[:50] + INVALID_ROWS, EMBEDDINGS_SCHEMA)
    )
    query_df = df.where("vec_id % 20 = 0")
    index = build_index(
        df, IndexSettings(800, branching=4, leaf_size=8, shard_rows=100)
    )
    leaf_count = index.layout.tree.leaf_count
    expected = list(exact_neighbours(rows, 20))
    assert index.layout.leaf_rows.sum() + index.copies.count() == len(rows)
    assert_same_rows(search(index, query_df, 20, leaf_count).collect(), expected)

    calibration = calibrate(index, query_df, 20, sample_queries=60)
    actual = set(
        values(
            search(index, query_df, 20, calibration.leaf_visits), "query_id", "vec_id"
        )
    )
    assert calibration.leaf_visits < leaf_count / 2 and len(actual) == len(expected)
    assert sum((query_id, n) in actual for query_id, _, n, _ in expected) >= 0.9 * len(
        expected
    )


@pytest.mark.parametrize("k", [1, 5])
def test_duplicate_vectors_are_indexed_once_and_ties_break_by_id(spark, as_if_large, k):
    distinct_vectors = [[1.0, 0.0], [1.0, 1.0], [0.0, 1.0]]
    rows = [(n, distinct_vectors[n % 3], 0) for n in range(300)]
    df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    index = build_index(df)
    assert index.layout.leaf_rows.sum() == len(distinct_vectors)
    result_df = search(
        index, df.where("vec_id % 20 = 0"), k, index.layout.tree.leaf_count
    )
    assert_same_rows(result_df.collect(), exact_neighbours(rows, k))


@pytest.mark.parametrize("count", [1, 7])
def test_returns_all_other_rows_when_k_exceeds_row_count(spark, count):
    rows = clustered_rows(count)
    df = spark.createDataFrame([*rows, (None, rows[0][1], 0)], EMBEDDINGS_SCHEMA)
    query_df = df.where("vec_id = 0")
    result_df = nearest_neighbours(
        df, query_df, 20, settings=IndexSettings(leaf_size=1)
    )
    assert_same_rows(result_df.collect(), exact_neighbours(rows, 20))


def test_empty_tables(spark):
    empty_df = spark.createDataFrame([], EMBEDDINGS_SCHEMA)
    assert find_embedding_duplicates(empty_df).collect() == []
    assert nearest_neighbours(empty_df, empty_df, 5).collect() == []


def test_neighbours_query_meets_recall_target(spark, large):
    rows = spark.read.parquet(f"{large}/embeddings.parquet").orderBy("vec_id").collect()
    expected = {(query_id, n) for query_id, _, n, _ in exact_neighbours(rows, 20)}
    actual = values(queries.embedding_neighbours(spark, large), "query_id", "vec_id")
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )
