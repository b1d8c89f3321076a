"""Near-duplicate embedding detection by exact, tiled cosine similarity in principal-axis order.

Unit vectors are rotated onto their principal axes, so the leading coordinates account for most of
a dot product. The remaining coordinates contribute at most the product of their norms, and a pair
is pruned as soon as its upper bound falls below the threshold. Each group is sorted along the first
axis and split into tiles of bounded size; tiles too far apart on that axis are never compared.
Isotropic vectors allow few tiles to be pruned, so their cost is quadratic in the group size,
although the work is distributed across tasks.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    zeroifnull,
)

from depotkit.llm.components import union_edges, assign_connected_components
from depotkit.llm.texts import as_numpy
from depotkit.llm.vectors import as_matrix, paired_dot_products, filter_valid_vectors
from depotkit.plans.joins import join_summary
from depotkit.plans.ordered import with_row_number
from depotkit.plans.parallel import repartition_for_fanout
from depotkit.plans.staging import stage

MIN_COSINE = 0.93
TILE_ROWS = 4_096
STRIP_ROWS = 256
# A task compares two blocks of up to this many tiles each, receiving every tile only once.
TILES_PER_BLOCK = 4
# Fractions of the dimensions after which the upper bound is checked.
PRUNING_CHECKPOINTS = (0.25, 0.5, 0.75, 1.0)
# Below this fraction of remaining pairs, per-pair dot products are faster than a matrix product.
SPARSE_DENSITY_THRESHOLD = 0.02
# Exceeds the rotation's rounding error. Pairs this near the threshold use the original vectors.
TOLERANCE = 1e-9


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    within: str | None = "label",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for every (vec_id, embedding) row.

    Two rows are linked if their `within` values are equal and non-null, and their cosine similarity
    is at least `min_cosine`. `n_links` is a row's degree, `component_id` is the smallest id in its
    connected component, and `kept` flags that id. Exact duplicates are linked to each other. Rows
    rejected by `filter_valid_vectors` have no links and are kept. Other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    group_key = col(within) if within else lit(0)
    vectors = embeddings.select(
        "vec_id", group_key.alias("group"), col("embedding").alias("vector")
    )
    valid_vectors, dimension = filter_valid_vectors(
        vectors.where(col("group").isNotNull())
    )
    distinct_vectors = stage(
        valid_vectors.groupBy("group", "vector")
        .agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    axes = compute_principal_axes(distinct_vectors, dimension)
    edges = stage(
        _compare_tiles(
            _assign_tiles(distinct_vectors, axes, tile_rows), axes, min_cosine
        )
    )

    degrees = edges.groupBy(col("src").alias("node")).agg(F.sum("links").alias("links"))
    components = assign_connected_components(
        distinct_vectors, edges.select("src", "dst")
    ).join(degrees, "node", "left")
    keyed_vectors = vectors.withColumn(
        "group", when(col("vec_id").isNotNull(), col("group"))
    )
    component_id = coalesce("leader", "vec_id")
    return join_summary(keyed_vectors, components, ["group", "vector"], "left").select(
        "vec_id",
        zeroifnull(zeroifnull("links") + col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def compute_principal_axes(df: DataFrame, dimension: int) -> np.ndarray:
    """Return the principal axes of the normalized `vector` values as columns, largest first.

    The vectors are not centred, so the rotation preserves their dot products.
    """

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dimension, dimension))
        for batch in batches:
            unit_vectors = _l2_normalize(as_matrix(batch["vector"]))
            moments += unit_vectors.T @ unit_vectors
        flat_indices = np.flatnonzero(np.tril(moments))
        yield pa.record_batch(
            {"cell": flat_indices, "moment": moments.ravel()[flat_indices]}
        )

    moment_sums = (
        df.select("vector")
        .mapInArrow(compute_moments, "cell long, moment double")
        .groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
    )
    lower_triangle = np.zeros(dimension * dimension)
    lower_triangle[moment_sums["cell"].to_numpy()] = moment_sums["moment"].to_numpy()
    return (
        np.linalg.eigh(lower_triangle.reshape(dimension, dimension))
        .eigenvectors[:, ::-1]
        .copy()
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_tiles(
    distinct_vectors: DataFrame, axes: np.ndarray, tile_rows: int
) -> DataFrame:
    """Add `lead`, the first principal coordinate, and assign each `tile` in `lead` order."""
    first_axis = axes[:, 0]

    @arrow_udf("double")
    def project(vectors: pa.Array) -> pa.Array:
        return pa.array(_l2_normalize(as_matrix(vectors)) @ first_axis)

    projected = distinct_vectors.drop("first").withColumn("lead", project("vector"))
    ranked = with_row_number(projected, ["group"], ["lead", "node"], "tile")
    return stage(ranked.withColumn("tile", floor((col("tile") - 1) / tile_rows)))


def _candidate_block_ranges(vectors: DataFrame, max_distance: float) -> DataFrame:
    """Return (group, block, lowest, highest), the range of blocks to compare each block with.

    Candidate blocks are those within `max_distance` on the first principal axis.
    """
    blocks = vectors.groupBy("group", "block").agg(
        F.min("lead").alias("low"), F.max("lead").alias("high")
    )
    # One sweep-line pass finds the blocks whose intervals [low, high + max_distance] overlap.
    endpoints = array(
        struct(col("low").alias("at"), lit(False).alias("closes")),
        struct((col("high") + max_distance).alias("at"), lit(True).alias("closes")),
    )
    is_end = col("closes")
    sweep_window = Window.partitionBy("group").orderBy("at", "closes")
    return (
        blocks.select("group", "block", inline(endpoints))
        .withColumn("closed", count_if(is_end).over(sweep_window))
        .withColumn("opened", count_if(~is_end).over(sweep_window))
        .groupBy("group", "block")
        .agg(F.min("closed").alias("lowest"), (F.max("opened") - 1).alias("highest"))
    )


def _compare_tiles(tiled: DataFrame, axes: np.ndarray, min_cosine: float) -> DataFrame:
    """Return (src, dst, links): each linked node, its root and its degree, per block pair."""
    max_distance = math.sqrt(2 - 2 * min_cosine + TOLERANCE)
    vectors = tiled.withColumn("block", floor(col("tile") / TILES_PER_BLOCK))
    pair_keys = ["group", "left", "right"]
    replicated = (
        join_summary(
            vectors, _candidate_block_ranges(vectors, max_distance), ["group", "block"]
        )
        .withColumn("other", explode(sequence("lowest", "highest")))
        .withColumns(
            {"left": least("block", "other"), "right": greatest("block", "other")}
        )
        .select(*pair_keys, "tile", "node", "copies", "vector")
    )

    def compare_block_pair(table: pa.Table) -> pa.Table:
        return _compare_blocks(table, axes, min_cosine, max_distance)

    block_pairs = repartition_for_fanout(replicated, *pair_keys).groupBy(pair_keys)
    return block_pairs.applyInArrow(
        compare_block_pair, "src long, dst long, links long"
    )


class _Tile(NamedTuple):
    """A subset of a task's rows, with rotated unit vectors split at the pruning checkpoints."""

    rows: np.ndarray
    segments: list[np.ndarray]
    suffix_norms: list[np.ndarray]


def _build_tile(rotated: np.ndarray, row_indices: np.ndarray) -> _Tile:
    stops = sorted(
        {math.ceil(fraction * rotated.shape[1]) for fraction in PRUNING_CHECKPOINTS}
    )
    return _Tile(
        row_indices,
        [rotated[row_indices, start:stop] for start, stop in pairwise([0, *stops])],
        [np.linalg.norm(rotated[row_indices, stop:], axis=1) for stop in stops],
    )


def _compare_blocks(
    table: pa.Table, axes: np.ndarray, min_cosine: float, max_distance: float
) -> pa.Table:
    vectors = as_matrix(table["vector"])
    rotated = _l2_normalize(vectors) @ axes
    norms = np.linalg.norm(vectors, axis=1)
    node_ids = as_numpy(table["node"])
    copy_counts = as_numpy(table["copies"])
    roots = np.arange(len(node_ids))
    degrees = np.zeros(len(node_ids), np.int64)
    for strip, tile in _candidate_tile_pairs(table, rotated, max_distance):
        left_idx, right_idx, cosine = _find_similar_pairs(
            strip, tile, min_cosine - TOLERANCE
        )
        borderline = np.flatnonzero(cosine < min_cosine + TOLERANCE)
        products = paired_dot_products(
            vectors, vectors, left_idx[borderline], right_idx[borderline]
        )
        cosine[borderline] = products / (
            norms[left_idx[borderline]] * norms[right_idx[borderline]]
        )
        is_match = cosine >= min_cosine
        if strip.rows[0] in tile.rows:
            is_match &= left_idx < right_idx
        left_idx = left_idx[is_match]
        right_idx = right_idx[is_match]
        np.add.at(degrees, left_idx, copy_counts[right_idx])
        np.add.at(degrees, right_idx, copy_counts[left_idx])
        union_edges(roots, left_idx, right_idx)
    return pa.table({"src": node_ids, "dst": node_ids[roots], "links": degrees}).filter(
        degrees > 0
    )


def _candidate_tile_pairs(
    table: pa.Table, rotated: np.ndarray, max_distance: float
) -> Iterator[tuple[_Tile, _Tile]]:
    """Yield (left-block strip, right-block tile) pairs within `max_distance` on the first axis."""
    tile_ids = as_numpy(table["tile"])
    left_ids, right_ids = (
        np.unique(tile_ids[tile_ids // TILES_PER_BLOCK == table[side][0].as_py()])
        for side in ("left", "right")
    )
    for right_id in right_ids:
        tile = _build_tile(rotated, np.flatnonzero(tile_ids == right_id))
        in_range = rotated[:, 0] >= rotated[tile.rows, 0].min() - max_distance
        for left_id in left_ids[left_ids <= right_id]:
            row_indices = np.flatnonzero((tile_ids == left_id) & in_range)
            for start in range(0, len(row_indices), STRIP_ROWS):
                yield _build_tile(
                    rotated, row_indices[start : start + STRIP_ROWS]
                ), tile


def _find_similar_pairs(
    left: _Tile, right: _Tile, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the row indices and cosines of pairs with a cosine of at least `threshold`."""
    steps = zip(left.segments, right.segments, left.suffix_norms, right.suffix_norms)
    partial_dots = 0.0
    for left_segment, right_segment, left_suffix_norms, right_suffix_norms in steps:
        partial_dots = left_segment @ right_segment.T + partial_dots
        is_candidate = (
            partial_dots + np.outer(left_suffix_norms, right_suffix_norms) >= threshold
        )
        if (
            np.count_nonzero(is_candidate)
            < SPARSE_DENSITY_THRESHOLD * is_candidate.size
        ):
            break
    (left_idx, right_idx), partial_dots = (
        np.nonzero(is_candidate),
        partial_dots[is_candidate],
    )
    for left_segment, right_segment, left_suffix_norms, right_suffix_norms in steps:
        partial_dots += paired_dot_products(
            left_segment, right_segment, left_idx, right_idx
        )
        is_candidate = (
            partial_dots + left_suffix_norms[left_idx] * right_suffix_norms[right_idx]
            >= threshold
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        partial_dots = partial_dots[is_candidate]
    return left.rows[left_idx], right.rows[right_idx], partial_dots
