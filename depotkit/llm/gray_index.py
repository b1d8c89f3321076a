"""Hamming-distance search over 64-bit fingerprints, using a hierarchical Gray-order index.

Neighbours in Gray order share many bits. Each index node covers a range of fingerprints in that
order and stores their common bits as a mask and a pattern. If the patterns of two nodes already
differ in too many bits, no pair under them can match, so the node pair is pruned (Tang et al.,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).

Fingerprints within d bits agree on at least one of d + 1 bands, so there is a tree for each band
and value. Trees are split into pages of bounded size. Spark traverses the levels above the pages,
and tasks search the remaining candidate page pairs.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    floor,
    inline,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
)

from depotkit.llm.components import union_edges
from depotkit.llm.texts import as_numpy, chunk_by_size
from depotkit.plans.joins import join_summary
from depotkit.plans.ordered import with_row_number
from depotkit.plans.parallel import repartition_for_fanout
from depotkit.plans.staging import stage, stage_measured

PAGE_SIZE = 16_384
# A node above the page level has up to 2 ** FANOUT_BITS children.
FANOUT_BITS = 4
FINGERPRINT_BATCH_SIZE = 1 << 18
PAIR_BATCH_SIZE = 1 << 16


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return (src, dst) edges between the distinct values of `fingerprint`.

    Two values are connected if and only if there is a path between them with Hamming distance at
    most `max_distance` per step. Tasks return a spanning forest rather than every matching pair.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    pages, max_page = stage_measured(
        _build_pages(fingerprints, max_distance, page_size), F.max("page")
    )
    search_input = pages.select("members", array().cast("array<long>")).toDF(
        "left", "right"
    )
    if max_page:
        pairs = repartition_for_fanout(
            _candidate_page_pairs(pages, max_page, max_distance),
            "tree",
            "left",
            "right",
        )
        for side in ("left", "right"):
            members = pages.select("tree", col("page").alias(side), "members")
            pairs = pairs.join(members, ["tree", side]).withColumn(side, col("members"))
            pairs = pairs.drop("members")
        search_input = search_input.unionByName(pairs.drop("tree"))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(as_numpy(side.value_lengths()) for side in batch.columns)
            for chunk in chunk_by_size(sizes, FINGERPRINT_BATCH_SIZE):
                yield _find_spanning_edges(
                    batch["left"][chunk], batch["right"][chunk], max_distance
                )

    return search_input.mapInArrow(search_partition, "src long, dst long")


def with_gray_rank(fingerprints: DataFrame) -> DataFrame:
    """Add `rank`, which sorts fingerprints in reflected binary (Gray) code order."""
    ranked = fingerprints.withColumn("rank", col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        shifted = shiftrightunsigned("rank", shift)
        ranked = ranked.withColumn("rank", col("rank").bitwiseXOR(shifted))
    # Spark integers are signed, so flip the sign bit to get unsigned sort order.
    return ranked.withColumn("rank", col("rank").bitwiseXOR(-(2**63)))


def _build_pages(
    fingerprints: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    """Split each tree into Gray-ordered pages of (tree, page, members, all_set, any_set)."""
    fingerprint = col("fingerprint")
    bounds = [64 * band // (max_distance + 1) for band in range(max_distance + 2)]
    masks = np.array(
        [2**high - 2**low for low, high in pairwise(bounds)], np.uint64
    ).view(np.int64)
    tree_keys = [
        struct(lit(band).alias("band"), fingerprint.bitwiseAND(mask).alias("bits"))
        for band, mask in enumerate(masks.tolist())
    ]
    entries = with_gray_rank(fingerprints).select(
        fingerprint, "rank", inline(array(*tree_keys))
    )
    return (
        with_row_number(entries, ["band", "bits"], ["rank"], "position")
        .groupBy("band", "bits", floor((col("position") - 1) / page_size).alias("page"))
        .agg(
            sort_array(collect_list(struct("rank", fingerprint))).alias("members"),
            bit_and(fingerprint).alias("all_set"),
            bit_or(fingerprint).alias("any_set"),
            F.max("position").alias("last_position"),
        )
        .where(col("last_position") >= min(2, page_size))
        .select(
            struct("band", "bits").alias("tree"),
            "page",
            col("members.fingerprint").alias("members"),
            "all_set",
            "any_set",
        )
    )


def _candidate_page_pairs(
    pages: DataFrame, max_page: int, max_distance: int
) -> DataFrame:
    """Return (tree, left, right) for pairs of distinct pages that are not pruned at any level."""
    multi_page_trees = pages.where(col("page") == 1).select("tree")
    pages = pages.drop("members").join(multi_page_trees, "tree", "left_semi")
    pairs = multi_page_trees.withColumns({"left": lit(0), "right": lit(0)})
    left_only_bits = col("left_all").bitwiseAND(bitwise_not("right_any"))
    right_only_bits = col("right_all").bitwiseAND(bitwise_not("left_any"))
    for level in reversed(range(math.ceil(max_page.bit_length() / FANOUT_BITS))):
        nodes = (
            pages.groupBy("tree", shiftright("page", FANOUT_BITS * level).alias("node"))
            .agg(bit_and("all_set"), bit_or("any_set"))
            .withColumn("parent", shiftright("node", FANOUT_BITS))
        )
        for side in ("left", "right"):
            children = nodes.toDF("tree", side, f"{side}_all", f"{side}_any", "parent")
            parents = pairs.withColumnRenamed(side, "parent")
            pairs = join_summary(parents, children, ["tree", "parent"]).drop("parent")
        pairs = stage(
            pairs.where(col("left") <= col("right"))
            .where(bit_count(left_only_bits.bitwiseOR(right_only_bits)) <= max_distance)
            .select("tree", "left", "right")
        )
    return pairs.where(col("left") < col("right"))


class _TreeLevel(NamedTuple):
    """The nodes at one tree level across multiple pages. A missing second child is -1."""

    mask: np.ndarray
    pattern: np.ndarray
    children: np.ndarray | None


def _find_spanning_edges(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the matches between each left page and its right page.

    If the right page is empty, the left page is compared with itself.
    """
    has_right = as_numpy(right.value_lengths()) > 0
    pages = pa.concat_arrays([left, right.filter(has_right).cast(left.type)])
    left_page_idx = np.arange(len(left))
    right_page_idx = np.where(
        has_right, len(left) + np.cumsum(has_right) - 1, left_page_idx
    )

    fingerprints = as_numpy(pages.flatten())
    levels = _build_levels(
        fingerprints.view(np.uint64), as_numpy(pages.value_lengths())
    )
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    for left_idx, right_idx in _find_pairs_within_distance(
        levels, left_page_idx, right_page_idx, max_distance
    ):
        union_edges(roots, node_ids[left_idx], node_ids[right_idx])
    has_parent = roots != np.arange(len(distinct))
    return pa.record_batch(
        {"src": distinct[has_parent], "dst": distinct[roots[has_parent]]}
    )


def _build_levels(fingerprints: np.ndarray, page_sizes: np.ndarray) -> list[_TreeLevel]:
    """Build tree levels bottom-up, merging adjacent nodes until each page has a single root."""
    levels = [_TreeLevel(~np.zeros_like(fingerprints), fingerprints, None)]
    while page_sizes.max() > 1:
        prev = levels[-1]
        page_ends = np.cumsum(page_sizes)
        offsets = np.arange(page_ends[-1]) - np.repeat(
            page_ends - page_sizes, page_sizes
        )
        page_sizes = (page_sizes + 1) // 2
        left = np.flatnonzero(offsets % 2 == 0)
        right = np.minimum(left + 1, np.repeat(page_ends, page_sizes) - 1)
        mask = (
            prev.mask[left]
            & prev.mask[right]
            & ~(prev.pattern[left] ^ prev.pattern[right])
        )
        children = np.column_stack([left, np.where(right > left, right, -1)])
        levels.append(_TreeLevel(mask, prev.pattern[left] & mask, children))
    return levels


def _find_pairs_within_distance(
    levels: list[_TreeLevel], left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of fingerprint index pairs within `max_distance` under the given root pairs.

    Each node pair inherits its parents' mask of compared bits and their partial Hamming distance,
    then adds the differences among the newly shared bits.
    """
    zeros = np.zeros(len(left), np.uint64)
    stack = [(len(levels) - 1, left, right, zeros, zeros.astype(np.uint8))]
    while stack:
        height, left, right, compared_mask, distances = stack.pop()
        mask, pattern, children = levels[height]
        shared_mask = mask[left] & mask[right]
        differing_bits = (pattern[left] ^ pattern[right]) & shared_mask & ~compared_mask
        distances = distances + np.bitwise_count(differing_bits)
        candidates = np.flatnonzero(distances <= max_distance)
        if children is None:
            yield left[candidates], right[candidates]
            continue
        left = children[left[candidates]].repeat(2, axis=1).ravel()
        right = np.tile(children[right[candidates]], 2).ravel()
        valid_pairs = np.flatnonzero((left >= 0) & (left <= right))
        for start in range(0, len(valid_pairs), PAIR_BATCH_SIZE):
            pairs = valid_pairs[start : start + PAIR_BATCH_SIZE]
            parents = candidates[pairs // 4]
            parent_state = shared_mask[parents], distances[parents]
            stack.append((height - 1, left[pairs], right[pairs], *parent_state))
