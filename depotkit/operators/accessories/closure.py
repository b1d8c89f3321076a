"""Transitive closure of each item's mandatory accessories.

Paths are never enumerated. One row per (parent, accessory) aggregates all paths up to a given
length, and a self-join doubles that length, so n levels take about log2(n) iterations. On densely
connected graphs the self-join is cubic, so paths are extended one edge at a time instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    inline,
    lit,
    raise_error,
    try_multiply,
    try_sum,
    when,
)

from depotkit.functions.decimals import COUNT_TOTAL_TYPE, TOTAL_TYPE, zero_if_null
from depotkit.functions.flags import holds
from depotkit.operators.accessories.order_entry import mandatory_lists
from depotkit.plans.joins import join_summary, tiled_join
from depotkit.plans.staging import release_staged, restage, stage_measured
from depotkit.sources import Snapshot

PAIR_KEYS = ["parent_uid", "accessory_uid"]

# Quantities are scaled to integer billionths so multiplying by path counts needs no rounding.
DECIMAL_SCALE = 9
# Tile size, in paths per side, for skewed joins on items with many incoming and outgoing paths.
TILE_PATHS = 250
# Estimated fixed overhead of one iteration, expressed as a number of joined rows.
PASS_ROWS = 1_000_000


def accessory_closure(snapshot: Snapshot) -> DataFrame:
    """Return each item's mandatory accessories at any depth, with quantities summed over all paths.

    Each path contributes the quantity of its last edge. The quantity is null if the parent reaches
    a cycle, since the sum is unbounded. Any other quantity that overflows 38 digits is an error.
    """
    links, depth = stage_measured(_direct_links(snapshot), F.max("min_depth"))
    # Use a separate DataFrame so releasing the first iteration does not release `links`.
    paths, max_length = links.select("*"), 1
    while depth == max_length:
        extended, max_length = _run_closure_iteration(paths, links, max_length)
        paths, depth = restage(paths, extended, F.max("min_depth"))

    # All pairs are now known, but acyclic paths longer than any shortest path may remain uncounted.
    flagged, can_extend = restage(
        paths, _flag_cycles(paths), F.max(col("at_full_length") & ~col("has_loop"))
    )
    cyclic = flagged.where("has_loop")
    paths = flagged.where(~col("has_loop")).drop("has_loop")
    while can_extend:
        extended, max_length = _run_closure_iteration(paths, links, max_length)
        paths, can_extend = restage(paths, extended, F.max("at_full_length"))
    release_staged(links)

    overflow = raise_error(
        format_string("item %d needs more of %d than can be stored", *PAIR_KEYS)
    )
    quantity = coalesce(
        concat("billionths", lit(f"E-{DECIMAL_SCALE}")).cast(TOTAL_TYPE), overflow
    )
    return (
        cyclic.unionByName(paths.withColumn("has_loop", lit(False)))
        .where(col("parent_uid") != col("accessory_uid"))
        .select(
            *PAIR_KEYS,
            "min_depth",
            "has_loop",
            when(~col("has_loop"), quantity).alias("total_quantity"),
        )
    )


def _direct_links(snapshot: Snapshot) -> DataFrame:
    """Build the table of single-edge paths. `longest_paths` counts the paths of maximum length."""
    return (
        mandatory_lists(snapshot)
        .select(col("inv_mast_uid").alias("parent_uid"), inline("required"))
        .select(
            *PAIR_KEYS,
            lit(1).cast("long").alias("min_depth"),
            (zero_if_null("quantity") * 10**DECIMAL_SCALE)
            .cast(COUNT_TOTAL_TYPE)
            .alias("billionths"),
            lit(True).alias("at_full_length"),
            lit(1).cast(COUNT_TOTAL_TYPE).alias("longest_paths"),
        )
    )


def _run_closure_iteration(
    paths: DataFrame, links: DataFrame, max_length: int
) -> tuple[DataFrame, int]:
    """Extend paths by doubling or by one edge, and return them with the new maximum length."""
    if max_length > 1 and _should_double_paths(paths, max_length):
        return _extend_paths(paths, paths, max_length), 2 * max_length
    return _extend_paths(paths, links, max_length), max_length + 1


def _should_double_paths(paths: DataFrame, max_length: int) -> bool:
    """Return whether doubling is estimated to cost no more than the equivalent one-edge steps."""
    prefixes = paths.where("at_full_length").select("accessory_uid", lit(0))
    endpoints = prefixes.union(paths.select("parent_uid", "min_depth")).toDF(
        "via", "onward"
    )
    suffix_depth = col("onward")
    fan_in = count_if(suffix_depth == 0).cast("double")
    fan_out = count_if(suffix_depth > 0)
    rows_by_item = endpoints.groupBy("via").agg(
        (fan_in * fan_out).alias("doubling"),
        (fan_in * count_if(suffix_depth == 1) + fan_out).alias("step"),
    )
    doubling_cost, step_cost = rows_by_item.agg(
        F.sum("doubling"), F.sum("step")
    ).first()
    return doubling_cost <= max_length * (step_cost + PASS_ROWS)


def _extend_paths(
    paths: DataFrame, extensions: DataFrame, max_length: int
) -> DataFrame:
    """Append `extensions` to the maximum-length paths and merge the results into `paths`."""
    prefixes = paths.where("at_full_length").select(*PAIR_KEYS, "longest_paths")
    suffixes = extensions.withColumnRenamed("parent_uid", "via")
    extended = (
        tiled_join(
            prefixes.toDF("parent_uid", "via", "heads"),
            suffixes,
            "via",
            tuple(PAIR_KEYS),
            TILE_PATHS,
        )
        .withColumns(
            {
                "min_depth": col("min_depth") + max_length,
                "billionths": try_multiply("heads", "billionths"),
                "longest_paths": try_multiply("heads", "longest_paths"),
            }
        )
        .select(paths.columns)
    )
    existing = paths.withColumns(
        {"at_full_length": lit(False), "longest_paths": lit(0)}
    )
    return (
        extended.unionByName(existing)
        .groupBy(PAIR_KEYS)
        .agg(
            F.min("min_depth").alias("min_depth"),
            _sum_or_null_on_overflow("billionths"),
            F.max("at_full_length").alias("at_full_length"),
            _sum_or_null_on_overflow("longest_paths"),
        )
    )


def _sum_or_null_on_overflow(name: str) -> Column:
    """Sum a column, returning null on overflow or any null input so cycles do not fail the job."""
    return when(count(name) == count("*"), try_sum(name)).alias(name)


def _flag_cycles(paths: DataFrame) -> DataFrame:
    cycle_nodes = paths.where(col("parent_uid") == col("accessory_uid")).select(
        "accessory_uid"
    )
    ancestors = (
        paths.join(cycle_nodes, "accessory_uid", "left_semi")
        .select("parent_uid")
        .distinct()
    )
    flagged = join_summary(
        paths, ancestors.withColumn("has_loop", lit(True)), "parent_uid", "left"
    )
    return flagged.withColumn("has_loop", holds(col("has_loop")))
