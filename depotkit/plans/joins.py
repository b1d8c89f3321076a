"""Skew-resistant equi-joins that spread hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from depotkit.plans.parallel import repartition_for_fanout
from depotkit.plans.staging import stage_counted

ROWS_PER_TILE = 1_000


def join_summary(
    df: DataFrame, summary_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to a summary that was grouped or joined on the same key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    The summary is already partitioned by the key and would skip its shuffle, so it is rebalanced.
    """
    return df.join(
        summary_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    row_ids: tuple[str, str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to distribute the output evenly.

    Spark detects skew from input size, so it misses keys with a small input but a huge output.
    Each side's rows for a key are salted into buckets of about `rows_per_tile` by hashing that
    side's column in `row_ids`. Each pair of left and right buckets is joined as a separate tile.
    A key that is small on both sides has a single tile, and its rows are not replicated.
    """
    tagged_keys = left.select(on, lit(0).alias("side")).union(right.select(on, lit(1)))
    bucket_counts = [
        ceil(count_if(col("side") == side) / rows_per_tile) for side in (0, 1)
    ]
    buckets_per_key = tagged_keys.groupBy(on).agg(array(*bucket_counts).alias("_bands"))
    return _join_in_tiles(left, right, on, row_ids, buckets_per_key)


def tiled_self_join(
    df: DataFrame, on: str, row_id: str, rows_per_tile: int = ROWS_PER_TILE
) -> DataFrame:
    """Self-join a DataFrame using the `tiled_join` strategy, aliasing the sides as `a` and `b`."""
    bucket_count = ceil(count("*") / rows_per_tile)
    buckets_per_key = df.groupBy(on).agg(
        array(bucket_count, bucket_count).alias("_bands")
    )
    return _join_in_tiles(
        df.alias("a"), df.alias("b"), on, (row_id, row_id), buckets_per_key
    )


def _join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    on: str,
    row_ids: tuple[str, str],
    buckets_per_key: DataFrame,
) -> DataFrame:
    """Run the salted join. `buckets_per_key` holds the left and right bucket counts in `_bands`."""
    hot_keys, hot_key_count = stage_counted(
        buckets_per_key.where(array_max("_bands") > 1)
    )
    if not hot_key_count:
        return _repartition_and_join(left, right, [on])

    bucket_counts = [greatest(col("_bands")[side], lit(1)) for side in (0, 1)]
    salt_columns = ["_left_band", "_right_band"]

    def add_salt(df: DataFrame, side: int, other_side: int) -> DataFrame:
        return (
            df.join(hot_keys, on, "left")
            .withColumn(
                salt_columns[side], pmod(xxhash64(row_ids[side]), bucket_counts[side])
            )
            .withColumn(
                salt_columns[other_side],
                explode(sequence(lit(0), bucket_counts[other_side] - 1)),
            )
            .drop("_bands")
        )

    return _repartition_and_join(
        add_salt(left, 0, 1), add_salt(right, 1, 0), [on, *salt_columns]
    ).drop(*salt_columns)


def _repartition_and_join(
    left: DataFrame, right: DataFrame, on: list[str]
) -> DataFrame:
    """Co-partition and sort-merge join both sides, since Spark cannot estimate their fan-out."""
    return repartition_for_fanout(left, *on).join(
        repartition_for_fanout(right, *on).hint("merge"), on
    )
