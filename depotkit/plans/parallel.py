"""Parallelism helpers: run independent actions concurrently and repartition before a fan-out."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, explode, least, lit, sequence

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8
COPIES_PER_BLOCK = 100_000


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently. Wait for all before raising the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    Spark sizes tasks by input bytes, so a small input would run in a single task even if it expands
    a thousandfold. An explicit partition count prevents AQE from coalescing the partitions.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def replicate_rows(
    df: DataFrame, count_column: str, copies_per_block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Repeat each row the number of times given in `count_column`, then drop that column.

    Copies are generated in blocks, so a row with a high count is expanded by multiple tasks.
    """
    block_starts = sequence(
        lit(0).cast("long"), col(count_column) - 1, lit(copies_per_block)
    )
    blocks_df = repartition_for_fanout(
        df.where(col(count_column) > 0).withColumn("_start", explode(block_starts))
    )
    block_size = least(col(count_column) - col("_start"), lit(copies_per_block)).cast(
        "int"
    )
    replicated_df = blocks_df.withColumn(
        "_copy", explode(array_repeat(lit(0), block_size))
    )
    return replicated_df.drop(count_column, "_start", "_copy")
