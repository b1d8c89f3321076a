"""Materialize intermediate results as Parquet in the cluster's shared checkpoint folder.

A staged result is computed once however many branches read it, survives executor loss and has its
lineage truncated. Spark also has accurate size statistics, so it only broadcasts small results.
"""

from collections.abc import Callable
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from depotkit.plans.parallel import run_concurrently
from depotkit.sources.files import allocate_removable_scratch_folder

_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write `rows` to Parquet and read them back, using the `spark` session if given."""
    spark = spark or rows.sparkSession
    path, cleanup = allocate_removable_scratch_folder(spark, "stage")
    rows.write.parquet(path)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    _cleanup_callbacks[staged_df] = cleanup
    return staged_df


def release_staged(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `stage`. Other DataFrames are ignored."""
    for df in dfs:
        if cleanup := _cleanup_callbacks.pop(df, None):
            cleanup()


def stage_measured(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Stage the rows and observe an aggregate metric in the same pass, e.g. for a loop condition."""
    observation = Observation()
    staged_df = stage(rows.observe(observation, measure.alias("measure")))
    return staged_df, observation.get["measure"]


def restage(
    previous_df: DataFrame, rows: DataFrame, measure: Column
) -> tuple[DataFrame, Any]:
    """Stage the next iteration's state with `stage_measured`, then release the previous state."""
    result = stage_measured(rows, measure)
    release_staged(previous_df)
    return result


def stage_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage the rows and count them in the same pass."""
    return stage_measured(rows, count("*"))


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, [partial(stage, df) for df in dfs])
