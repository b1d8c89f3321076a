"""Readers for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from depotkit.llm.training import is_held_out

# Below this size per core, a table may be a single row group, which only one task can read.
SMALL_FILE_BYTES_PER_CORE = 8 << 20


def read_table(spark: SparkSession, corpus_path: str, name: str) -> DataFrame:
    """Read a table, repartitioning a single small file because text processing is expensive."""
    df = spark.read.parquet(f"{corpus_path.rstrip('/')}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) == 1:
        size_row = df.select(df.metadataColumn("_metadata")["file_size"]).first()
        if size_row and size_row[0] < parallelism * SMALL_FILE_BYTES_PER_CORE:
            return df.repartition(parallelism)
    return df


def read_training_labels(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Read the labels table, excluding held-out rows."""
    return read_table(spark, corpus_path, "labels").where(~is_held_out())
