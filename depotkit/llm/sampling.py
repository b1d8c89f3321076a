"""Bounded, deterministic sampling for model fitting, independent of partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def hash_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return up to `limit` rows with the smallest hashes of the unique `key` column.

    Hashes are uniformly distributed, so a prefilter keeps about twice that many rows. Without it,
    every partition would send its own `limit` rows to the single task that applies the final limit.
    """
    key_hash = xxhash64(key)
    fraction = (2 * limit + 100) / max(df.count(), 1)
    if fraction < 1:
        df = df.where(key_hash < int(fraction * 2**64) - 2**63)
    return df.orderBy(key_hash, key).limit(limit)
