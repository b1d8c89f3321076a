"""Row deduplication that avoids shuffling unique rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64

from depotkit.plans.staging import release_staged, stage, stage_counted

# Maximum number of hashes to broadcast. Affects only the query plan, not the result.
MAX_BROADCAST_HASHES = 2_000_000

_HASH_COLUMN = "_row_hash"


def deduplicate_with_counts(
    df: DataFrame, max_broadcast: int = MAX_BROADCAST_HASHES
) -> DataFrame:
    """Return distinct rows with their occurrence count in `copies`, evaluating the input once.

    Rows with a unique hash cannot be duplicates and are not shuffled. The rest are grouped by all
    columns, so hash collisions never merge different rows. If there are too many duplicate hashes
    to broadcast, all rows are grouped instead.
    """
    hashed_df = stage(df.withColumn(_HASH_COLUMN, xxhash64(*df.columns)))
    duplicate_hashes, duplicate_hash_count = stage_counted(
        hashed_df.groupBy(_HASH_COLUMN)
        .count()
        .where(col("count") > 1)
        .select(_HASH_COLUMN)
    )
    single_copy_df = hashed_df.withColumn("copies", lit(1).cast("long"))
    if not duplicate_hash_count:
        return single_copy_df.drop(_HASH_COLUMN)

    def deduplicate(candidates_df: DataFrame) -> DataFrame:
        return stage(candidates_df.groupBy(df.columns).agg(count("*").alias("copies")))

    if duplicate_hash_count > max_broadcast:
        distinct_df = deduplicate(hashed_df)
        release_staged(hashed_df, duplicate_hashes)
        return distinct_df
    duplicate_hashes = broadcast(duplicate_hashes)
    return (
        single_copy_df.join(duplicate_hashes, _HASH_COLUMN, "left_anti")
        .drop(_HASH_COLUMN)
        .unionByName(
            deduplicate(hashed_df.join(duplicate_hashes, _HASH_COLUMN, "left_semi"))
        )
    )
