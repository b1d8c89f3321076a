"""Merge-on-read Parquet tables that a stream updates without a full rewrite per micro-batch.

Each batch appends one part containing only its changes, and readers take the latest row per key.
Size-tiered compaction merges every eight parts of a tier into one part of the next, so the part
count stays low and each row is rewritten only a logarithmic number of times. Tables used for
lookups are sorted so that scans can skip irrelevant pages using Parquet statistics.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct

from depotkit.plans.staging import stage
from depotkit.sources import Draft, Version

PARTS_PER_MERGE = 8
BUCKETS = 1 << 16
# Above this many buckets per batch, a pushed-down filter would skip almost no pages.
MAX_LISTED_BUCKETS = 1_000


def parts_to_merge(batch_id: int) -> int:
    """Return how many of a table's latest parts to compact with the given zero-based batch."""
    count, num_parts = batch_id + 1, 0
    while count % PARTS_PER_MERGE == 0:
        count = count // PARTS_PER_MERGE
        num_parts = num_parts + PARTS_PER_MERGE - 1
    return num_parts


def with_bucket(df: DataFrame, key_col: str) -> DataFrame:
    """Add a `bucket` column, a hash of the key used for sorting and data skipping."""
    return df.withColumn("bucket", pmod(F.hash(key_col), lit(BUCKETS)))


def bucket_filter(df: DataFrame) -> Column:
    """Return a scan predicate that matches at least the buckets present in `df`."""
    buckets = df.select("bucket").distinct().take(MAX_LISTED_BUCKETS + 1)
    if len(buckets) > MAX_LISTED_BUCKETS:
        return lit(True)
    return col("bucket").isin([row.bucket for row in buckets])


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table that supports appends only."""

    name: str
    sorted_by: str | None = field(default=None, kw_only=True)

    def exists(self, version: Version) -> bool:
        """Return whether any batch has written the table as of `version`."""
        return bool(version.folders(self.name))

    def rows(self, version: Version) -> DataFrame:
        """Read the table as of `version`."""
        return version.table(self.name)

    def add(self, draft: Draft, df: DataFrame) -> DataFrame:
        """Append `df` and return it read back from storage. Must be called once per batch."""
        num_parts = parts_to_merge(max(draft.batches.values(), default=0))
        if not num_parts:
            draft.add_part(self.name, self._sorted(df))
            return draft.written(self.name)
        df = stage(df, draft.start.store.spark)
        compacted_df = self._merge(
            draft.start.table(self.name, newest=num_parts).unionByName(df)
        )
        draft.add_part(self.name, self._sorted(compacted_df), in_place_of=num_parts)
        return df

    def _merge(self, df: DataFrame) -> DataFrame:
        return df

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df


@dataclass(frozen=True)
class KeyedTable(AppendOnlyTable):
    """A table with one row per key that supports upserts and tombstone deletes."""

    key: Sequence[str]

    def rows(self, version: Version, only: Column | None = None) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        `only` filters the scan before deduplication, so if it matches a row it must also match all
        later rows for that key. A tombstone retains the values of the row it deletes.
        """
        df = version.table(self.name)
        df = df if only is None else df.where(only)
        latest_df = self._merge(df) if len(version.folders(self.name)) > 1 else df
        return latest_df.where(~col("_withdrawn")).drop("_version", "_withdrawn")

    def upsert(
        self, draft: Draft, df: DataFrame, in_place_of: DataFrame | None = None
    ) -> None:
        """Upsert `df` by key and delete any keys in `in_place_of` that are missing from `df`."""
        changes_df = df.withColumn("_withdrawn", lit(False))
        if in_place_of is not None:
            tombstones_df = in_place_of.withColumn("_withdrawn", lit(True))
            union_df = changes_df.unionByName(tombstones_df).withColumn(
                "_version", ~col("_withdrawn")
            )
            changes_df = self._merge(union_df)
        self.add(
            draft, changes_df.withColumn("_version", lit(draft.start.manifest.number))
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        values = struct(*df.drop(*self.key).columns)
        latest_df = df.groupBy(*self.key).agg(
            max_by(values, "_version").alias("newest")
        )
        return latest_df.select(*self.key, "newest.*").select(df.columns)
