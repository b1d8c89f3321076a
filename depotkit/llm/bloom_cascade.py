"""Exact set membership as a column expression, using a Bloom filter cascade.

The first level encodes the member keys. The second encodes its false positives within the key
universe, the third the members that pass the second, and so on until no false positives remain
(Larisch et al., "CRLite", 2017). Lookups are exact for every key in that universe and the cascade
takes a few bytes per member, so rows can be filtered without a join or shuffle.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    transform,
    xxhash64,
)

from depotkit.plans.staging import stage, stage_counted

# Target size of one cascade, which is embedded in the query plan.
CASCADE_BYTES = 8 << 20
# Later levels use more hashes than is space-optimal, because each extra level costs a Spark job.
LATER_LEVEL_NUM_HASHES = 5
# Total bits per member key across all later levels, rounded up.
LATER_LEVEL_BITS_PER_KEY = 9


class BloomFilter(NamedTuple):
    """One cascade level: a bit array of 64-bit `words` with `probes` hashes salted by `number`."""

    number: int
    probes: int
    words: list[int]

    def position(self, key: Column, hash_index: Column) -> Column:
        """Return the key's bit position for the given hash function."""
        return pmod(
            xxhash64(lit(self.number), hash_index, key), lit(64 * len(self.words))
        )

    def may_hold(self, key: Column) -> Column:
        """Test membership with no false negatives and a false positive rate of 1 in 2 ** probes."""
        # One string is much faster to send to the JVM than a list, and is constant-folded into an
        # array.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_set(bit: Column) -> Column:
            return getbit(words[shiftright(bit, 6)], (bit % 64).cast("int")) == 1

        bits = transform(_hash_indices(self.probes), lambda i: self.position(key, i))
        return forall(bits, is_set)


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, first_probes: int
) -> list[BloomFilter]:
    """Build the levels that separate the distinct keys in `members_df` from the rest of the universe.

    Both inputs have a single `key` column. `universe_df` is scanned once and may contain
    duplicates; only keys that pass the first level are shuffled.
    """
    key = col("key")
    levels = [_build_bloom_filter(members_df, members_df.count(), 0, first_probes)]
    positives_df = universe_df.where(key.isNotNull() & levels[0].may_hold(key))
    candidates_df = stage(
        members_df.withColumn("listed", lit(True))
        .unionByName(positives_df.withColumn("listed", lit(False)))
        .groupBy("key")
        .agg(F.max("listed").alias("listed"))
    )
    while True:
        false_positives_df = candidates_df.where(
            col("listed") == (len(levels) % 2 == 0)
        )
        if not (count := false_positives_df.count()):
            return levels
        levels.append(
            _build_bloom_filter(
                false_positives_df, count, len(levels), LATER_LEVEL_NUM_HASHES
            )
        )
        candidates_df = candidates_df.where(levels[-1].may_hold(key))


def cascade_contains(levels: list[BloomFilter], key: Column) -> Column:
    """Test membership of a key in the cascade's universe. Each level corrects the previous one."""
    first, *rest = levels
    return (
        first.may_hold(key) & ~cascade_contains(rest, key)
        if rest
        else first.may_hold(key)
    )


def filter_keys_by_membership(
    df: DataFrame,
    keys_col: str,
    members_df: DataFrame,
    cascade_bytes: int = CASCADE_BYTES,
) -> DataFrame:
    """Filter each row's `keys_col` array to exactly the keys in the `key` column of `members_df`.

    A member set too large for one cascade of `cascade_bytes` is hash-partitioned into multiple
    cascades, which are applied in successive passes.
    """
    members_df, member_count = stage_counted(
        members_df.select("key").dropna().distinct()
    )
    universe_df = df.select(explode(keys_col).alias("key"))
    universe_count = universe_df.agg(approx_count_distinct("key")).first()[0]
    # With this many hashes, the first level has about as many false positives as members.
    num_hashes = math.ceil(math.log2(max(2, universe_count / max(member_count, 1))))
    num_bits = member_count * (num_hashes / math.log(2) + LATER_LEVEL_BITS_PER_KEY)
    num_passes = max(1, math.ceil(num_bits / 8 / cascade_bytes))
    for i in range(num_passes):
        df = _apply_filter_pass(
            stage(df) if i else df, keys_col, members_df, num_hashes, i, num_passes
        )
    return df


def _apply_filter_pass(
    df: DataFrame,
    keys_col: str,
    members_df: DataFrame,
    num_hashes: int,
    pass_index: int,
    num_passes: int,
) -> DataFrame:
    """Drop the non-member keys in this pass's hash partition."""

    def is_in_partition(key: Column) -> Column:
        return pmod(F.hash(key), lit(num_passes)) == pass_index

    universe_df = df.select(explode(keys_col).alias("key"))
    predicate = is_in_partition(col("key"))
    levels = build_cascade(
        members_df.where(predicate), universe_df.where(predicate), num_hashes
    )
    return df.withColumn(
        keys_col,
        F.filter(
            keys_col, lambda key: ~is_in_partition(key) | cascade_contains(levels, key)
        ),
    )


def _build_bloom_filter(
    keys_df: DataFrame, count: int, level: int, num_hashes: int
) -> BloomFilter:
    """Build a Bloom filter sized so that its `count` keys set about half of the bits."""
    bloom = BloomFilter(
        level,
        num_hashes,
        [0] * max(1, math.ceil(count * num_hashes / math.log(2) / 64)),
    )
    words_df = (
        keys_df.select("key", explode(_hash_indices(num_hashes)).alias("probe"))
        .select(bloom.position(col("key"), col("probe")).alias("bit"))
        .groupBy(shiftright("bit", 6))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")))
    )
    for index, word in words_df.collect():
        bloom.words[index] = word
    return bloom


def _hash_indices(num_hashes: int) -> Column:
    return sequence(lit(1), lit(num_hashes))
