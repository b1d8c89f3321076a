"""Checksum-based diff of two large tables that shuffles only the buckets that differ."""

from collections.abc import Container, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    pmod,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

# Marks which side of the comparison a row comes from: -1 or 1.
SIGN_COLUMN = "sign"
NUM_BUCKETS = 1_024


def find_surplus_rows(
    tables: Sequence[DataFrame], keyed: Container[int] = ()
) -> list[DataFrame | None]:
    """Return each table's distinct rows with a non-zero sign sum (`surplus`), or None if none.

    Rows are bucketed by a hash of their values. A bucket matches if both sides have the same row
    count and the same sum of 64-bit row hashes. These checksums are aggregated map-side. Only rows
    in mismatched buckets are then grouped by value.

    `keyed` holds the indices of the tables that rarely have duplicate rows within one side. It
    affects only the query plan, not the result.
    """
    mismatched_buckets = _find_mismatched_buckets(tables) if tables else {}
    return [
        (
            _compute_surplus(df, mismatched_buckets[index], index in keyed)
            if index in mismatched_buckets
            else None
        )
        for index, df in enumerate(tables)
    ]


def _find_mismatched_buckets(tables: Sequence[DataFrame]) -> dict[int, list[int]]:
    """Return the buckets whose checksums differ by table index, at most `NUM_BUCKETS` per table."""
    hashed_dfs = [
        df.select(lit(index), SIGN_COLUMN, _null_safe_hash(df))
        for index, df in enumerate(tables)
    ]
    hashes_df = reduce(DataFrame.union, hashed_dfs).toDF("number", SIGN_COLUMN, "hash")
    # Sum the high and low 32 bits of each hash separately to avoid overflowing a long.
    checksum_terms = [
        lit(1),
        shiftright("hash", 32),
        shiftright(shiftleft("hash", 32), 32),
    ]
    mismatched_df = (
        hashes_df.groupBy("number", pmod("hash", NUM_BUCKETS).alias("bucket"))
        .agg(
            greatest(
                *[F.sum(col(SIGN_COLUMN) * term) != 0 for term in checksum_terms]
            ).alias("differs")
        )
        .where("differs")
    )
    buckets_by_table = {}
    for index, bucket, _ in mismatched_df.collect():
        buckets_by_table.setdefault(index, []).append(bucket)
    return buckets_by_table


def _compute_surplus(df: DataFrame, buckets: list[int], is_keyed: bool) -> DataFrame:
    if len(buckets) < NUM_BUCKETS:
        # Filter with `explode`: `where` would propagate a constraint for every alias combination.
        in_mismatched_bucket = pmod(_null_safe_hash(df), NUM_BUCKETS).isin(buckets)
        df = df.withColumn(
            SIGN_COLUMN, explode(when(in_mismatched_bucket, array(SIGN_COLUMN)))
        )
    # A struct stays binary through the aggregation; top-level decimals are decoded at every step.
    row_struct = struct(*df.drop(SIGN_COLUMN).columns)
    packed_df = df.select(
        _null_safe_hash(df).alias("hash"), row_struct.alias("row"), SIGN_COLUMN
    )
    if is_keyed:
        # Each scan reads one side, so map-side aggregation would buffer every row and merge none.
        packed_df = packed_df.repartition("hash")
    # An aggregation that spills sorts its groups, which is faster with a leading numeric key.
    return (
        packed_df.groupBy("hash", "row")
        .agg(F.sum(SIGN_COLUMN).alias("surplus"))
        .where(col("surplus") != 0)
        .select("row.*", "surplus")
    )


def _null_safe_hash(df: DataFrame) -> Column:
    """Hash each row's values along with null indicators, since Spark's hash skips nulls."""
    values = [col(name) for name in df.columns if name != SIGN_COLUMN]
    return xxhash64(lit(len(values)), *values, *[value.isNull() for value in values])
