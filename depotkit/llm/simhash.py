"""SimHash near-duplicate detection: finds texts with fingerprints at a small Hamming distance.

Fingerprints are deduplicated before the search, so any number of exact duplicates takes a single
index entry. Null and blank texts have the fingerprint 0 and are matched like any other text.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, xxhash64

from depotkit.llm.components import assign_connected_components
from depotkit.llm.gray_index import PAGE_SIZE, find_hamming_edges
from depotkit.llm.texts import map_texts, split_words, utf8_bytes
from depotkit.plans.joins import join_summary
from depotkit.plans.staging import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 18


def simhash_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each (doc_id, text) row, including duplicates.

    `component_id` is the smallest id in the row's connected component, where edges join
    fingerprints within Hamming distance `max_distance`. Rows with a null id still connect other
    rows; `component_id` is null only if every id in the component is null.
    """
    rows_df, components_df = _cluster_fingerprints(
        docs, shingle_size, max_distance, page_size
    )
    return join_summary(rows_df, components_df, "fingerprint").select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: one with the smallest id, unmodified."""
    _, components_df = _cluster_fingerprints(
        docs, shingle_size, max_distance, PAGE_SIZE
    )
    representatives_df = components_df.where(col("first") == col("leader")).select(
        col("leader").alias("key")
    )
    # Match the join key's type exactly; an implicit cast would shuffle the texts a second time.
    join_key = _row_key().cast(representatives_df.schema["key"].dataType)
    return (
        docs.select(join_key.alias("key"), struct("*").alias("row"))
        .dropDuplicates(["key"])
        .join(representatives_df, "key", "left_semi")
        .select("row.*")
    )


def fingerprint(text: Column, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed integer.

    The text is split on ASCII whitespace, and only ASCII letters are lowercased. Each shingle of
    `shingle_size` words is hashed with XXH64; a shorter text forms a single shingle. A fingerprint
    bit is set if it is set in more than half of the shingle hashes.
    """
    if shingle_size < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(
        lambda texts: _compute_fingerprints(texts, shingle_size), text, "long"
    )


def _row_key() -> Column:
    """Build a key that sorts by id, nulls last, and distinguishes texts that share an id."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("hash")
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_size: int, max_distance: int, page_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return (key, fingerprint) per row and (fingerprint, first, leader) per unique fingerprint."""
    hashed_df = docs.select(_row_key(), fingerprint(col("text"), shingle_size))
    rows_df = stage(hashed_df.toDF("key", "fingerprint"))
    nodes_df = stage(rows_df.groupBy("fingerprint").agg(F.min("key").alias("first")))
    edges_df = find_hamming_edges(nodes_df, max_distance, page_size)
    return rows_df, assign_connected_components(
        nodes_df.withColumn("node", col("fingerprint")), edges_df
    ).drop("node")


def _compute_fingerprints(texts: pa.Array, shingle_size: int) -> np.ndarray:
    buffer, text_indices, starts, ends = _extract_shingles(texts, shingle_size)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bit_counts = np.zeros((len(texts), 8, 8))
    for batch_start in range(0, len(text_indices), SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + SHINGLE_BATCH_SIZE)
        shingles = map(
            buffer.__getitem__, map(slice, starts[batch].tolist(), ends[batch].tolist())
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        # Counting byte values takes eight passes over the hashes, versus 64 for counting bits.
        for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histogram = np.bincount(
                text_indices[batch] * 256 + values, minlength=len(texts) * 256
            )
            bit_counts[:, byte_index] += (
                histogram.reshape(-1, 256).astype(float) @ byte_to_bits
            )
    majority = (
        2 * bit_counts.reshape(-1, 64)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _extract_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of space-joined words and each shingle's text index and start/end offsets."""
    text_indices, text_words = split_words(pc.ascii_lower(texts))
    data, offsets = utf8_bytes(text_words)
    buffer = np.insert(data, offsets[1:], ord(" ")).tobytes()
    word_starts = offsets + np.arange(len(offsets))

    counts = np.bincount(text_indices, minlength=len(texts))
    positions = np.arange(len(text_indices))
    text_ends = np.cumsum(counts)[text_indices]
    starts = np.flatnonzero(
        (positions + shingle_size <= text_ends)
        | (positions == text_ends - counts[text_indices])
    )
    ends = np.minimum(starts + shingle_size, text_ends[starts])
    return buffer, text_indices[starts], word_starts[starts], word_starts[ends] - 1
