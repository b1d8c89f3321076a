"""Best-fit bin packing of token pieces, aiming to minimise the number of training sequences.

Packing is global across the corpus rather than per partition. Spark builds a histogram of piece
lengths with at most `capacity` entries, and `bin_completion` converts it into packing patterns.
Spark then ranks the pieces within each length and assigns them to the slots in those patterns.
"""

import logging
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from depotkit.llm.bin_completion import MAX_STEPS, BinGroup, count_bins, complete_bins
from depotkit.plans.ordered import with_row_number
from depotkit.plans.staging import stage

SLOT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "each",
    "first_sequence",
    "first_offset",
)

logger = logging.getLogger(__name__)


def pack_pieces(
    pieces: DataFrame, capacity: int, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Add `sequence_id` and `offset` to every row, replacing existing columns with those names.

    Rows in a sequence are contiguous from offset 0, with a total `length` of at most `capacity`.
    Duplicate rows each get their own slot. A length that is null or outside 1 to `capacity` raises
    ValueError. Rows of equal length are assigned in row hash order, so the same rows share a
    sequence on every run; the ids themselves are arbitrary. `max_steps` only limits the search for
    an improvement over best fit; all rows are always packed.
    """
    length = col("length")
    staged_df = stage(
        pieces.select(
            struct("*").alias("row"),
            length,
            xxhash64("*").alias("draw"),
            monotonically_increasing_id().alias("piece_id"),
        )
    )
    packing = complete_bins(_length_histogram(staged_df, capacity), max_steps)
    num_bins = count_bins(packing.bins)
    logger.info(
        "short pieces take %d sequences, and need at least %d",
        num_bins,
        packing.lower_bound,
    )

    short_pieces = staged_df.where(length < capacity)
    ranked = with_row_number(
        short_pieces.drop("row"), ["length"], ["draw", "piece_id"], "rank"
    )
    # Safe to broadcast: the pattern count is bounded by capacity and search steps, not corpus size.
    slots = broadcast(
        staged_df.sparkSession.createDataFrame(_build_slot_table(packing.bins))
    )
    assignments = (
        ranked.join(slots, "length")
        .where(col("rank").between(col("first_rank"), col("last_rank")))
        .selectExpr(
            "piece_id",
            "first_sequence + (rank - first_rank) div each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )
    # A full-length piece fills its own sequence, so it needs no shuffle.
    full_pieces = staged_df.where(length == capacity).select(
        "row", col("piece_id") + num_bins, lit(0)
    )
    packed = (
        short_pieces.join(assignments, "piece_id")
        .select("row", "sequence_id", "offset")
        .union(full_pieces)
    )
    row = col("row").withField("sequence_id", col("sequence_id"))
    return packed.select(row.withField("offset", col("offset")).alias("row")).select(
        "row.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return (sequence_id, ids, doc_ids, offsets) with concatenated token ids and piece offsets."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_tokens: concat(acc, piece_tokens)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    """Count the pieces of each length below `capacity`."""
    counts = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}")
        if length < capacity:
            counts[length] = count
    return counts


def _build_slot_table(bins: list[BinGroup]) -> pa.Table:
    """Map each packing pattern and length to a rank range, with `each` pieces per sequence."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, num_bins in bins:
        offset = 0
        for length, pieces_per_bin in pattern:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += pieces_per_bin * num_bins
            slots.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    pieces_per_bin,
                    sequence_id,
                    offset,
                )
            )
            offset += pieces_per_bin * length
        sequence_id += num_bins
    columns = np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T
    return pa.table(dict(zip(SLOT_COLUMNS, columns)))
