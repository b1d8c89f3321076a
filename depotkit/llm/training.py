"""Bounded, deterministic sampling of labelled texts for classifier training."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from depotkit.llm.sampling import hash_sample
from depotkit.llm.texts import to_valid_utf8
from depotkit.plans.staging import stage

MAX_TRAINING_ROWS = 50_000

logger = logging.getLogger(__name__)


def is_held_out() -> Column:
    """Return true for the fixed 25% of `doc_id` values held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Return (text, text_hash, target) for at most `max_rows` labelled ids, sampled by hash.

    Labels other than 0 and 1 are ignored, and multiple labels for the same id are averaged.
    """
    targets = stage(
        labels.select("doc_id", col(label).cast("double").alias("target"))
        .where(col("target").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("target").alias("target"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    return (
        docs.select("doc_id", to_valid_utf8().alias("text"))
        .join(broadcast(hash_sample(targets, "doc_id", max_rows)), "doc_id")
        .select("text", xxhash64("text").alias("text_hash"), "target")
    )


def collect_examples(examples: DataFrame, max_rows: int) -> pa.Table:
    """Collect at most `max_rows` rows, even with duplicate ids, in a partition-independent order."""
    return examples.orderBy("text_hash").limit(max_rows).toArrow()


def get_fallback_score(
    targets: np.ndarray, label: str, without_labels: float
) -> float | None:
    """Warn and return a constant score if the targets are empty or all equal; otherwise None."""
    if len(np.unique(targets)) > 1:
        return None
    fallback_score = float(targets[0]) if len(targets) else without_labels
    logger.warning(
        "no texts with differing %s labels: every text scores %g", label, fallback_score
    )
    return fallback_score
