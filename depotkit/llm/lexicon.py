"""A language-agnostic lexicon of abusive terms, learned from labelled texts.

Computing a text's features from a lexicon built with its own label causes target leakage. To avoid
this, texts are split into folds and every entry has one weight per view: view k excludes fold k
and provides out-of-fold features for its texts during training, and the last view uses all folds.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, log, when

from depotkit.llm.texts import (
    COUNTING_CHUNK_BYTES,
    Units,
    as_numpy,
    chunk_texts,
    normalize_terms,
    words,
)
from depotkit.llm.vectors import as_matrix

FOLDS = 5
ALL_FOLDS = FOLDS
STEM_LENGTHS = (4, 6)

# An entry must occur in at least this number and fraction of toxic texts, with this precision.
MIN_TOXIC_TEXTS = 2
MIN_TOXIC_SHARE = 0.001
MIN_PRECISION = 0.6


class Lexicon(NamedTuple):
    """Terms and stems, each with a row of per-view weights, plus a final zero row for unknowns."""

    entries: list[str]
    weights: np.ndarray

    def look_up(self, units: Units, views: np.ndarray) -> np.ndarray:
        """Return each unit's weight in its text's view, or 0 if it is not in the lexicon."""
        entry_indices = pc.index_in(
            units.spellings, pa.array(self.entries, pa.string())
        ).fill_null(-1)
        return self.weights[as_numpy(entry_indices)[units.code], views[units.owner]]


def expand_with_stems(terms: Units) -> list[Units]:
    """Return the original terms plus their prefixes at each stem length, to match inflected forms.

    Stems of the nth length end in n hyphens, which distinguishes them: no term ends in a hyphen.
    """
    stems = [
        pc.utf8_replace_slice(terms.spellings, length, 2**31, "-" * hyphen_count)
        for hyphen_count, length in enumerate(STEM_LENGTHS, 1)
    ]
    return [terms, *map(terms.respelled, stems)]


def learn_lexicon(sample: DataFrame, toxic_count: float) -> Lexicon:
    """Learn predictive terms from (text, fold, target) rows whose targets sum to `toxic_count`.

    Regardless of sample size, the lexicon size is bounded by 1 / `MIN_TOXIC_SHARE` times the
    average number of terms and stems per toxic text.
    """
    count_cols = [
        f"{kind}_{fold}" for kind in ("toxic", "all") for fold in range(FOLDS)
    ]

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], COUNTING_CHUNK_BYTES):
                yield from _count_entries_by_fold(batch[chunk], count_cols)

    schema = ", ".join(["entry string", *[f"{name} double" for name in count_cols]])
    min_support = max(MIN_TOXIC_TEXTS, MIN_TOXIC_SHARE * toxic_count)
    weights = array(*[_log_odds_weight(view, min_support) for view in range(FOLDS + 1)])
    entry_table = (
        sample.select("text", "fold", "target")
        .mapInArrow(count_texts, schema)
        .groupBy("entry")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .select("entry", weights.alias("weights"))
        .where(array_max("weights") > 0)
        .toArrow()
    )
    weight_matrix = as_matrix(entry_table["weights"]).reshape(-1, FOLDS + 1)
    return Lexicon(
        entry_table["entry"].to_pylist(),
        np.vstack([weight_matrix, np.zeros(FOLDS + 1)]),
    )


def _count_entries_by_fold(
    batch: pa.RecordBatch, count_cols: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each entry's document frequency per fold, over toxic texts and over all texts."""
    text_words = words(batch["text"])
    folds = as_numpy(batch["fold"])
    targets = as_numpy(batch["target"])
    for variant in expand_with_stems(
        text_words.respelled(normalize_terms(text_words.spellings))
    ):
        distinct_units, _ = variant.distinct()
        entry_count = len(variant.spellings)
        flat_indices = folds[distinct_units.owner] * entry_count + distinct_units.code
        counts = [
            np.bincount(flat_indices, weights, FOLDS * entry_count)
            for weights in (targets[distinct_units.owner], None)
        ]
        columns = np.concatenate(counts, dtype=np.float64).reshape(
            len(count_cols), entry_count
        )
        yield pa.record_batch([variant.spellings, *columns], ["entry", *count_cols])


def _log_odds_weight(view: int, min_support: float) -> Column:
    """Return the smoothed log odds that a text containing the entry is toxic.

    Entries below `min_support` or `MIN_PRECISION` get a weight of 0.
    """
    toxic_count, total_count = (
        sum(col(f"{kind}_{fold}") for fold in range(FOLDS) if fold != view)
        for kind in ("toxic", "all")
    )
    qualifies = (toxic_count >= min_support) & (
        toxic_count >= MIN_PRECISION * total_count
    )
    return when(
        qualifies, log((toxic_count + 1) / (total_count - toxic_count + 1))
    ).otherwise(0.0)
