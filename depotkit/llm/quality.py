"""Quality classifier using histogram gradient-boosted trees on document-level text statistics.

Scores depend only on the text. Null text is scored as an empty string, identical texts get the same
score, and scoring preserves every row, including duplicates.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col

from depotkit.llm.boosting import BoostingSettings, Forest, constant_forest, fit_forest
from depotkit.llm.texts import (
    Units,
    as_numpy,
    byte_counts,
    byte_share,
    split_lines,
    map_texts,
    safe_divide,
    chunk_texts,
    normalize_terms,
    words,
)
from depotkit.llm.training import (
    MAX_TRAINING_ROWS,
    collect_examples,
    labelled_sample,
    get_fallback_score,
)
from depotkit.llm.vectors import as_lists, as_matrix

MIN_QUALITY_SCORE = 0.7

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = """
    a and are as at be by for from in is it of on that the this to was with
    auf das dem den der die ein eine im ist mit nicht sich und von zu
    au avec dans de des du en est et la le les par pour que sur un une
    al con del el es las los no para por se su una y
""".split()

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,",
    "!?",
    "#$%&*+=@^_|~",
    "()<>[]{}/\\",
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Train on at most `max_rows` documents (doc_id, text) labelled 0 or 1 in `labels`.

    Examples are deduplicated by text. If all labels are equal, the model always predicts that
    label. If there are no labels, it accepts every document. Both cases log a warning.
    """

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return as_lists(
            np.vstack(
                [document_statistics(texts[chunk]) for chunk in chunk_texts(texts)]
            )
        )

    examples = collect_examples(
        labelled_sample(docs, labels, label, max_rows)
        .select("text_hash", "target", extract_features("text").alias("features"))
        .groupBy("text_hash", "features")
        .agg(avg("target").alias("target")),
        max_rows,
    )
    targets = examples["target"].to_numpy()
    if (
        fallback_score := get_fallback_score(targets, label, without_labels=1.0)
    ) is not None:
        return constant_forest(fallback_score)
    return fit_forest(as_matrix(examples["features"]), targets, settings)


def score_quality(docs: DataFrame, model: Forest, output: str = "score") -> DataFrame:
    """Add or replace `output` with the probability that the text is high quality. No shuffle."""
    return docs.withColumn(output, _quality_score(model))


def filter_by_quality(
    docs: DataFrame, model: Forest, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least `min_score`, preserving the input columns."""
    return docs.where(_quality_score(model) >= min_score)


def _quality_score(model: Forest) -> Column:
    return map_texts(
        lambda texts: model.probability(document_statistics(texts)),
        col("text"),
        "double",
    )


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix of character, word, repetition and line features, with one row per text."""
    byte_histograms = byte_counts(texts)
    word_units = words(texts)
    return np.column_stack(
        [
            np.log1p(byte_histograms.sum(axis=1)),
            *[
                byte_share(byte_histograms, char_class)
                for char_class in CHARACTER_CLASSES
            ],
            *_word_statistics(word_units),
            *_repetition_statistics(word_units),
            *_line_statistics(split_lines(texts)),
        ]
    )


def _word_statistics(units: Units) -> list[np.ndarray]:
    terms = normalize_terms(units.spellings)
    length = as_numpy(pc.utf8_length(terms))
    indicators = [
        length == 0,
        (length > 0) & (length <= 3),
        length > 20,
        as_numpy(pc.utf8_is_alpha(terms)),
        as_numpy(pc.utf8_is_upper(units.spellings)),
        as_numpy(pc.utf8_is_title(units.spellings)),
        as_numpy(pc.is_in(terms, pa.array(FUNCTION_WORDS))),
    ]
    word_count = units.count()
    return [
        safe_divide(units.total(values), word_count) for values in (length, *indicators)
    ]


def _repetition_statistics(units: Units) -> list[np.ndarray]:
    """Compute lexical diversity, top-word frequency, and word repetition rates at lags 1 and 2."""
    word_count = units.count()
    distinct, frequencies = units.distinct()

    def count_repeats(lag: int) -> np.ndarray:
        is_repeat = (units.code[lag:] == units.code[:-lag]) & (
            units.owner[lag:] == units.owner[:-lag]
        )
        return np.bincount(units.owner[lag:][is_repeat], minlength=units.text_count)

    totals = (
        distinct.count(),
        distinct.largest(frequencies),
        count_repeats(1),
        count_repeats(2),
    )
    lexical_diversity = safe_divide(np.log1p(distinct.count()), np.log1p(word_count))
    return [lexical_diversity, *[safe_divide(total, word_count) for total in totals]]


def _line_statistics(units: Units) -> list[np.ndarray]:
    length = as_numpy(pc.utf8_length(units.spellings))
    last_char = pc.utf8_slice_codeunits(pc.utf8_rtrim_whitespace(units.spellings), -1)
    ends_sentence = as_numpy(pc.is_in(last_char, pa.array(list('.!?"'))))
    line_count = units.count()
    char_count = units.total(length)
    distinct, _ = units.distinct()
    return [
        np.log1p(safe_divide(char_count, line_count)),
        safe_divide(units.total(ends_sentence), line_count),
        safe_divide(units.total(length < 30), line_count),
        safe_divide(line_count - distinct.count(), line_count),
        safe_divide(char_count - distinct.total(length), char_count),
    ]
