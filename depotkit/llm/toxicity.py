"""Toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

The features are match densities for a supplied and a learned lexicon, the proximity of matches to
second-person words, and the rates of uppercase, punctuation and obfuscated spellings. Scores
depend only on the text, so identical texts get the same score. Null text is scored as an empty
string, and all rows are preserved, including duplicates.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, pmod

from depotkit.llm.boosting import (
    BoostingSettings,
    Calibration,
    Forest,
    constant_forest,
    fit_forest,
    fit_isotonic,
)
from depotkit.llm.lexicon import (
    ALL_FOLDS,
    FOLDS,
    Lexicon,
    expand_with_stems,
    learn_lexicon,
)
from depotkit.llm.texts import (
    Units,
    as_numpy,
    byte_counts,
    byte_share,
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
from depotkit.plans.staging import stage_measured

TOXICITY_THRESHOLD = 0.3

# Common English insults. Other languages and slang come from the learned lexicon.
INSULTS = tuple("""
    asshole bastard bitch clown coward creep cretin crap dimwit disgusting dumb dumbass filth fool
    freak fuck fucking garbage idiot idiotic idiots imbecile jerk loser losers lowlife moron morons
    pathetic prick scum scumbag shit stupid trash ugly useless vermin vile worthless
    """.split())
# Second-person words in English, German, French and Spanish.
SECOND_PERSON_WORDS = """
    you your you're yours yourself yourselves u ur
    du dich dir dein deine euch
    tu toi vous votre vos
    tú usted ustedes vosotros
""".split()
# Characters substituted for letters to evade word filters.
LEETSPEAK_MAP = dict(zip("013457@$!", "oieastasi"))
OBFUSCATION_PATTERN = r"\pL[0-9@$!*#_.]+\pL"
PROXIMITY_WINDOW_WORDS = 4
# Weight of the raw score, blended in to preserve ranking where the calibration curve is flat.
TIE_BREAK = 1e-3


class ToxicityModel(NamedTuple):
    """The fitted model state that a Spark task needs to score texts."""

    insults: Sequence[str]
    lexicon: Lexicon
    forest: Forest
    calibration: Calibration

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability that each text is toxic."""
        lexicon_views = np.full(len(texts), ALL_FOLDS)
        raw_scores = self.forest.probability(
            toxicity_features(texts, self.insults, self.lexicon, lexicon_views)
        )
        return (1 - TIE_BREAK) * self.calibration.apply(
            raw_scores
        ) + TIE_BREAK * raw_scores


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    insults: Sequence[str] = INSULTS,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(trees=60, depth=3),
) -> ToxicityModel:
    """Train on at most `max_rows` documents (doc_id, text) labelled 0 or 1 in `labels`.

    Texts are deduplicated, and the calibration is fitted on out-of-fold scores. If all labels are
    the same, every text gets that label as its score. If there are no labels, nothing is flagged.
    Both cases log a warning.
    """
    sample, toxic_count = stage_measured(
        labelled_sample(docs, labels, label, max_rows)
        .groupBy("text_hash", "text")
        .agg(avg("target").alias("target"))
        .withColumn("fold", pmod("text_hash", lit(FOLDS))),
        F.sum("target"),
    )
    lexicon = learn_lexicon(sample, toxic_count or 0)

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        lexicon_views = as_numpy(folds)
        batches = [
            toxicity_features(texts[chunk], insults, lexicon, lexicon_views[chunk])
            for chunk in chunk_texts(texts)
        ]
        return as_lists(np.vstack(batches))

    # Repartition so that Spark does not compute the features in a single task after the limit.
    features_df = sample.withColumn("features", extract_features("text", "fold")).drop(
        "text"
    )
    examples = collect_examples(features_df.repartition("text_hash"), max_rows)
    targets = examples["target"].to_numpy()
    folds = examples["fold"].to_numpy()
    if (
        fallback_score := get_fallback_score(targets, label, without_labels=0.0)
    ) is not None:
        return ToxicityModel(
            insults, lexicon, constant_forest(fallback_score), Calibration()
        )
    features = as_matrix(examples["features"])
    calibration = _calibrate(features, targets, folds, settings)
    return ToxicityModel(
        insults, lexicon, fit_forest(features, targets, settings), calibration
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output: str = "score"
) -> DataFrame:
    """Add or replace the `output` column with each text's toxicity probability. No shuffle."""
    return docs.withColumn(output, map_texts(model.score, col("text"), "double"))


def _calibrate(
    features: np.ndarray,
    targets: np.ndarray,
    folds: np.ndarray,
    settings: BoostingSettings,
) -> Calibration:
    if len(np.unique(folds)) < 2:
        return Calibration()
    out_of_fold_scores = np.empty(len(targets))
    for fold in np.unique(folds):
        holdout_mask = folds == fold
        forest = fit_forest(features[~holdout_mask], targets[~holdout_mask], settings)
        out_of_fold_scores[holdout_mask] = forest.probability(features[holdout_mask])
    return fit_isotonic(out_of_fold_scores, targets)


def toxicity_features(
    texts: pa.Array, insults: Sequence[str], lexicon: Lexicon, lexicon_views: np.ndarray
) -> np.ndarray:
    """Build one feature row per text, using the lexicon view selected for that text."""
    byte_histogram = byte_counts(texts)
    tokens = words(texts)
    terms = tokens.respelled(normalize_terms(tokens.spellings))
    is_obfuscated, deobfuscated = _deobfuscate_terms(terms.spellings)
    is_insult = as_numpy(pc.is_in(deobfuscated, pa.array(insults, pa.string())))
    forms = expand_with_stems(terms.respelled(deobfuscated))
    weights = [lexicon.look_up(form, lexicon_views) for form in forms]
    word_counts = terms.count()
    return np.column_stack(
        [
            np.log1p(word_counts),
            *_density_features(terms, is_insult[terms.code].astype(float), word_counts),
            *[
                feature
                for pair in zip(forms, weights)
                for feature in _density_features(*pair, word_counts)
            ],
            *_second_person_features(
                terms, is_insult[terms.code] | (weights[0] > 0), word_counts
            ),
            byte_share(byte_histogram, string.ascii_uppercase),
            safe_divide(
                tokens.total(as_numpy(pc.utf8_is_upper(tokens.spellings))), word_counts
            ),
            byte_share(byte_histogram, "!?"),
            byte_share(byte_histogram, string.punctuation),
            safe_divide(terms.total(is_obfuscated), word_counts),
            safe_divide(terms.total(is_obfuscated & is_insult), word_counts),
        ]
    )


def _deobfuscate_terms(terms: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return a mask of terms with digits or symbols between letters, and all terms deobfuscated."""
    is_obfuscated = pc.match_substring_regex(terms, OBFUSCATION_PATTERN)
    translation_table = str.maketrans({**LEETSPEAK_MAP, ".": None, "_": None})
    replacements = [
        term.translate(translation_table)
        for term in terms.filter(is_obfuscated).to_pylist()
    ]
    deobfuscated = pc.replace_with_mask(
        terms, is_obfuscated, pa.array(replacements, terms.type)
    )
    return as_numpy(is_obfuscated), deobfuscated


def _density_features(
    units: Units, weights: np.ndarray, word_counts: np.ndarray
) -> list[np.ndarray]:
    """Return unweighted and weighted matches per word, distinct match count and maximum weight."""
    is_match = weights > 0
    matches = units._replace(owner=units.owner[is_match], code=units.code[is_match])
    weights = weights[is_match]
    return [
        safe_divide(matches.count(), word_counts),
        safe_divide(
            np.bincount(matches.owner, weights**2, units.text_count), word_counts
        ),
        matches.distinct()[0].count(),
        matches.largest(weights),
    ]


def _second_person_features(
    terms: Units, is_match: np.ndarray, word_counts: np.ndarray
) -> list[np.ndarray]:
    """Return the rates of second-person words and nearby matches, and 1 / their minimum distance."""
    is_second_person = as_numpy(
        pc.is_in(terms.spellings, pa.array(SECOND_PERSON_WORDS))
    )
    pronoun_positions = np.flatnonzero(is_second_person[terms.code])
    match_positions = np.flatnonzero(is_match)
    text_indices = terms.owner[match_positions]
    proximity = np.zeros(len(match_positions))
    if len(pronoun_positions):
        next_indices = np.searchsorted(pronoun_positions, match_positions)
        for neighbor_indices in (next_indices - 1, next_indices):
            neighbor_positions = pronoun_positions.take(neighbor_indices, mode="clip")
            same_text = terms.owner[neighbor_positions] == text_indices
            proximity = np.maximum(
                proximity,
                safe_divide(same_text, abs(neighbor_positions - match_positions)),
            )
    return [
        safe_divide(terms.total(is_second_person), word_counts),
        safe_divide(
            np.bincount(
                text_indices, proximity >= 1 / PROXIMITY_WINDOW_WORDS, terms.text_count
            ),
            word_counts,
        ),
        terms._replace(owner=text_indices).largest(proximity),
    ]
