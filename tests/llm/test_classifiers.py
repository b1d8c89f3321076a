"""Tests for boosted trees, calibration, and the quality and toxicity classifiers."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from depotkit.llm import queries
from depotkit.llm.boosting import BoostingSettings, fit_forest, fit_isotonic
from depotkit.llm.corpus import read_training_labels
from depotkit.llm.lexicon import ALL_FOLDS, FOLDS, Lexicon
from depotkit.llm.quality import (
    document_statistics,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from depotkit.llm.sampling import hash_sample
from depotkit.llm.toxicity import (
    INSULTS,
    fit_toxicity_model,
    score_toxicity,
    toxicity_features,
)
from depotkit.llm.training import is_held_out, labelled_sample
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_extra_columns_kept,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
EMPTY_LEXICON = Lexicon([], np.zeros((1, FOLDS + 1)))


def features_of(texts):
    return toxicity_features(
        pa.array(texts), INSULTS, EMPTY_LEXICON, np.full(len(texts), ALL_FOLDS)
    )


def synthetic_text(doc_id):
    """Generate test text. Every third document is low quality and every fifth has a fake slur."""
    words = generate_text(doc_id, 40 + doc_id % 90).split()
    if doc_id % 5 == 0:
        words[3::15] = ["zorblax"] * len(words[3::15])
    return " ### ".join(words) if doc_id % 3 == 0 else " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(doc_id, synthetic_text(doc_id), "a") for doc_id in range(400)]
    return with_clashing_columns(
        spark.createDataFrame(rows + edge_case_documents(), DOCUMENTS_SCHEMA)
    )


@pytest.fixture(scope="module")
def labels(spark):
    rows = [
        (doc_id, int(doc_id % 3 > 0), int(doc_id % 5 == 0)) for doc_id in range(300)
    ]
    edge_cases = [
        (None, 1, 1),
        (1, None, None),
        (2, 7, 7),
        (4, 1, 0),
        (9001, 0, 0),
        (123_456, 1, 0),
    ]
    return spark.createDataFrame(rows + edge_cases, LABELS_SCHEMA)


def test_flat_traversal_matches_per_tree_traversal():
    features = np.random.default_rng(0).normal(size=(2_000, 3))
    targets = ((features[:, 0] > 0.2) & (features[:, 1] < 0.5)).astype(float)
    forest = fit_forest(
        features[:1_500], targets[:1_500], BoostingSettings(trees=30, feature_share=1)
    )

    def predict_row(row):
        margin = forest.base
        for feature, threshold, leaf_value in zip(*forest[1:]):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            margin += leaf_value[node - len(feature)]
        return 1 / (1 + math.exp(-margin))

    scores = forest.probability(features[1_500:])
    assert scores == pytest.approx([predict_row(row) for row in features[1_500:]])
    assert ((scores > 0.5) == targets[1_500:]).mean() > 0.97


def test_isotonic_calibration_pools_adjacent_violators():
    scores = np.array([0.1, 0.2, 0.3, 0.4, 0.4, 0.9])
    curve = fit_isotonic(scores, np.array([0.0, 1, 0, 0, 1, 1]))
    assert curve.apply(np.array([0, 0.15, 0.2, 0.4, 1])) == pytest.approx(
        [0, 0.25, 0.5, 0.5, 1]
    )


def test_batched_features_match_per_text_features():
    texts = ["you", "idiot idiot", "idiot\nidiot\n\nEnd."]
    texts += [text or "" for _, text, _ in edge_case_documents()]
    for featurize in (features_of, lambda batch: document_statistics(pa.array(batch))):
        assert np.array_equal(
            featurize(texts), np.vstack([featurize([text]) for text in texts])
        )


def test_toxicity_features_capture_obfuscation_and_second_person_proximity():
    # These insults are synthetic test data.
    plain, obfuscated, targeted, distant = features_of(
        [
            "what an idiot here",
            "what an id1ot here",
            "what you idiot here",
            "you an old idiot",
        ]
    )
    density_idx = 1
    proximity_idx = -7
    obfuscation_idx = -1
    assert plain[density_idx] == obfuscated[density_idx] == 0.25
    assert (plain[obfuscation_idx], obfuscated[obfuscation_idx]) == (0, 0.25)
    assert (plain[proximity_idx], targeted[proximity_idx], distant[proximity_idx]) == (
        0,
        1,
        1 / 3,
    )


def test_quality_model_classifies_unlabelled_rows_and_handles_edge_cases(docs, labels):
    model = fit_quality_model(docs, labels)
    scored = score_quality(docs, model).collect()
    assert len(scored) == 412 and all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if not row.text}) == 1
    filtered = filter_by_quality(
        docs.where("doc_id BETWEEN 300 AND 399"), model
    ).collect()
    assert sorted(row.doc_id for row in filtered) == [
        n for n in range(300, 400) if n % 3
    ]
    assert_extra_columns_kept(filtered)


def test_toxicity_model_learns_new_terms_and_handles_edge_cases(docs, labels):
    model = fit_toxicity_model(docs, labels)
    assert "zorblax" in model.lexicon.entries
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == 412 and all(0 <= row.score <= 1 for row in scored)
    assert sorted(row.doc_id for row in scored if row.score >= 0.3) == list(
        range(0, 400, 5)
    )
    assert_extra_columns_kept(scored)


@pytest.mark.parametrize(
    ("fit", "score", "expected"),
    [(fit_quality_model, score_quality, 1), (fit_toxicity_model, score_toxicity, 0)],
)
def test_model_without_training_data_accepts_all_documents(
    docs, labels, caplog, fit, score, expected
):
    model = fit(docs.limit(0), labels)
    assert "every text scores" in caplog.text
    assert score(docs, model).first().score == pytest.approx(expected, abs=1e-5)
    assert score(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("limit", [1, 300, 9_000])
def test_hash_sample_returns_rows_with_smallest_hashes(spark, limit):
    df = spark.range(5_000)
    expected = df.orderBy(xxhash64("id")).collect()[:limit]
    assert hash_sample(df, "id", limit).collect() == expected


def test_labelled_sample_is_bounded_and_deterministic(docs, labels):
    samples = [
        labelled_sample(df, labels, "toxic", 25) for df in (docs, docs.repartition(3))
    ]
    first, second = (sorted(sample_df.collect()) for sample_df in samples)
    assert len(first) == 25 and first == second


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy(spark, large, query, label):
    assert read_training_labels(spark, large).where(is_held_out()).count() == 0
    labels_df = spark.read.parquet(f"{large}/labels.parquet")
    pdf = query(spark, large).where("held_out").join(labels_df, "doc_id").toPandas()
    assert (pdf.predicted == pdf[label]).groupby(pdf[label]).mean().min() > 0.9
