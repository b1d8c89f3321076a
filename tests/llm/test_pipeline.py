"""End-to-end tests from raw documents to packed sequences. All text and PII is synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, length, lit, when
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_packing import assert_contiguous, tokenizer_file


def write_corpus(spark, folder, rows, labels):
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    # Deliberately corrupt one document: 0xFF is never valid in UTF-8.
    corrupted = concat("text", lit(b" \xff al@example.com").cast("string"))
    docs = docs.withColumn(
        "text", when(col("doc_id") == 9008, corrupted).otherwise(docs.text)
    )
    docs = docs.withColumn("n_chars", length("text"))
    with_clashing_columns(docs).write.parquet(f"{folder}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture
def inputs(monkeypatch):
    """Capture each stage's input DataFrame, keyed by stage name."""
    stage_inputs = {}

    def spy_on(name, stage_fn):
        def wrapper(spark, docs, folder):
            stage_inputs[name] = docs
            return stage_fn(spark, docs, folder)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on(*s) for s in corpus_pipeline.STAGES]
    )
    return stage_inputs


def test_pipeline_applies_all_stages(spark, tmp_path, inputs):
    clean = [(n, generate_text(n), "abc"[n % 3]) for n in range(90)]
    noisy = [(n, generate_text(n).replace(" ", " $$$ "), "a") for n in range(100, 140)]
    injected = [
        (200, f"{generate_text(5)} ", "b"),
        (201, f"{generate_text(201)} jo@example.com", "a"),
    ]
    labels = [(n, int(n < 100)) for n, _, _ in clean + noisy[:30]]
    folder = write_corpus(
        spark, tmp_path, clean + noisy + injected + edge_case_documents(), labels
    )

    packed_rows = corpus_pipeline.run(spark, folder).collect()

    assert all(docs.dtypes == inputs["quality"].dtypes for docs in inputs.values())
    rows = {
        name: docs.where("doc_id < 9000").collect() for name, docs in inputs.items()
    }
    ids = {
        name: sorted(row.doc_id for row in stage_rows)
        for name, stage_rows in rows.items()
    }
    assert ids["near_duplicates"] == [*range(90), 200, 201]
    assert ids["personal_data"] == ids["mixing"] == [*range(90), 201]
    texts = {row.doc_id: row.text for row in rows["mixing"]}
    assert texts == {n: text for n, text, _ in clean} | {
        201: f"{generate_text(201)} [EMAIL]"
    }
    assert all(row.n_chars == len(row.text) for row in rows["mixing"])
    assert len(set(ids["packing"])) < len(ids["packing"])

    assert_contiguous(packed_rows, 1_024)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    chunks = [row for row in packed_rows if row.doc_id in texts]
    assert sorted(row.doc_id for row in chunks) == ids["packing"]
    for row in chunks:
        assert (
            tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist())
            == texts[row.doc_id]
        )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
