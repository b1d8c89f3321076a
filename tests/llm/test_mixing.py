"""Tests for mixing data sources according to target weights."""

import re
import runpy
import sys
from collections import Counter

import pytest

from depotkit import cli
from depotkit.llm import queries
from depotkit.llm.mixing import assign_cyclic_weights, plan_mix
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_extra_columns_kept,
    edge_case_documents,
    get_physical_plan,
    with_clashing_columns,
)
from tests.support import values

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["small"] * 10 + ["middle"] * 100 + [None] * 390 + ["large"] * 500
    return spark.createDataFrame(
        [(n, "a b", s) for n, s in enumerate(sources)], DOCUMENTS_SCHEMA
    )


def get_source_targets(mix):
    return dict(mix.allocation().select("source", "target").distinct().collect())


def test_weights_cycle_over_sources_in_code_point_order(spark):
    rows = [(1, "", source) for source in ["b", None, "😀", "B", "\uffee", "", "b"]]
    weights_df = assign_cyclic_weights(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), [5, 2, 1]
    )
    assert dict(weights_df.collect()) == {
        "": 5,
        "B": 2,
        "b": 1,
        "\uffee": 5,
        "😀": 2,
        None: 1,
    }


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark, docs):
    weights = [("small", 5.0), ("middle", 2.0), (None, 1.0), ("large", 1.0)]
    weights_df = spark.createDataFrame(weights, WEIGHTS_SCHEMA)
    mix = plan_mix(docs, weights_df)
    assert get_source_targets(mix) == pytest.approx(
        {"small": 60, "middle": 600, None: 670, "large": 670}
    )
    sample = mix.sample(docs).collect()
    source_counts = Counter(row.source for row in sample)
    assert source_counts == {"small": 30, "middle": 300, None: 335, "large": 335}

    sampled_ids = sorted(row.doc_id for row in sample)
    assert (
        values(plan_mix(docs.repartition(5), weights_df).sample(docs), "doc_id")
        == sampled_ids
    )
    assert (
        values(plan_mix(docs, weights_df, seed=1).sample(docs), "doc_id") != sampled_ids
    )


def test_targets_are_capped_when_budget_exceeds_all_caps(spark, docs):
    weights_df = spark.createDataFrame(
        [("small", 1.0), ("middle", 3.0), ("large", None)], WEIGHTS_SCHEMA
    )
    mix = plan_mix(docs, weights_df, budget_share=2, max_epochs=1.5)
    assert get_source_targets(mix) == {"small": 30, "middle": 300, None: 0, "large": 0}


def test_sample_matches_allocation_for_edge_case_rows(spark):
    rows = [*edge_case_documents(), (1, None, "wordless")]
    docs_df = with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    mix = plan_mix(docs_df, assign_cyclic_weights(docs_df, [5, 2, 1]))
    allocation = mix.allocation().collect()
    sample = mix.sample(docs_df).collect()
    sizes = [len((text or "").encode().split()) for _, text, _ in rows]
    assert sorted(row.size for row in allocation) == sorted(sizes)
    expected_counts = Counter(
        row.doc_id for row in allocation for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in sample) == expected_counts
    assert_extra_columns_kept(sample)


def test_sampling_avoids_text_shuffle_and_python_udfs(docs):
    sampled_df = plan_mix(docs, assign_cyclic_weights(docs, [1])).sample(docs)
    assert not re.search("Exchange hash|Python|Arrow", get_physical_plan(sampled_df))


def test_cli_accepts_weights_and_budget(spark, small, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = ["--weights", "1", "--budget-share", "0.1", "--save", output]
    monkeypatch.setattr(sys, "argv", ["depotkit.llm", "source_mix", small, *options])
    runpy.run_module("depotkit.llm", run_name="__main__")
    pdf = spark.read.parquet(output).toPandas()
    assert pdf.target.to_numpy() == pytest.approx(
        0.1 * pdf["size"].sum() / pdf.source.nunique()
    )


def test_empty_input_produces_empty_mix(spark, docs):
    empty_df = docs.limit(0)
    mix = plan_mix(empty_df, assign_cyclic_weights(empty_df, [1]))
    assert mix.allocation().collect() == mix.sample(empty_df).collect() == []


def test_source_mix_query_meets_targets_within_half_a_document(spark, sample):
    pdf = queries.source_mix(spark, sample).toPandas()
    by_source = pdf.groupby("source")
    targets = by_source.target.first()
    assert targets.sum() == pytest.approx(pdf["size"].sum())
    assert (pdf.taken <= 3 * pdf["size"]).all()
    assert (
        (by_source.taken.sum() - targets).abs() <= by_source["size"].max() / 2
    ).all()
