"""Tests that results are unchanged when shuffle output is lost mid-run, as on executor loss."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

import corpus_pipeline
from depotkit.llm import queries
from tests.support import assert_same_rows


def run_with_shuffle_loss(spark, action):
    """Run the action and return its result, unregistering all shuffle output once per job."""
    tracker, faulted_jobs = spark.sparkContext.statusTracker(), set()
    spark_env = spark.sparkContext._jsc.sc().env()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while not wait([future], timeout=0.02).done:
            if new_jobs := set(tracker.getActiveJobsIds()) - faulted_jobs:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                faulted_jobs |= new_jobs
    stages = [
        stage
        for job in map(tracker.getJobInfo, faulted_jobs)
        if job
        for stage in job.stageIds
    ]
    assert any(
        stage and stage.currentAttemptId for stage in map(tracker.getStageInfo, stages)
    )
    return future.result()


def test_pipeline_recovers_from_shuffle_loss(spark, small):
    def collect_sequences():
        sequences = defaultdict(list)
        for row in corpus_pipeline.run(spark, small).collect():
            sequences[row.sequence_id].append(
                (row.offset, row.doc_id, row.piece, row.ids_crc32)
            )
        return sorted(map(sorted, sequences.values()))

    assert run_with_shuffle_loss(spark, collect_sequences) == collect_sequences() != []


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.embedding_neighbours,
        queries.embedding_duplicate_groups,
        queries.url_verdicts,
    ],
)
def test_standalone_operators_recover_from_shuffle_loss(spark, small, query):
    def collect_rows():
        return query(spark, small).collect()

    assert_same_rows(run_with_shuffle_loss(spark, collect_rows), collect_rows())
