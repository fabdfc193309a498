"""Tests that jobs return the same rows when tasks are retried after shuffle output is lost."""

from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from rookhouse.llm import jobs
from tests.faults import simulate_shuffle_loss

SHUFFLE_JOBS = {
    "pipeline": corpus_pipeline.run,
    "licenses": jobs.license_scan,
    "urls": jobs.url_verdicts,
    "archives": jobs.warc_round_trip,
    # The sample vectors contain no near-duplicates, so a low threshold is needed to produce any matches.
    "embeddings": partial(jobs.embedding_duplicates, threshold=0.35),
}


@pytest.mark.parametrize("name", SHUFFLE_JOBS)
def test_results_are_unchanged_after_shuffle_loss(spark, data_root, name):
    def run_job():
        return Counter(
            map(str, SHUFFLE_JOBS[name](spark, str(data_root / "sf0.001")).collect())
        )

    with simulate_shuffle_loss(spark):
        recovered_rows = run_job()
    assert recovered_rows and recovered_rows == run_job()
