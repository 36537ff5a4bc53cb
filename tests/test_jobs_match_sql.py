"""Tests that each job with a reference SQL query matches it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    run_sql,
    settings,
    load_reference_sql,
    write_tables,
)
from wayfeed.catalog import JOBS


@pytest.fixture(
    scope="module", params=["sample", "awkward", "awkward_without_broadcasts", "empty"]
)
def outcomes(request, spark, tmp_path_factory):
    """Yield the data directory and a future per selected job. Small jobs mostly wait, so they run concurrently."""
    tmp_dir = tmp_path_factory.mktemp(request.param)
    data_dir = {
        "sample": lambda: str(request.getfixturevalue("sample_data") / "sf0.001"),
        "awkward": lambda: write_edge_case_tables(tmp_dir, seed=3),
        "awkward_without_broadcasts": lambda: write_edge_case_tables(tmp_dir, seed=4),
        "empty": lambda: write_tables(tmp_dir),
    }[request.param]()
    selected_jobs = dict.fromkeys(
        item.callspec.params["job"]
        for item in request.session.items
        if item.path == request.path
    )
    with settings(
        spark, NO_BROADCAST_CONF if "without" in request.param else {}
    ), ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            job: pool.submit(lambda job: JOBS[job](spark, data_dir).toArrow(), job)
            for job in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [job for job in JOBS if load_reference_sql(job)])
def test_job_matches_reference_sql(outcomes, job):
    data_dir, futures = outcomes
    expected = run_sql(load_reference_sql(job), data_dir)
    assert_same_rows(futures[job].result().select(expected.column_names), expected)
