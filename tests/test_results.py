"""Tests that every job with an exact result matches its reference SQL query."""

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from planremit.catalog import JOBS, result_sql
from tests.support import assert_matches_sql, run_sql, sample_dir, treated_as_huge

EXACT_JOBS = [name for name, job in JOBS.items() if result_sql(job)]


@pytest.fixture(scope="module", params=["sample", "hostile", "empty", "crowded"])
def comparisons(request, spark, hostile_dir, empty_dir) -> dict[str, Future]:
    """Return a future for each selected job's comparison with its reference SQL on one dataset.

    On small tables, single-threaded query planning dominates runtime, so jobs run concurrently.
    """
    dataset = request.param
    data_dir = {"sample": sample_dir("sf0.01"), "empty": empty_dir}.get(
        dataset, hostile_dir
    )

    def compare(name: str) -> None:
        sql = result_sql(JOBS[name])
        if dataset == "hostile":
            assert run_sql(sql, data_dir)[
                1
            ], "these tables should give every job something to find"
        assert_matches_sql(JOBS[name](spark, data_dir), sql, data_dir)

    items = [item for item in request.session.items if item.module is request.module]
    selected_jobs = dict.fromkeys(item.callspec.params["name"] for item in items)
    with (
        treated_as_huge(spark) if dataset == "crowded" else nullcontext(),
        ThreadPoolExecutor(3) as batch_pool,
        ThreadPoolExecutor(1) as stream_pool,
    ):
        return {
            name: (stream_pool if name.startswith("stream_") else batch_pool).submit(
                compare, name
            )
            for name in selected_jobs
        }


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
