"""Fixtures that run small jobs concurrently, since a single job leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor

import pytest


@pytest.fixture(scope="module")
def side_by_side(request):
    """Return a function that runs jobs concurrently and returns their futures, keyed by job.

    It calls `run_job` on the `job` parameter of each selected test in the module that uses
    `fixture_name`.
    """

    def run_all(fixture_name, run_job):
        jobs = [
            item.callspec.params["job"]
            for item in request.session.items
            if item.module is request.module and fixture_name in item.fixturenames
        ]
        with ThreadPoolExecutor(6) as pool:
            return {job: pool.submit(run_job, job) for job in jobs}

    return run_all


@pytest.fixture(scope="module")
def rough_results(spark, rough_dir, side_by_side):
    """Run each job on the dirty extracts and return the futures, keyed by job."""
    return side_by_side("rough_results", lambda job: job(spark, rough_dir).toArrow())
