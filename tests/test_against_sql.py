"""Check that every job with reference SQL matches DuckDB on realistic, edge-case and empty exports."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tallyhouse.cli import jobs
from tests.support import assert_matches_sql

JOBS = jobs()
DATA_FIXTURES = ("sample_dir", "awkward_dir", "empty_dir")


def get_reference_sql(job_name: str) -> str | None:
    module = import_module(JOBS[job_name].__module__.replace(".jobs", ".sql"))
    return getattr(module, job_name.upper(), None)


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(job_name: str, data_dir: str) -> None:
        assert_matches_sql(
            JOBS[job_name](spark, data_dir), get_reference_sql(job_name), data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", DATA_FIXTURES)
@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
