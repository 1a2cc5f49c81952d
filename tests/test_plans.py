"""Tests that each built-in job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_results_equal, physical_plan, run_sql
from tests.stated_jobs import JOBS

DATASETS = ("awkward_dir", "small_dir")
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected jobs concurrently and yield their futures; each alone is too small to use all cores."""

    def run_job(name, data_dir):
        result = JOBS[name][0](spark.newSession(), data_dir)
        return physical_plan(result), result.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    data_dirs = {dataset: request.getfixturevalue(dataset) for dataset in DATASETS}
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["dataset"]): pool.submit(
                run_job, case["name"], data_dirs[case["dataset"]]
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(request, outcomes, name, dataset):
    plan, actual = outcomes[name, dataset].result()
    assert_results_equal(
        actual, run_sql(JOBS[name][1], request.getfixturevalue(dataset))
    )
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
