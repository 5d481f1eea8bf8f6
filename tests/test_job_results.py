"""Compare each exact-result job with its SQL or brute-force reference on sample, edge-case and empty tables."""

import os
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from civicmill.catalog import all_jobs
from tests.brute_force import consultations, debates, legislation, members, overview
from tests.helpers import assert_same_values, collect_dicts

JOBS = all_jobs()
BRUTE_FORCE = {
    name: function
    for module in (consultations, debates, legislation, members, overview)
    for name, function in vars(module).items()
    if name in JOBS
}


@pytest.fixture(scope="module")
def runs(request, spark):
    """Yield a mapping from each selected (job name, data folder) pair to a future of its columns and rows.

    Jobs run concurrently because Spark planning and scheduling dominate the runtime on small tables.
    """

    def run_job(name, data):
        result_df = JOBS[name](spark, data)
        return result_df.columns, collect_dicts(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    keys = [(case["name"], request.getfixturevalue(case["any_data"])) for case in cases]
    pool = ThreadPoolExecutor(min(os.cpu_count(), 6))
    yield {key: pool.submit(run_job, *key) for key in keys}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_job_matches_brute_force(runs, any_data, name):
    columns, rows = runs[name, any_data].result()
    # Quarantine messages are free-form text, so exclude them from the comparison.
    assert_same_values(
        [column for column in columns if column != "message"],
        rows,
        BRUTE_FORCE[name](any_data),
    )
