"""Compare every job that can be expressed in SQL against its reference query."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tallywatch.catalog import get_all_jobs
from tallywatch.plain_sql import has_statement, load_statement
from tallywatch.session import session_settings
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.settings import LARGE_DATA_CONF, NON_UTC_TIME_ZONE_CONF

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]

# Physical operators that compare all row pairs or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# Spark session config for each dataset fixture.
CONF_BY_DATASET = {
    "sample_dir": {},
    "awkward_dir": LARGE_DATA_CONF | NON_UTC_TIME_ZONE_CONF,
    "empty_dir": {},
}

# Config key that tags a session with a job name so its physical plans are captured before writes.
WATCHED_JOB_SETTING = "spark.tallywatch.test.watchedJob"

# Job arguments with no usable default. The secret is a dummy test value.
REQUIRED_JOB_ARGS = {"pseudonymize_export": {"secret": "made up"}}


class Result(NamedTuple):
    columns: list[str]
    rows: list[tuple]
    plan: str


@pytest.fixture(scope="module")
def started_jobs(request, spark):
    """Submit the job for each selected test and yield the futures, keyed by test item.

    Jobs run concurrently because a single small job leaves most cores idle.
    """
    plans = defaultdict(list)
    original_write = DataFrame.write.fget

    def write_with_plan_capture(df):
        if name := df.sparkSession.conf.get(WATCHED_JOB_SETTING, None):
            plans[name].append(get_physical_plan(df))
        return original_write(df)

    def run_job(name, input_dir, dataset):
        session = spark.newSession()
        capture_conf = {WATCHED_JOB_SETTING: name} if dataset == "sample_dir" else {}
        with session_settings(session, CONF_BY_DATASET[dataset] | capture_conf):
            df = JOBS[name](session, input_dir, **REQUIRED_JOB_ARGS.get(name, {}))
            return Result(
                df.columns,
                collect_sorted_rows(df),
                "".join([*plans[name], get_physical_plan(df)]),
            )

    monkeypatch = pytest.MonkeyPatch()
    monkeypatch.setattr(DataFrame, "write", property(write_with_plan_capture))
    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if item.module is request.module:
            (dataset,) = set(CONF_BY_DATASET) & set(item.fixturenames)
            input_dir = request.getfixturevalue(dataset)
            futures[item] = pool.submit(
                run_job, item.callspec.params["name"], input_dir, dataset
            )
    yield futures
    pool.shutdown(cancel_futures=True)
    monkeypatch.undo()


@pytest.fixture
def result(request, started_jobs):
    """Wait for and return the result of job `name` on the dataset the test requests."""
    return started_jobs.pop(request.node).result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_tables(name, sample_dir, result):
    columns, expected = run_sql(load_statement(name), sample_dir)
    assert result.columns == columns
    assert_same_rows(result.rows, expected)
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in result.plan
    ]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_tables_with_split_keys(name, awkward_dir, result):
    _, expected = run_sql(load_statement(name), awkward_dir)
    assert expected, "the awkward tables should give this job something to find"
    assert_same_rows(result.rows, expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(name, empty_dir, result):
    if name in JOBS_WITH_SQL:
        assert_same_rows(result.rows, run_sql(load_statement(name), empty_dir)[1])
    elif name == "rule_weights":
        assert [metrics for _, *metrics in result.rows] == [[0, 0.0]] * 7
    else:
        assert result.rows == []
