"""Every job with reference SQL returns the same columns, types and rows as that SQL in DuckDB."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from shopmill.jobs import JOBS, load_reference_sql
from shopmill.plans.quality.profile import feed_column_profile
from tests.support import assert_matches_sql, lose_executors, physical_plan, write_feeds

parametrize_sql_jobs = pytest.mark.parametrize(
    "job",
    [
        pytest.param(job, id=name)
        for name, job in JOBS.items()
        if load_reference_sql(job)
    ],
)
parametrize_non_sql_jobs = pytest.mark.parametrize(
    "job",
    [
        pytest.param(job, id=name)
        for name, job in JOBS.items()
        if not load_reference_sql(job) and job is not feed_column_profile
    ],
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"))


def assert_scales(rows):
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(rows)
    )


@pytest.fixture
def run_watched(monkeypatch):
    """Run a job, applying the plan check and ``hooks`` to every DataFrame it writes or returns."""
    original_write = DataFrameWriter.parquet

    def run(job, spark, data_dir, *hooks):
        def run_hooks(rows):
            for hook in (assert_scales, *hooks):
                hook(rows)

        def write_with_hooks(writer, *args, **kwargs):
            run_hooks(writer._df)
            original_write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", write_with_hooks)
        result = job(spark, data_dir)
        run_hooks(result)
        return result

    return run


@parametrize_sql_jobs
def test_matches_sql_on_supplied_tables(spark, supplied_dir, run_watched, job):
    assert_matches_sql(run_watched(job, spark, supplied_dir), job, supplied_dir)


@parametrize_sql_jobs
def test_matches_sql_on_messy_data_with_hot_keys_split(
    strained_spark, messy_dir, run_watched, job
):
    assert_matches_sql(
        run_watched(job, strained_spark, messy_dir, lose_executors), job, messy_dir
    )


@parametrize_sql_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), job, empty_dir)


@parametrize_non_sql_jobs
def test_non_sql_jobs_return_no_rows_for_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_profile_lists_every_column_for_empty_tables(spark, empty_dir):
    profile = feed_column_profile(spark, empty_dir).collect()
    assert len({row[:2] for row in profile}) == len(profile) == 41
    assert {row[2:] for row in profile} == {(0, 0, 0, 0, None, None, None, None, None)}
