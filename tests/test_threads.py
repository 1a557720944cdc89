"""Tests for running steps concurrently."""

from threading import Barrier, Event

import pytest

from shopmill.sources.scratch import discarding_scratch, materialize
from shopmill.threads import run_concurrently
from tests.support import is_on_disk


def test_runs_steps_concurrently_and_preserves_result_order(spark):
    both_started = Barrier(2, timeout=30)

    def step(result):
        both_started.wait()
        return result

    assert run_concurrently(spark, lambda: step("a"), lambda: step("b")) == ["a", "b"]


def test_exception_propagates_after_other_steps_finish(spark):
    has_failed, counts = Event(), []

    def fail():
        has_failed.set()
        raise InterruptedError

    def count():
        has_failed.wait(timeout=30)
        counts.append(spark.range(3).count())

    with pytest.raises(InterruptedError):
        run_concurrently(spark, fail, count)
    assert counts == [3]


def test_step_scratch_data_is_deleted_when_caller_scope_exits(spark):
    with discarding_scratch():
        (materialized_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3))
        )
        assert is_on_disk(materialized_df)
    assert not is_on_disk(materialized_df)
