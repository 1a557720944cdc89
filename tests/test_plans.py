"""Tests for the scans and shuffles in physical plans, which determine cost on large tables."""

import re

import pytest

from shopmill.jobs import JOBS
from tests.support import physical_plan

EXPECTED_SCAN_COLUMNS = {
    "account_sessions": "event_id event_ts account_id event_type url",
    "approx_latency_quantiles": "event_id event_ts event_type latency_ms",
    "last_view_before_purchase": "event_id event_ts account_id event_type product_id",
    "line_status_cube": "l_quantity l_returnflag l_linestatus",
    "monthly_buyer_movement": "account_id placed_ts",
    "orders_without_lines": "o_orderkey o_custkey o_orderstatus o_orderdate l_orderkey",
    "sliding_event_counts": "event_id event_ts event_type",
    "weekly_cohort_retention": "event_ts account_id",
}


@pytest.fixture
def plan_of(spark, supplied_dir):
    return lambda name: physical_plan(JOBS[name](spark, supplied_dir))


@pytest.mark.parametrize("name", EXPECTED_SCAN_COLUMNS)
def test_scans_prune_unused_columns(plan_of, name):
    schemas = ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan_of(name)))
    assert set(re.findall(r"(\w+):", schemas)) == set(
        EXPECTED_SCAN_COLUMNS[name].split()
    )


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "GreaterThanOrEqual(latency_ms,0)" in plan_of("approx_latency_quantiles")
    assert "GreaterThan(quantity,0)" in plan_of("product_rolling_units")


def test_deduplication_adds_no_extra_shuffle(plan_of):
    assert plan_of("last_view_before_purchase").count("hashpartitioning") == 1
    assert plan_of("approx_latency_quantiles").count("hashpartitioning") == 1


def test_account_sessions_shuffle_events_once_then_only_half_hour_slots(plan_of):
    plan = plan_of("account_sessions")
    shuffles = re.findall(r"hashpartitioning\((.*?)\)", plan)
    shuffle_keys = [re.findall(r"(\w+)#", shuffle) for shuffle in shuffles]
    assert shuffle_keys == [["account_id", "slot"], ["account_id"]]
    assert "HashAggregate" not in plan


def test_top_customers_use_partial_window_group_limit(plan_of):
    assert "row_number(), 3, Partial" in plan_of("top_customers_per_nation")
