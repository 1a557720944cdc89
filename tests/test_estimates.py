"""Test that approximate aggregates match brute-force results within their stated error bounds."""

import json
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from shopmill.plans.traffic.estimates import (
    approx_active_devices,
    approx_frequent_searches,
    approx_latency_quantiles,
    estimate_active_devices,
)
from tests.support import read_feed_rows


@pytest.fixture(scope="module", params=["messy_dir", "large_supplied_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def events(data_dir):
    events_by_id = {
        event["event_id"]: event for event in read_feed_rows(data_dir, "activity_log")
    }
    for event in events_by_id.values():
        event["event_type"] = (
            event["event_type"] and event["event_type"].strip(" ").lower()
        )
    return list(events_by_id.values())


def test_active_device_estimates_are_within_three_percent(
    spark, data_dir, events, tmp_path
):
    devices_by_day = defaultdict(set)
    for event in events:
        if event["event_ts"] and event["device_id"] is not None:
            devices_by_day[event["event_ts"].date()].add(event["device_id"])

    def expected_count(end_date, days):
        daily_devices = [
            devices_by_day.get(end_date - timedelta(days=offset), ())
            for offset in range(days)
        ]
        return pytest.approx(len(set().union(*daily_devices)), rel=0.03)

    estimates = approx_active_devices(spark, data_dir, str(tmp_path)).collect()
    assert {day: counts for day, *counts in estimates} == {
        day: [expected_count(day, days) for days in (1, 7, 28)]
        for day in devices_by_day
    }
    sketches = spark.read.parquet(str(tmp_path / "daily_sketches"))
    last_day = max(devices_by_day)
    assert estimate_active_devices(
        sketches, last_day - timedelta(days=89), last_day
    ) == expected_count(last_day, 90)
    assert (
        estimate_active_devices(
            sketches, last_day + timedelta(days=1), last_day + timedelta(days=2)
        )
        == 0
    )


def test_latency_quantiles_are_within_rank_error_bound(spark, data_dir, events):
    groups = defaultdict(list)
    for event in events:
        if (
            event["event_ts"]
            and event["latency_ms"] is not None
            and event["latency_ms"] >= 0
        ):
            groups[event["event_ts"].date(), event["event_type"]].append(
                event["latency_ms"]
            )

    estimates = approx_latency_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for day, event_type, n, *quantiles in estimates:
        latencies = sorted(groups[day, event_type])
        assert n == len(latencies) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            ranks = [
                i for i, latency in enumerate(latencies, start=1) if latency == estimate
            ]
            assert min(abs(i - probability * n) for i in ranks) <= 0.001 * n + 1


def test_frequent_searches_match_exact_counts(spark, data_dir, events):
    def extract_search_term(props):
        try:
            query = json.loads(props)["query"]
        except (ValueError, TypeError, KeyError):
            return None
        return query.strip(" ").lower() if isinstance(query, str) else None

    searches = [
        extract_search_term(event["props"])
        for event in events
        if event["event_type"] == "search"
    ]
    counts = Counter(filter(None, searches))
    total = counts.total()
    assert sorted(approx_frequent_searches(spark, data_dir).collect()) == sorted(
        (term, n, total) for term, n in counts.items() if n * 200 >= total
    )
