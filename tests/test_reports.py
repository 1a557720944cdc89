"""Test report edge cases on small inputs against hand-calculated results."""

import math
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest

from shopmill.jobs import JOBS
from tests.support import at, to_multiset, records, write_feeds


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **feeds: JOBS[name](spark, write_feeds(tmp_path, **feeds))


def events(columns, *rows, **defaults):
    """Build events with IDs from 1, each delivered twice, defaulting to one account and device."""
    numbered_rows = enumerate(records(f"event_ts event_type {columns}", *rows), start=1)
    defaults = {"account_id": 1, "device_id": 1, "product_id": 1, **defaults}
    return [
        {"event_id": event_id, **defaults, **row} for event_id, row in numbered_rows
    ] * 2


def test_one_day_view_lookback_includes_start_and_excludes_purchase_time(run):
    log = events(
        "product_id",
        (at("03-01 11:59:59"), "view", 7),
        (at("03-01 12:00"), "view", 8),
        (at("03-01 12:00"), " VIEW", None),
        (at("03-02 12:00"), "view", 9),
        (at("03-02 12:00"), "purchase"),
    )
    view_counts_df = run("views_before_purchase", activity_log=log)
    assert view_counts_df.collect() == [(5, 1, at("03-02 12:00"), 2)]
    last_view_df = run("last_view_before_purchase", activity_log=log)
    assert last_view_df.collect() == [(5, 1, 3, at("03-01 12:00"), None)]


def test_account_sessions_handle_burst_with_duplicates_and_nulls(
    either_spark, tmp_path
):
    burst = [(i, 1, at("03-01 10:29"), "view", "/p") for i in range(2, 42)]
    log = records(
        "event_id account_id event_ts event_type url",
        *[(1, 1, at("03-01 10:29"), None, None)] * 30,
        *burst * 2,
        (42, 1, at("03-01 10:59"), " PURCHASE", "/paid"),
        (43, None, at("03-01 11:10"), "view", "/p"),
        (44, 1, None, "view", "/p"),
        # Rows that differ are not duplicates, even if their IDs are equal or null.
        (45, 1, at("03-01 11:29:01"), "view", "/b"),
        (45, 1, at("03-01 11:29:01"), "view", "/a"),
        (None, 2, at("03-01 10:00"), "view", "/c"),
        (None, 2, at("03-01 10:01"), "view", "/d"),
    )
    sessions_df = JOBS["account_sessions"](
        either_spark, write_feeds(tmp_path, activity_log=log)
    )
    assert sorted(sessions_df.collect()) == [
        (1, 1, at("03-01 10:29"), at("03-01 10:59"), None, 42, 1),
        (1, 2, at("03-01 11:29:01"), at("03-01 11:29:01"), "/a", 2, 0),
        (2, 1, at("03-01 10:00"), at("03-01 10:01"), "/c", 2, 0),
    ]


def test_campaign_attribution_window_is_exactly_seven_days(run):
    log = events(
        "url",
        (at("03-01"), "view", "/p?utm_source=Mail"),
        (at("03-02"), "view", "/p#x?utm_source=fragment"),
        (at("03-08"), "purchase"),
        (at("03-08 00:00:01"), "purchase"),
    )
    assert to_multiset(run("campaign_attribution", activity_log=log)) == to_multiset(
        [("mail", 1, 1), (None, 1, 1)]
    )


@pytest.mark.parametrize(("middle_cart", "n_purchased"), [("10:30", 1), ("11:30", 0)])
def test_funnel_requires_cart_between_view_and_purchase(run, middle_cart, n_purchased):
    steps = {"09:00": "cart", "10:00": "view", middle_cart: "cart", "11:00": "purchase"}
    steps["12:00"] = "cart"
    log = events("", *((at(f"03-01 {time}"), step) for time, step in steps.items()))
    funnel_df = run("daily_purchase_funnel", activity_log=log)
    assert funnel_df.collect() == [(date(2024, 3, 1), 1, 1, n_purchased, n_purchased)]


def test_events_with_same_arrival_time_do_not_make_each_other_late(run):
    log = events(
        "received_ts",
        (at("03-01 12:00"), "view", at("03-01 12:00")),
        (at("03-01 01:00"), "view", at("03-01 12:00")),
        (at("03-01 11:50"), "view", at("03-01 12:01")),
    )
    profile_df = run("arrival_lateness_profile", activity_log=log).orderBy(
        "wait_minutes"
    )
    assert [row.n_too_late for row in profile_df.collect()] == [1, 0, 0, 0, 0]


def test_search_attribution_ends_at_next_search_or_after_30_minutes(run):
    log = events(
        "props",
        (at("03-01 10:00"), "search", '{"query":" Lamp"}'),
        (at("03-01 10:01"), "view"),
        (at("03-01 10:02"), "view"),
        (at("03-01 10:05"), "search", '{"query":"rug"}'),
        (at("03-01 10:35"), "cart"),
        (at("03-01 10:36"), "purchase"),
    )
    assert to_multiset(run("search_conversion", activity_log=log)) == to_multiset(
        [("lamp", 1, 1, 0, 0, 0), ("rug", 1, 0, 1, 0, 0)]
    )


def test_crawlers_are_browse_only_with_sustained_or_high_volume(run):
    devices = {
        # (active days, events per day, event type, account ID): expected is_crawler
        (14, 8, None, None): True,
        (1, 500, "view", None): True,
        (14, 7, "view", None): False,
        (13, 499, "", None): False,
        (14, 8, "cart", None): False,
        (1, 500, "", 1): False,
    }
    visits = [
        (at(f"03-{day + 1:02d}"), event_type, device_id, account_id)
        for device_id, (n_days, events_per_day, event_type, account_id) in enumerate(
            devices
        )
        for day in [*range(n_days)] * events_per_day
    ]
    profiles_df = run(
        "device_profiles", activity_log=events("device_id account_id", *visits)
    )
    assert [row.is_crawler for row in sorted(profiles_df.collect())] == list(
        devices.values()
    )


def test_lifetime_value_is_averaged_over_entire_cohort(run):
    orders = records(
        "order_id account_id currency placed_ts",
        (1, 1, "EUR", at("01-31")),
        (2, 2, "XXX", at("01-01")),
        (3, 1, "EUR", at("03-01")),
        (4, None, "EUR", at("03-01")),
    )
    price = Decimal(10)
    lines = [
        {"line_id": i, "order_id": i, "quantity": i, "unit_price": price}
        for i in range(5)
    ]
    assert to_multiset(
        run("cohort_lifetime_value", shop_orders=orders, order_lines=lines)
    ) == to_multiset(
        [
            (date(2024, 1, 1), 0, 2, 1, 10, 2, 10, 5),
            (date(2024, 1, 1), 2, 1, 0, 30, 2, 40, 20),
        ]
    )


WHOLESALE_FEEDS = {
    "region": records("r_regionkey r_name", (1, "EUROPE")),
    "nation": records(
        "n_nationkey n_name n_regionkey", (1, "FRANCE", 1), (2, "NOWHERE", 9)
    ),
    "customer": records(
        "c_custkey c_nationkey c_acctbal",
        *[
            (1, 1, -5.0),
            (2, 1, 7.0),
            (3, 1, -5.0),
            (4, 1, 9.0),
            (5, 2, math.nan),
            (6, 8, 99.0),
        ],
    ),
    "orders": records(
        "o_orderkey o_custkey o_orderdate", (1, 1, at("12-31")), (2, 2), (3, 5), (4,)
    ),
    "lineitem": records(
        "l_orderkey l_extendedprice l_discount l_quantity l_returnflag l_linestatus",
        *[(1, 10.005, 0.1, 1.005, "R", "F")] * 2,
        (2, -4.0, 0.5, None, None, "F"),
        (3, 1.0, 0.0, 3.0, "R", "O"),
    ),
}
EXPECTED_WHOLESALE_REPORTS = {
    "revenue_by_region_nation_year": [
        ("EUROPE", "FRANCE", 2024, Decimal("18.018"), 2),
        ("EUROPE", "FRANCE", None, -2, 1),
    ],
    "line_status_cube": [
        ("R", "F", False, False, 2, Decimal("2.02")),
        ("R", "O", False, False, 1, 3),
        (None, "F", False, False, 1, None),
        ("R", None, False, True, 3, Decimal("5.02")),
        (None, None, False, True, 1, None),
        (None, "F", True, False, 3, Decimal("2.02")),
        (None, "O", True, False, 1, 3),
        (None, None, True, True, 4, Decimal("5.02")),
    ],
    "top_customers_per_nation": [
        (1, "FRANCE", 1, 4, None, 9.0),
        (1, "FRANCE", 2, 2, None, 7.0),
        (1, "FRANCE", 3, 1, None, -5.0),
    ],
    "orders_without_lines": [(4, None, None, None)],
}


@pytest.mark.parametrize("name", EXPECTED_WHOLESALE_REPORTS)
def test_wholesale_reports_round_half_up_and_keep_null_groups(run, name):
    assert to_multiset(run(name, **WHOLESALE_FEEDS)) == to_multiset(
        EXPECTED_WHOLESALE_REPORTS[name]
    )


def test_buyers_are_classified_as_new_retained_returning_or_lapsed(run):
    order_dates = {
        1: ["01-01", "01-31", "02-01"],
        2: ["01-15", "03-01"],
        3: ["03-09", "05-01"],
    }
    orders = [
        {"account_id": i, "placed_ts": at(day)}
        for i in order_dates
        for day in order_dates[i]
    ]
    assert sorted(run("monthly_buyer_movement", shop_orders=orders).collect()) == [
        (date(2024, 1, 1), 2, 2, 0, 0, 0),
        (date(2024, 2, 1), 1, 0, 1, 0, 1),
        (date(2024, 3, 1), 2, 1, 0, 1, 1),
        (date(2024, 5, 1), 1, 0, 0, 1, 0),
    ]


def test_cohort_weeks_end_on_sunday_and_inactive_weeks_are_omitted(run):
    visits = [
        ("01-01", 1),
        ("01-07 23:59", 2),
        ("01-15", 2),
        ("01-08", 3),
        ("01-08", None),
    ]
    log = events(
        "account_id", *((at(time), "view", account) for time, account in visits)
    )
    assert sorted(run("weekly_cohort_retention", activity_log=log).collect()) == [
        (date(2024, 1, 1), 0, 2, 2, 1.0),
        (date(2024, 1, 1), 2, 1, 2, 0.5),
        (date(2024, 1, 8), 0, 1, 1, 1.0),
    ]


def test_sliding_window_includes_start_and_excludes_end(run):
    log = events("", (at("03-01 10:29:59"), "view"), (at("03-01 10:30"), " VIEW"))
    assert sorted(run("sliding_event_counts", activity_log=log).collect()) == [
        (at("03-01 09:30"), at("03-01 10:30"), "view", 1),
        (at("03-01 10:00"), at("03-01 11:00"), "view", 2),
        (at("03-01 10:30"), at("03-01 11:30"), "view", 1),
    ]


SALES_FEEDS = {
    "shop_orders": records(
        "order_id placed_ts channel", (1, at("03-01"), "web"), (2, at("03-07"))
    ),
    "order_lines": records(
        "line_id order_id product_id quantity",
        *[(1, 1, 1, 2), (2, 2, 1, 3), (3, 2, 1, -1), (4, 9, 1, 50)] * 2,
    ),
    "products": records(
        "product_id tags", (1, ["Été ", "été", None, " "]), (2, ["unsold"])
    ),
}


def test_rolling_units_use_seven_day_window(run):
    daily_rows = sorted(run("product_rolling_units", **SALES_FEEDS).collect())
    assert [row.sale_date.day for row in daily_rows] == list(range(1, 14))
    assert [row.units for row in daily_rows] == [2, 0, 0, 0, 0, 0, 3, 0, 0, 0, 0, 0, 0]
    assert [row.units_7d for row in daily_rows] == [2] * 6 + [5] + [3] * 6


def test_tag_units_deduplicate_tags_per_product_and_include_unsold_tags(run):
    expected = [("unsold", 0, 0, 0, 0, 0), ("été", 2, 0, 0, 0, 3)]
    assert to_multiset(run("tag_units_by_channel", **SALES_FEEDS)) == to_multiset(
        expected
    )


def test_duplicate_account_groups_keep_oldest_account_per_email(run):
    # Synthetic email addresses.
    accounts = records(
        "account_id email created_ts",
        (1, "é@x.example", at("02-01")),
        (2, " É@X.example", at("01-01")),
        (3, "é@x.example ", at("01-01")),
        *(
            (i, email, at("01-01"))
            for i, email in enumerate(["e@x.example", " ", ""], 4)
        ),
    )
    groups_df = run("duplicate_account_groups", accounts=accounts)
    assert to_multiset(groups_df) == to_multiset(
        (i, "é@x.example", 3, 2) for i in (1, 2, 3)
    )


def test_revenue_uses_segment_as_of_order_time(run):
    orders = [(1, "03-09"), (1, "03-10"), (1, "03-21"), (None, "03-10")]
    revenue_df = run(
        "revenue_by_segment_at_order",
        accounts=records("account_id segment", (1, "basic")),
        account_updates=records(
            "update_id account_id op changed_ts segment",
            (2, 1, "update", at("03-10"), "plus"),
            (1, 1, "update", at("03-10"), "staff"),
            (3, 1, "delete", at("03-20"), "plus"),
        ),
        shop_orders=[
            {"order_id": i, "account_id": account, "placed_ts": at(day)}
            for i, (account, day) in enumerate(orders)
        ],
        order_lines=records(
            "line_id order_id quantity unit_price", *[(1, 1, 2, 5), (2, 2, -1, 3)] * 2
        ),
    )
    expected = [("basic", 1, 0), ("plus", 1, 10), (None, 2, -3)]
    assert to_multiset(
        revenue_df.select("segment", "n_orders", "revenue")
    ) == to_multiset(expected)


STREAMING_FEEDS = {
    "activity_log": events(
        "received_ts latency_ms product_id",
        (at("03-01 10:00"), "view", at("03-01 11:00"), 10, 1),
        (at("03-01 10:20"), " View", at("03-01 11:50"), 0, 2),
        (at("03-01 10:59"), "view", at("03-01 11:00"), -1, 9),
        (at("03-01 11:30"), "cart", at("03-01 11:24"), None, 1),
        (None, "view", at("03-01 12:00"), 7, 1),
    ),
    "products": records("product_id category_id", (1, 5), (2, 6)),
    "categories": records("category_id category_name", (5, "Lamps")),
}
EXPECTED_STREAMING_TABLES = {
    "stream_hourly_counts": [
        (at("03-01 10:00"), "view", 3, 5.0),
        (at("03-01 11:00"), "cart", 1, None),
    ],
    "stream_category_activity": [
        (date(2024, 3, 1), 5, "Lamps", 1, 1, 0),
        (date(2024, 3, 1), None, None, 2, 0, 0),
    ],
    "stream_feed_health": [
        (at("03-01 11:00"), 8, 0, 2, 2, 5400),
        (at("03-01 12:00"), 2, 2, 0, 0, None),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_STREAMING_TABLES)
def test_streams_deduplicate_events_but_count_every_delivery(run, name):
    assert to_multiset(run(name, **STREAMING_FEEDS)) == to_multiset(
        EXPECTED_STREAMING_TABLES[name]
    )


def test_zero_traffic_hour_and_spike_are_flagged_as_anomalies(run):
    start = at("01-01 10:00")
    views = [
        (start + timedelta(day), "view")
        for day in range(28)
        for _ in range(35 + day % 2 * 2)
    ]
    errors = [(at("01-29 11:30"), "error")] * 6 + [(at("01-29 12:00"), "error")] * 5
    warmup_spike = [(at("01-29 09:00"), "cart")] * 9
    log = events("", *views, *errors, *warmup_spike, received_ts=at("02-01"))
    assert sorted(run("traffic_anomalies", activity_log=log).collect()) == [
        (at("01-29 10:00"), "view", 0, 36.0, 1.0, -6.0),
        (at("01-29 11:00"), "error", 6, 0.0, 0.0, 6.0),
    ]


def test_column_profile_covers_struct_fields_and_empty_tables(run):
    orders = records(
        "order_id note ship_to was_returned placed_ts",
        (-1, "é" * 70, {"country": ""}, True, at("01-01")),
        (2**62, "é" * 70, None, True, at("02-01")),
        (3, "é" * 69 + "e", {"country": None}),
    )
    profile = {
        row[:2]: row[2:]
        for row in run("feed_column_profile", shop_orders=orders).collect()
    }
    expected = {
        "order_id": (3, 0, 3, 1, -1, 2**62, None, None, None),
        "note": (3, 0, 2, 2, None, None, None, None, 70),
        "ship_to.country": (3, 2, 1, 1, None, None, None, None, 0),
        "was_returned": (3, 1, 1, 2, None, None, None, None, None),
        "placed_ts": (3, 1, 2, 1, None, None, at("01-01"), at("02-01"), None),
        "channel": (3, 3, 0, 0, None, None, None, None, None),
    }
    assert {name: profile["shop_orders", name] for name in expected} == expected
    assert profile["order_lines", "discount"] == (
        0,
        0,
        0,
        0,
        None,
        None,
        None,
        None,
        None,
    )
    assert len(profile) == 41


def test_search_term_corrections_match_brute_force(run):
    def edit_distance(source, target):
        row = list(range(len(target) + 1))
        for a in source:
            prev_row, row = row, [row[0] + 1]
            for j, b in enumerate(target):
                row.append(
                    min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1)
                )
        return row[-1]

    def apply_random_edits(term):
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(term) + 1)
            inserted = rng.choice(["", *alphabet])
            n_deleted = rng.randrange(2)
            term = term[:position] + inserted + term[position + n_deleted :]
        return term

    rng, alphabet = Random(0), "ab\uff41\U0001f600"
    base_terms = [
        "".join(rng.choices(alphabet, k=k)) for k in (1, 2, 5, 39, 40, 41, 42, 43, 90)
    ]
    search_terms = [
        apply_random_edits(base_term) for base_term in base_terms for _ in range(8)
    ]
    search_terms += rng.choices(search_terms, k=150)
    counts = Counter(filter(None, search_terms))
    expected = []
    for term, n in counts.items():
        candidates = [
            (edit_distance(term, other), -m, other)
            for other, m in counts.items()
            if m > n
        ]
        if candidates and (best := min(candidates))[0] <= 2:
            expected.append((term, best[2], best[0], n, -best[1]))
    log = events(
        "props", *((None, "search", f'{{"query":" {term}"}}') for term in search_terms)
    )
    assert to_multiset(run("search_term_corrections", activity_log=log)) == to_multiset(
        expected
    )
