"""Tests for model accuracy on held-out data, temporal data leakage and edge cases."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from shopmill.plans.models.buyer_clusters import buyer_clusters
from shopmill.plans.models.demand import product_demand_forecast
from shopmill.plans.models.recommendations import (
    HISTORY_CUTOFF,
    _recommend,
    learn_association_rules,
    product_recommendations,
)
from shopmill.plans.models.returns import TRAINING_CUTOFF, order_return_scores
from tests.messy_feeds import generate_messy_feeds
from tests.support import (
    at,
    to_multiset,
    connect_duckdb,
    read_feed_rows,
    physical_plan,
    write_feeds,
)

# Falls in the middle of the messy orders' time range.
MESSY_CUTOFF = at("03-10 02:00")


def read_output(spark, output_dir, name):
    return spark.read.parquet(str(output_dir / name))


def test_return_scores_meet_auc_threshold_on_held_out_orders(
    spark, large_supplied_dir, tmp_path
):
    scores = dict(
        order_return_scores(spark, large_supplied_dir, str(tmp_path)).collect()
    )
    orders = pd.DataFrame(read_feed_rows(large_supplied_dir, "shop_orders"))
    held_out = orders[orders.placed_ts >= TRAINING_CUTOFF]
    assert scores.keys() == set(held_out.order_id)

    labelled = held_out.dropna(subset="was_returned")
    positive_ranks = labelled.order_id.map(scores).rank()[
        labelled.was_returned.astype(bool)
    ]
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(labelled) - len(positive_ranks)
    )
    assert auc >= 0.75
    assert read_output(
        spark, tmp_path, "evaluation"
    ).first().area_under_roc == pytest.approx(auc)


def test_return_scores_cover_messy_orders_without_label_leakage(spark, tmp_path):
    def compute_scores(subdir):
        data_dir = write_feeds(tmp_path / subdir, **feeds)
        return dict(order_return_scores(spark, data_dir, cutoff=MESSY_CUTOFF).collect())

    feeds = generate_messy_feeds(seed=2)
    held_out = [
        o
        for o in feeds["shop_orders"]
        if o["placed_ts"] and o["placed_ts"] >= MESSY_CUTOFF
    ]
    original_scores = compute_scores("original")
    assert original_scores.keys() == {order["order_id"] for order in held_out}
    assert all(0 <= probability <= 1 for probability in original_scores.values())
    for order in held_out:
        order["was_returned"] = not order["was_returned"]
    assert compute_scores("relabelled") == original_scores


@pytest.mark.parametrize(("label", "score"), [(None, 0.0), (False, 0.0), (True, 1.0)])
def test_return_scores_fall_back_to_base_rate_without_both_classes(
    spark, tmp_path, label, score
):
    orders = [
        {"order_id": 1, "placed_ts": at("04-30"), "was_returned": label},
        {"order_id": 2, "placed_ts": at("05-01"), "was_returned": True},
        {"order_id": 3, "was_returned": not label},
    ]
    data_dir = write_feeds(tmp_path, shop_orders=orders)
    assert order_return_scores(spark, data_dir).collect() == [(2, score)]


def split_purchases_at_cutoff(data_dir, cutoff):
    """Split each account's products into those purchased before the cutoff and at or after it."""
    history = defaultdict(set)
    held_out = defaultdict(set)
    with connect_duckdb(data_dir) as connection:
        purchases = connection.sql(
            "SELECT account_id, product_id, placed_ts FROM order_lines JOIN shop_orders"
            " USING (order_id) WHERE quantity > 0"
        ).fetchall()
    for account, product, placed_ts in purchases:
        if None not in (account, product, placed_ts):
            (history if placed_ts < cutoff else held_out)[account].add(product)
    return history, held_out


def validate_recommendations(result, history):
    """Assert that each account's recommendations are complete and return them in slot order."""
    recommendations = defaultdict(list)
    for account, slot, product in sorted(result.collect()):
        recommendations[account].append(product)
        assert slot == len(recommendations[account])
    products = set().union(*history.values())
    assert recommendations.keys() <= history.keys()
    for account, purchased in history.items():
        eligible = products - purchased
        assert (
            len(eligible & set(recommendations[account]))
            == len(recommendations[account])
            == min(10, len(eligible))
        )
    return recommendations


def test_recommendations_beat_popularity_baseline_on_held_out_purchases(
    spark, large_supplied_dir, tmp_path
):
    history, held_out = split_purchases_at_cutoff(large_supplied_dir, HISTORY_CUTOFF)
    result = product_recommendations(spark, large_supplied_dir, str(tmp_path))
    recommendations = validate_recommendations(result, history)

    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    n_tested = model_hits = popularity_hits = 0
    for account, purchased in history.items():
        best_sellers = islice(
            (product for product in ranked_products if product not in purchased), 10
        )
        n_tested += bool(held_out[account] - purchased)
        model_hits += not held_out[account].isdisjoint(recommendations[account])
        popularity_hits += not held_out[account].isdisjoint(best_sellers)
    assert model_hits >= 1.6 * popularity_hits
    assert read_output(spark, tmp_path, "evaluation").first() == (
        n_tested,
        model_hits,
        popularity_hits,
    )


def test_recommendations_ignore_held_out_purchases(strained_spark, tmp_path):
    feeds = generate_messy_feeds(seed=2)
    full_dir = write_feeds(tmp_path / "everything", **feeds)
    history_orders = [
        o
        for o in feeds["shop_orders"]
        if o["placed_ts"] and o["placed_ts"] < MESSY_CUTOFF
    ]
    history_dir = write_feeds(
        tmp_path / "history", **feeds | {"shop_orders": history_orders}
    )

    result = product_recommendations(strained_spark, full_dir, cutoff=MESSY_CUTOFF)
    validate_recommendations(
        result, split_purchases_at_cutoff(full_dir, MESSY_CUTOFF)[0]
    )
    assert to_multiset(result) == to_multiset(
        product_recommendations(strained_spark, history_dir)
    )


def test_association_rules_are_not_truncated_for_product_with_many_neighbours(spark):
    purchases = spark.range(600).selectExpr(
        "id div 2 AS account_id",
        "id % 2 * id AS product_id",
        "0 AS placed_ts",
        "id AS line_id",
    )
    rules = learn_association_rules(purchases).where("product_id = 0 AND score > 0")
    assert sorted(rule.suggests for rule in rules.collect()) == list(range(1, 600, 2))


def test_popular_product_rules_are_not_shuffled_per_buyer(spark):
    n_buyers, n_rules = 300, 1000
    purchases = spark.range(n_buyers).selectExpr(
        "id AS account_id", "-1L AS product_id"
    )
    rules = spark.range(n_rules).selectExpr(
        "-1L product_id", "id suggests", "id + 1 score"
    )
    best_sellers = purchases.selectExpr("account_id", "0L AS product_id", "1L AS place")
    result = _recommend(purchases, rules, best_sellers, 10)
    assert to_multiset(result) == to_multiset(
        (account, slot, n_rules - slot)
        for account in range(n_buyers)
        for slot in range(1, 11)
    )
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", physical_plan(result)
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < n_buyers * n_rules / 20


def test_recommendations_are_limited_to_remaining_unpurchased_products(spark, tmp_path):
    baskets = {1: range(30), 2: range(28), 3: range(1)}
    orders = [
        {"order_id": i, "account_id": i, "placed_ts": at("01-01")} for i in baskets
    ]
    lines = [
        {
            "line_id": 100 * i + product,
            "order_id": i,
            "product_id": product,
            "quantity": 1,
        }
        for i, products in baskets.items()
        for product in products
    ]
    data_dir = write_feeds(tmp_path, shop_orders=orders, order_lines=lines)
    history = {account: set(products) for account, products in baskets.items()}
    recommendations = validate_recommendations(
        product_recommendations(spark, data_dir), history
    )
    assert [len(recommendations[account]) for account in baskets] == [0, 2, 10]


@pytest.mark.parametrize("tables", ["messy_dir", "large_supplied_dir"])
def test_buyers_are_assigned_to_nearest_centroid(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    result = buyer_clusters(spark, data_dir, str(tmp_path))
    with connect_duckdb(data_dir) as connection:
        expected_features = connection.sql(
            "SELECT account_id, count(*), max(max(day)) OVER () - max(day), max(day) - min(day)"
            " FROM (SELECT account_id, placed_ts::DATE AS day FROM shop_orders)"
            " WHERE account_id IS NOT NULL AND day IS NOT NULL GROUP BY account_id"
        ).fetchall()
    assert to_multiset(result.drop("cluster_number")) == to_multiset(expected_features)

    rows = np.array(result.drop("account_id").collect())
    log_features = np.log1p(rows[:, :3])
    labels = rows[:, 3]
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() <= 0.25 * (points**2).sum()

    clusters = np.array(sorted(read_output(spark, tmp_path, "clusters").collect()))
    assert clusters[:, 1].tolist() == np.bincount(labels).tolist()
    assert clusters[:, 2:] == pytest.approx(centroids)


@pytest.mark.parametrize("n_points", [1, 3, 5, 6])
def test_cluster_count_is_min_of_k_and_distinct_points(spark, tmp_path, n_points):
    days = [at(f"01-{day:02d}") for day in (31, 1, 2, 3, 4, 5)][:n_points] * 3
    orders = [
        {"order_id": i, "account_id": i, "placed_ts": day} for i, day in enumerate(days)
    ]
    result = buyer_clusters(spark, write_feeds(tmp_path, shop_orders=orders))
    assignments = result.select("recency_days", "cluster_number").distinct().collect()
    assert len(assignments) == n_points
    assert {cluster for _, cluster in assignments} == set(range(min(5, n_points)))


@pytest.mark.parametrize(
    ("tables", "bound"), [("supplied_dir", 0.99), ("large_supplied_dir", 0.8)]
)
def test_forecast_beats_last_week_and_zero_baselines(spark, request, tables, bound):
    data_dir = request.getfixturevalue(tables)
    forecast = product_demand_forecast(
        spark, data_dir, as_of=date(2024, 6, 23)
    ).toPandas()
    assert set(forecast.week_start) == {date(2024, 6, 24)}

    with connect_duckdb(data_dir) as connection:
        held_out = connection.sql(
            "SELECT product_id, sum(quantity) FROM (SELECT DISTINCT * FROM order_lines)"
            " JOIN shop_orders USING (order_id)"
            " WHERE quantity > 0 AND placed_ts::DATE BETWEEN '2024-06-24' AND '2024-06-30'"
            " GROUP BY product_id"
        ).fetchall()
    actuals = forecast.product_id.map(Counter(dict(held_out)))
    forecasts = forecast.forecast_units, forecast.units_last_week, 0
    rmse, *baseline_rmses = (
        np.sqrt(((units - actuals) ** 2).mean()) for units in forecasts
    )
    assert rmse <= bound * min(baseline_rmses)
    if tables == "large_supplied_dir":
        assert (forecasts[0] - actuals).abs().mean() <= 0.9 * (
            forecasts[1] - actuals
        ).abs().mean()


@pytest.mark.parametrize("n_days", [3, 7, 24])
def test_forecast_extrapolates_constant_sales_despite_misdated_orders(
    spark, tmp_path, n_days
):
    days = enumerate(at(f"01-{day + 1:02d}") for day in range(n_days))
    orders = [{"order_id": i, "placed_ts": day, "received_ts": day} for i, day in days]
    for i, invalid_ts in enumerate(
        [None, datetime(2025, 1, 1), datetime(1970, 1, 1)], n_days
    ):
        orders.append(
            {"order_id": i, "placed_ts": invalid_ts, "received_ts": at("01-01")}
        )
    lines = [
        {
            "line_id": 10 * day + i,
            "order_id": day,
            "product_id": product,
            "quantity": quantity,
        }
        for day in range(n_days + 4)
        for i, (product, quantity) in enumerate([(1, 2), (1, -1), (2, None), (None, 5)])
    ]
    data_dir = write_feeds(tmp_path, shop_orders=orders, order_lines=lines * 2)
    assert product_demand_forecast(spark, data_dir, str(tmp_path)).collect() == [
        (1, date(2024, 1, n_days + 1), 2 * min(n_days, 7), pytest.approx(14))
    ]
    ignored_sales = read_output(spark, tmp_path, "ignored_sales").collect()
    assert sorted(sale.sale_date.year for sale in ignored_sales) == [1970, 2025]
