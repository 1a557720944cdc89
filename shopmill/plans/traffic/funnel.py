"""Conversion funnel from product view to cart to purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    struct,
    to_date,
    when,
)

from shopmill.operators.skew import enrich
from shopmill.operators.stacking import union_by_name
from shopmill.plans.traffic.events import filter_by_type, read_events
from shopmill.sources.scratch import materialize_with_metrics

JOURNEY_KEY = ["event_date", "device_id", "product_id"]
FUNNEL_STEPS = ("n_viewed", "n_carted", "n_purchased")


def daily_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily funnel from product view to cart to purchase, with steps in time order.

    A journey is one device viewing one product on one date. It counts as carted if a cart event
    occurs at or after its first view, and as purchased if such a cart event also occurs at or
    before its last purchase.

    A single aggregation classifies nearly all journeys from their first and last cart events. Only
    those with cart events both before and after the conversion window (first view to last purchase)
    are unresolved and need a join against their remaining cart events.
    """
    events = read_events(spark, data_dir, "device_id", "product_id", "event_ts")
    events = events.withColumn("event_date", to_date("event_ts"))

    is_unresolved = expr("first_cart < first_view AND last_purchase < last_cart")
    conversion_window = struct(*JOURNEY_KEY, "first_view", "last_purchase")
    funnel_counts, metrics = materialize_with_metrics(
        _build_journeys(events)
        .groupBy(
            "event_date", when(is_unresolved, conversion_window).alias("undecided")
        )
        .agg(
            count("*").alias("n_viewed"),
            count_if(col("last_cart") >= col("first_view")).alias("n_carted"),
            count_if(
                _is_in_conversion_window("first_cart")
                | _is_in_conversion_window("last_cart")
            ).alias("n_purchased"),
        ),
        n_undecided=count("undecided"),
    )
    if metrics["n_undecided"]:
        unresolved = funnel_counts.filter(isnotnull("undecided")).select("undecided.*")
        funnel_counts = union_by_name(
            funnel_counts, _count_conversions(unresolved, events)
        )
    return (
        funnel_counts.groupBy("event_date")
        .agg(*(F.sum(step).alias(step) for step in FUNNEL_STEPS))
        .withColumn("conversion", col("n_purchased") / col("n_viewed"))
    )


def _build_journeys(events: DataFrame) -> DataFrame:
    def timestamp_for(event_type: str) -> Column:
        return when(col("event_type") == event_type, col("event_ts"))

    return (
        filter_by_type(events, "view", "cart", "purchase")
        .groupBy(JOURNEY_KEY)
        .agg(
            F.min(timestamp_for("view")).alias("first_view"),
            F.min(timestamp_for("cart")).alias("first_cart"),
            F.max(timestamp_for("cart")).alias("last_cart"),
            F.max(timestamp_for("purchase")).alias("last_purchase"),
        )
        .filter(isnotnull("first_view"))
    )


def _is_in_conversion_window(cart_ts_col: str) -> Column:
    return col(cart_ts_col).between(col("first_view"), col("last_purchase"))


def _count_conversions(journeys: DataFrame, events: DataFrame) -> DataFrame:
    """Count, per date, the given journeys that have a cart event in their conversion window."""
    carts = filter_by_type(events, "cart").select(*JOURNEY_KEY, "event_ts").distinct()
    return (
        enrich(carts, journeys, JOURNEY_KEY, "inner")
        .filter(_is_in_conversion_window("event_ts"))
        .groupBy("event_date")
        .agg(count_distinct("device_id", "product_id").alias("n_purchased"))
    )
