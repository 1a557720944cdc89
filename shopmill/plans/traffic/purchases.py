"""Pre-purchase views and campaign attribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lower,
    struct,
    when,
)

from shopmill.functions.text import extract_query_parameter
from shopmill.operators.temporal_joins import asof_join, count_preceding
from shopmill.operators.timeline import Timeline
from shopmill.plans.traffic.events import filter_by_type, read_events
from shopmill.sources.scratch import materialize


def views_before_purchase(
    spark: SparkSession, data_dir: str, span: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count the account's views within ``span`` (24 hours by default) before each purchase.

    The window includes views exactly ``span`` earlier and excludes views at the purchase timestamp.
    """
    events = _read_views_and_purchases(spark, data_dir)
    view_counts = count_preceding(
        events, col("is_view"), ["account_id"], "event_ts", span, "n_views"
    )
    return view_counts.drop("is_view")


def last_view_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the account's latest view before each purchase, with no lookback limit.

    Views at the purchase timestamp are excluded. Ties are broken by the highest event id.
    """
    events = _read_views_and_purchases(spark, data_dir, "product_id")
    view = when(col("is_view"), struct("event_ts", "event_id", "product_id"))
    return (
        Timeline(events, ["account_id"], ["event_ts", "is_view", "event_id"])
        .before(events, "view", F.max, view)
        .filter(~col("is_view"))
        .select(
            "event_id",
            "account_id",
            col("view.event_id").alias("view_event_id"),
            col("view.event_ts").alias("view_ts"),
            col("view.product_id").alias("view_product_id"),
        )
    )


def campaign_attribution(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Attribute each purchase to its device's last-touch campaign source within ``lookback``.

    The source is the lowercased ``utm_source`` from any event's URL, including the purchase itself.
    Returns purchase and distinct device counts per source; unattributed purchases have a null source.
    """
    # Few events are relevant and URLs are large, so scan the log once, filter and prune columns.
    source = lower(extract_query_parameter(col("url"), "utm_source")).alias(
        "utm_source"
    )
    events = materialize(
        read_events(spark, data_dir, "device_id", "event_ts")
        .filter((col("event_type") == "purchase") | col("url").contains("utm_source="))
        .select("event_id", "device_id", "event_ts", "event_type", source)
    )
    purchases = filter_by_type(events, "purchase").select(
        "event_id", "device_id", "event_ts"
    )
    touchpoints = events.filter(isnotnull("utm_source")).drop("event_type")

    is_within_lookback = col("match.event_ts") >= col("event_ts") - lookback
    return (
        asof_join(
            purchases, touchpoints, ["device_id"], "event_ts", tie_breaker="event_id"
        )
        .groupBy(when(is_within_lookback, col("match.utm_source")).alias("utm_source"))
        .agg(
            count("*").alias("n_purchases"),
            count_distinct("device_id").alias("n_devices"),
        )
    )


def _read_views_and_purchases(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read view and purchase events in a single scan, with an ``is_view`` flag."""
    events = filter_by_type(
        read_events(spark, data_dir, "account_id", "event_ts"), "view", "purchase"
    )
    is_view = (col("event_type") == "view").alias("is_view")
    return events.select("event_id", "account_id", "event_ts", is_view, *extra_columns)
