"""Activity log readers and filters shared by the traffic jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopmill.functions.json_objects import parse_json_object, variant_to_string
from shopmill.functions.text import folded
from shopmill.sources.feeds import read_feed

EVENT_TYPES = ("search", "view", "cart", "purchase", "error")
# Maximum inactivity gap within a session, inclusive.
SESSION_GAP = timedelta(minutes=30)


def clean_events(events: DataFrame, *required_columns: str) -> DataFrame:
    """Drop events with a null required column and normalize ``event_type``. Does not deduplicate."""
    for column in required_columns:
        events = events.filter(col(column).isNotNull())
    return events.withColumn("event_type", folded("event_type"))


def read_events(
    spark: SparkSession, data_dir: str, *required_columns: str
) -> DataFrame:
    """Read the activity log and apply :func:`clean_events`."""
    return clean_events(read_feed(spark, data_dir, "activity_log"), *required_columns)


def filter_by_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Filter events to the given types."""
    return events.filter(col("event_type").isin(*event_types))


def extract_searches(events: DataFrame) -> DataFrame:
    """Return search events with a lowercased, trimmed ``term`` column (null if unavailable)."""
    query = parse_json_object(col("props"), "query variant")["query"]
    with_query = filter_by_type(events, "search").withColumn("term", query)
    return with_query.withColumn("term", folded(variant_to_string(col("term"))))
