"""Sessionization of events from signed-in accounts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from shopmill.functions.timestamps import time_bucket_index
from shopmill.operators.ranking import top_k
from shopmill.operators.sessions import merge_spans
from shopmill.operators.skew import repartition_with_salt
from shopmill.plans.traffic.events import SESSION_GAP, read_events


def account_sessions(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize each account's events and return one summary row per session.

    Inactivity longer than ``gap`` (30 minutes by default) ends a session. Sessions span all of the
    account's devices and have no maximum duration. ``entry_url`` is the URL of the first event,
    with ties broken by the lowest event id.
    """
    events = read_events(spark, data_dir, "account_id", "event_ts").select(
        "account_id",
        "event_id",
        "event_ts",
        "url",
        when(col("event_type") == "purchase", 1).otherwise(0).alias("n_purchases"),
    )
    spans = _deduplicate_by_time_bucket(events, gap).withColumns(
        {
            "start_ts": col("event_ts"),
            "end_ts": col("event_ts"),
            "entry": struct("event_ts", "event_id", "url"),
            "n_events": lit(1),
        }
    )
    aggregations = {"entry": F.min, "n_events": F.sum, "n_purchases": F.sum}
    return merge_spans(spans, "account_id", gap, aggregations, slot="slot").select(
        "account_id",
        "session_number",
        "start_ts",
        "end_ts",
        col("entry.url").alias("entry_url"),
        "n_events",
        "n_purchases",
    )


def _deduplicate_by_time_bucket(events: DataFrame, gap: timedelta) -> DataFrame:
    """Repartition by account and time bucket (``slot``) and deduplicate in the same shuffle."""
    keys = ["account_id", "slot"]
    bucketed = events.withColumn("slot", time_bucket_index(col("event_ts"), gap))
    partitioned = repartition_with_salt(bucketed, keys, "event_id")
    # The per-bucket aggregation needs this sort anyway; `distinct()` would also hold hash tables.
    dedup_columns = [*keys, *partitioned.drop(*keys).columns]
    return top_k(partitioned, dedup_columns, ["event_id"], 1, "_copy").select(
        bucketed.columns
    )
