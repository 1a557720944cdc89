"""Conversion metrics by search term."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, lit, nullif

from shopmill.operators.stacking import union_by_name
from shopmill.operators.temporal_joins import asof_join
from shopmill.plans.traffic.events import (
    SESSION_GAP,
    filter_by_type,
    read_events,
    extract_searches,
)
from shopmill.sources.scratch import materialize

OUTCOMES = {"n_viewed": "view", "n_carted": "cart", "n_purchased": "purchase"}


def search_conversion(
    spark: SparkSession, data_dir: str, span: timedelta = SESSION_GAP
) -> DataFrame:
    """Count, per search term, the searches that led to a view, to a cart and to a purchase.

    A frequent term with low conversion suggests a gap in the product catalog or search index. Each
    event is attributed to its device's latest search at or before it, within ``span``; ties are
    broken by the highest event id. Searches without a parseable term are grouped under a null term.
    """
    events = read_events(spark, data_dir, "device_id", "event_ts")
    searches = materialize(
        extract_searches(events).select("event_id", "device_id", "event_ts", "term")
    )
    actions = filter_by_type(events, *OUTCOMES.values()).select(
        "device_id", "event_ts", "event_type"
    )
    attributed_actions = (
        asof_join(actions, searches, ["device_id"], "event_ts", tie_breaker="event_id")
        .filter(col("match.event_ts") >= col("event_ts") - span)
        .select("match.event_id", "match.term", "event_type")
    )
    outcome_flags = [
        bool_or(col("event_type") == event_type).alias(name)
        for name, event_type in OUTCOMES.items()
    ]
    return (
        union_by_name(searches, attributed_actions)
        .groupBy("event_id", "term")
        .agg(*outcome_flags)
        .withColumn("term", nullif("term", lit("")))
        .groupBy("term")
        .agg(
            count("*").alias("n_searches"),
            *(count_if(name).alias(name) for name in OUTCOMES),
        )
        .withColumn("conversion", col("n_purchased") / col("n_searches"))
    )
