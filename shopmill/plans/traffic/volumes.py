"""Traffic volume over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, window

from shopmill.plans.traffic.events import read_events


def sliding_event_counts(
    spark: SparkSession,
    data_dir: str,
    length: str = "1 hour",
    slide: str = "30 minutes",
) -> DataFrame:
    """Count events per type in sliding windows (by default 1 hour long, every 30 minutes).

    Null, empty and unknown event types are kept as is, since a rise in them is worth monitoring.
    """
    return (
        read_events(spark, data_dir, "event_ts")
        .select("event_id", "event_ts", "event_type")
        .distinct()
        .groupBy(window("event_ts", length, slide), "event_type")
        .agg(count("*").alias("n_events"))
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "event_type",
            "n_events",
        )
    )
