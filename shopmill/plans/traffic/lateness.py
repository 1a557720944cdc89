"""Lateness metrics for out-of-order events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from shopmill.operators.timeline import Timeline
from shopmill.sources.feeds import read_feed

LATENESS_THRESHOLD_MINUTES = (1, 10, 60, 24 * 60, 7 * 24 * 60)


def arrival_lateness_profile(
    spark: SparkSession,
    data_dir: str,
    wait_minutes: Sequence[int] = LATENESS_THRESHOLD_MINUTES,
) -> DataFrame:
    """Report how many late events a streaming job would drop at each watermark delay.

    As with a watermark, an event's lag is measured against the maximum event time received before
    it. Events timestamped after they were received (clock skew) are excluded.
    """
    events = (
        read_feed(spark, data_dir, "activity_log")
        .filter(col("event_ts") <= col("received_ts"))
        .select("received_ts", "event_ts", "event_id")
    )
    # Order simultaneous arrivals by event time so that they do not make each other appear late.
    arrivals = Timeline(events, keys=[], order=["received_ts", "event_ts", "event_id"])
    with_max_event_ts = arrivals.before(events, "front", F.max, col("event_ts"))

    lag = col("front") - col("event_ts")
    threshold_stats = [
        struct(
            lit(minutes).alias("wait_minutes"),
            count("*").alias("n_events"),
            count_if(lag > timedelta(minutes=minutes)).alias("n_too_late"),
        )
        for minutes in wait_minutes
    ]
    return (
        with_max_event_ts.agg(array(threshold_stats).alias("waits"))
        .select(inline("waits"))
        .withColumn("late_share", try_divide("n_too_late", "n_events"))
    )
