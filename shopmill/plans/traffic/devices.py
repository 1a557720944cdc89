"""Device activity profiles and crawler detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, to_date

from shopmill.plans.traffic.events import read_events


def device_profiles(
    spark: SparkSession,
    data_dir: str,
    crawler_days: int = 14,
    crawler_events: int = 100,
    crawler_peak: int = 500,
) -> DataFrame:
    """Summarize each device's activity and flag likely crawlers, which inflate traffic metrics.

    A crawler has no signed-in, cart or purchase events. It must also have either at least
    ``crawler_events`` events across ``crawler_days`` or more active days, or at least
    ``crawler_peak`` events on a single day. Events without a timestamp are excluded.
    """
    events = read_events(spark, data_dir, "device_id", "event_ts").select(
        "event_id",
        "device_id",
        to_date("event_ts").alias("event_date"),
        isnotnull("account_id").alias("is_signed_in"),
        col("event_type").isin("cart", "purchase").alias("is_shopping"),
    )
    is_browse_only = (col("n_signed_in") == 0) & (col("n_shopping") == 0)
    is_persistent = (col("active_days") >= crawler_days) & (
        col("n_events") >= crawler_events
    )
    is_high_volume = col("peak_daily_events") >= crawler_peak
    return (
        events.distinct()
        .groupBy("device_id", "event_date")
        .agg(
            count("*").alias("n_events"),
            count_if("is_signed_in").alias("n_signed_in"),
            count_if("is_shopping").alias("n_shopping"),
        )
        .groupBy("device_id")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            count("*").alias("active_days"),
            F.max("n_events").alias("peak_daily_events"),
            *(
                F.sum(name).alias(name)
                for name in ("n_events", "n_signed_in", "n_shopping")
            ),
        )
        .withColumn("is_crawler", is_browse_only & (is_persistent | is_high_volume))
    )
