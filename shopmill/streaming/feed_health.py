"""Event feed health metrics for detecting outages, volume spikes, delays and clock skew."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from shopmill.functions.timestamps import truncate_to_hour, truncate_to_month
from shopmill.operators.merge import upsert
from shopmill.plans.traffic.cleaning import CLOCK_TOLERANCE
from shopmill.session import clone_session
from shopmill.sources.scratch import new_scratch_path
from shopmill.sources.streams import DEFAULT_BATCHES, FeedStream
from shopmill.sources.tables import Table

INPUT_COLUMNS = ("received_ts", "event_ts")
LATENESS_THRESHOLD = timedelta(hours=1)
# Spark keeps a state store per shuffle partition, and a few are enough for one row per hour.
STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain event volume and lateness metrics per arrival hour in the ``feed_health`` table.

    Duplicate deliveries are counted because the metrics describe the feed itself. Running totals
    are held in Spark's streaming state, which is small enough not to need a watermark.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream_feed_health")
    health_table = Table(
        spark, f"{output_dir}/feed_health", partition_by="arrival_month"
    )
    session = clone_session(spark, STATE_SETTINGS)
    stream = FeedStream(
        session, data_dir, "activity_log", output_dir, n_batches, INPUT_COLUMNS
    )
    # Hourly totals only increase, so the row with the most deliveries is the latest.
    upsert_batch = partial(
        upsert, health_table, keys=["arrival_hour"], order=["n_deliveries"]
    )
    stream.consume(upsert_batch, _aggregate_by_arrival_hour(stream.rows))
    return health_table.read().drop("arrival_month")


def _aggregate_by_arrival_hour(deliveries_df: DataFrame) -> DataFrame:
    delay = col("received_ts") - col("event_ts")
    return (
        deliveries_df.groupBy(truncate_to_hour("received_ts").alias("arrival_hour"))
        .agg(
            count("*").alias("n_deliveries"),
            count_if(isnull("event_ts")).alias("n_no_time"),
            count_if(delay < -CLOCK_TOLERANCE).alias("n_future_time"),
            count_if(delay > LATENESS_THRESHOLD).alias("n_late"),
            F.max(delay).cast("bigint").alias("max_delay_seconds"),
        )
        .withColumn("arrival_month", truncate_to_month("arrival_hour"))
    )
