"""Streaming aggregation of hourly event counts and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from shopmill.functions.timestamps import truncate_to_hour, truncate_to_month
from shopmill.operators.ledger import Ledger
from shopmill.operators.merge import apply_new_log_rows
from shopmill.plans.traffic.events import clean_events
from shopmill.sources.scratch import new_scratch_path
from shopmill.sources.streams import DEFAULT_BATCHES, FeedStream
from shopmill.sources.tables import Table

INPUT_COLUMNS = ("event_id", "received_ts", "event_ts", "event_type", "latency_ms")


class HourlyCounts:
    """Maintains ``hourly_counts``, storing the mean as a sum and count for incremental updates."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.seen = Ledger(spark, f"{output_dir}/seen_events", "event_id")
        self.counts = Table(
            spark, f"{output_dir}/hourly_counts", partition_by="event_month"
        )

    def apply(self, batch_df: DataFrame) -> None:
        events_df = clean_events(batch_df, "event_ts").withColumn(
            "hour_start", truncate_to_hour("event_ts")
        )
        self.seen.admit(events_df.drop("event_ts"))
        apply_new_log_rows(
            self.counts, self.seen, self._deltas, "n_events", ["n_measured", "total_ms"]
        )
        self.seen.compact()

    def result(self) -> DataFrame:
        mean_latency = try_divide("total_ms", "n_measured").alias("mean_latency_ms")
        return self.counts.read().select(
            "hour_start", "event_type", "n_events", mean_latency
        )

    @staticmethod
    def _deltas(events_df: DataFrame) -> DataFrame:
        valid_latency = when(col("latency_ms") >= 0, col("latency_ms"))
        return (
            events_df.groupBy("hour_start", "event_type")
            .agg(
                count("*").alias("n_events"),
                count(valid_latency).alias("n_measured"),
                F.sum(valid_latency).alias("total_ms"),
            )
            .withColumn("event_month", truncate_to_month("hour_start"))
        )


def stream_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally maintain hourly event counts and mean latency per event type.

    Late events count toward their event-time hour with no cutoff, and the current hour is included.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream_hourly_counts")
    counts = HourlyCounts(spark, output_dir)
    FeedStream(
        spark, data_dir, "activity_log", output_dir, n_batches, INPUT_COLUMNS
    ).consume(counts.apply)
    return counts.result()
