"""Streaming event ingestion with deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmill.operators.ledger import Ledger
from shopmill.sources.scratch import new_scratch_path
from shopmill.sources.streams import DEFAULT_BATCHES, FeedStream


class UniqueEvents:
    """Maintains the ``events`` table, deduplicated by ``event_id`` with all columns unchanged."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.events = Ledger(spark, f"{output_dir}/events", "event_id")

    def apply(self, batch_df: DataFrame) -> None:
        self.events.admit(batch_df)
        self.events.compact()

    def result(self) -> DataFrame:
        return self.events.read().select(
            "event_id",
            "event_ts",
            "received_ts",
            "account_id",
            "device_id",
            "event_type",
        )


def stream_event_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Ingest an at-least-once event stream into a table that holds each event exactly once."""
    output_dir = output_dir or new_scratch_path(spark, "stream_event_dedup")
    events = UniqueEvents(spark, output_dir)
    FeedStream(spark, data_dir, "activity_log", output_dir, n_batches).consume(
        events.apply
    )
    return events.result()
