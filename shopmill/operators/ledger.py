"""Exactly-once ingestion from an at-least-once source, however late the duplicates arrive.

A watermark would drop late rows, and a streaming ``dropDuplicates`` without one keeps every id in
executor state indefinitely. A ledger persists the ids in a table instead. Duplicates share the
original's ``received_ts``, so a batch is only compared with stored rows received in the same hours.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, to_date

from shopmill.functions.timestamps import time_bucket_index, timestamp_literal
from shopmill.operators.ranges import range_filter
from shopmill.sources.tables import Table

HOUR = timedelta(hours=1)


class Ledger(Table):
    """An append-only table with one row per ``key``, partitioned by ``received_date``."""

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        super().__init__(spark, path, partition_by="received_date", rebalance=False)
        self.key = key

    def admit(
        self,
        batch: DataFrame,
        persist_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Deduplicate the batch, then append and return the new rows. Replays add nothing.

        ``persist_fn`` is applied after the final shuffle. Callers that reuse the result can cache
        it there to avoid recomputing it or reading it back from storage.
        """
        new_rows = batch.withColumn("received_date", to_date("received_ts"))
        new_rows = new_rows.dropDuplicates([self.key])
        if self.exists:
            new_rows = new_rows.join(
                self.received_with(batch).select(self.key), self.key, "left_anti"
            )
        new_rows = persist_fn(_partition_by_date(new_rows))
        self.append(new_rows)
        return new_rows

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        super().compact(lambda df: _partition_by_date(transform(df)))

    def received_with(self, batch: DataFrame) -> DataFrame:
        """Read the stored rows that were received in the same hour as any row in the batch."""
        received_ts = col("received_ts")
        dates, hours = batch.agg(
            collect_set(to_date(received_ts).cast("string")),
            collect_set(time_bucket_index(received_ts, HOUR)),
        ).first()
        hour_ranges = ((hour, hour + 1) for hour in hours)
        return self.read(set(dates)).filter(
            range_filter("received_ts", hour_ranges, _hour_start)
        )


def _partition_by_date(df: DataFrame) -> DataFrame:
    """Rebalance by date, so a small partition goes to one task and a large one is split."""
    return df.hint("rebalance", "received_date")


def _hour_start(number: int) -> Column:
    return timestamp_literal(datetime.min) + lit(number * HOUR)
