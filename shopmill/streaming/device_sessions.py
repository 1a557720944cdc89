"""Incremental device sessionization in which late events can extend or merge sessions."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    least,
    lit,
    to_date,
    unix_date,
)

from shopmill.operators.ledger import Ledger
from shopmill.operators.merge import net_deltas
from shopmill.operators.ranges import id_range_filter
from shopmill.operators.sessions import merge_spans
from shopmill.operators.stacking import union_by_name
from shopmill.plans.traffic.events import SESSION_GAP
from shopmill.session import overriding
from shopmill.sources.scratch import cached, new_scratch_path
from shopmill.sources.streams import DEFAULT_BATCHES, FeedStream
from shopmill.sources.tables import Table

INPUT_COLUMNS = ("event_id", "received_ts", "event_ts", "device_id")
SESSION_COLUMNS = ["device_id", "start_ts", "end_ts", "n_events"]
# Without this, AQE neither splits large partitions nor coalesces small ones in cached plans.
ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


class DeviceSessions:
    """Maintains ``sessions``, a changelog in which negative ``n_events`` retracts a session.

    New events are merged with stored sessions within the session gap; earlier events are never
    reread. The affected sessions are retracted and the merged ones appended, so a batch writes only
    its deltas. The table is partitioned by the range of ``days`` a session can cover, so an event
    touches only the partitions around its own date, regardless of device clock skew.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.seen = Ledger(spark, f"{output_dir}/seen_events", "event_id")
        self.sessions = Table(
            spark, f"{output_dir}/sessions", "days", sorted_by="device_id"
        )

    def apply(self, batch_df: DataFrame) -> None:
        valid_df = batch_df.filter(isnotnull("device_id") & isnotnull("event_ts"))
        with self._new_spans(valid_df) as spans_df, cached(
            _compute_merge_bounds(spans_df)
        ) as bounds_df:
            self.sessions.append(
                self._changes(spans_df, bounds_df), progress=self.seen.version
            )
        self.seen.compact()
        self.sessions.compact(_get_current_sessions)

    def result(self) -> DataFrame:
        return _get_current_sessions(self.sessions.read().select(SESSION_COLUMNS))

    @contextmanager
    def _new_spans(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Record a batch in the ledger and yield a span for each event not yet sessionized."""
        with ExitStack() as cache_stack:

            def cache_new_events(new_events_df: DataFrame) -> DataFrame:
                with overriding(new_events_df.sparkSession, ADAPTIVE_CACHE_SETTINGS):
                    return cache_stack.enter_context(cached(new_events_df))

            if self.seen.exists:
                # Empty unless a run was interrupted between the ledger and session writes.
                pending_df = self.seen.read_written_since(self.sessions.progress or 0)
                # The ledger scans the batch twice: first for arrival hours, then for event IDs.
                with cached(batch_df):
                    events_df = union_by_name(
                        pending_df, self.seen.admit(batch_df, cache_new_events)
                    )
            else:
                events_df = self.seen.admit(batch_df, cache_new_events)
            n_events = lit(1).cast("bigint")
            yield events_df.select("device_id", "event_ts", "event_ts", n_events).toDF(
                *SESSION_COLUMNS
            )

    def _changes(self, spans_df: DataFrame, bounds_df: DataFrame) -> DataFrame:
        affected_df = self._within_reach(spans_df, bounds_df)
        merged_df = merge_spans(
            spans_df.union(affected_df), "device_id", SESSION_GAP, {"n_events": F.sum}
        )
        retractions_df = affected_df.withColumn("n_events", -col("n_events"))
        # Sessions with the same end date share a partition, unless they span more than two dates.
        days = concat_ws(
            "_",
            least(_epoch_day("start_ts"), _epoch_day("end_ts") - 1),
            _epoch_day("end_ts"),
        )
        return _get_current_sessions(
            merged_df.select(SESSION_COLUMNS).union(retractions_df)
        ).withColumn("days", days)

    def _within_reach(self, spans_df: DataFrame, bounds_df: DataFrame) -> DataFrame:
        """Read the stored sessions within one session gap of each device's range of new spans."""
        if not self.sessions.exists:
            return spans_df.filter(lit(False))
        return _get_current_sessions(
            self.sessions.read(self._folders_near(spans_df))
            .filter(id_range_filter(bounds_df, "device_id"))
            .join(bounds_df, "device_id")
            .filter("end_ts >= reach_from AND start_ts <= reach_to")
            .select(SESSION_COLUMNS)
        )

    def _folders_near(self, spans_df: DataFrame) -> set[str]:
        """Return the partitions within one day of any new event.

        An event can merge with a session that ends the day before or starts the day after.
        """
        event_days = sorted(
            day
            for (day,) in spans_df.select(_epoch_day("start_ts")).distinct().collect()
        )

        def is_candidate_partition(partition: str) -> bool:
            first_day, last_day = map(int, partition.split("_"))
            return bisect_left(event_days, first_day - 1) < bisect_right(
                event_days, last_day + 1
            )

        return set(filter(is_candidate_partition, self.sessions.partitions))


def _compute_merge_bounds(spans_df: DataFrame) -> DataFrame:
    start = F.min("start_ts") - SESSION_GAP
    end = F.max("end_ts") + SESSION_GAP
    return spans_df.groupBy("device_id").agg(
        start.alias("reach_from"), end.alias("reach_to")
    )


def _epoch_day(timestamp_col: str) -> Column:
    return unix_date(to_date(timestamp_col))


def _get_current_sessions(log: DataFrame) -> DataFrame:
    return net_deltas(log, "n_events")


def stream_device_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally sessionize the event stream by device, using a 30-minute inactivity gap.

    Open sessions are included, and sessions extended or merged by a late event are replaced.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream_device_sessions")
    sessions = DeviceSessions(spark, output_dir)
    stream = FeedStream(
        spark, data_dir, "activity_log", output_dir, n_batches, INPUT_COLUMNS
    )
    stream.consume(sessions.apply)
    return sessions.result()
