"""Compact and cluster the event log so that a lookup by device reads few files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, xxhash64

from shopmill.operators.timeline import Timeline
from shopmill.sources.feeds import read_feed
from shopmill.sources.outputs import publish
from shopmill.sources.scratch import discarding_scratch, materialize, new_scratch_path

SORT_COLUMNS = ["device_id", "event_id"]
MIN_FILE_ROWS = 1_000
MAX_FILE_ROWS = 5_000_000
USUAL_FILES = 16


class CompactionMismatch(RuntimeError):
    """Raised when the row count or checksum of the compacted files differs from the source log."""


@discarding_scratch()
def activity_log_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_rows: int = 0,
) -> DataFrame:
    """Compact the event log into evenly sized files sorted by device and event id, and index them.

    Each file holds about ``file_rows`` rows and at most twice that, regardless of device skew. The
    default is 1/16 of the log, clamped between 1,000 and 5,000,000 rows. Null device ids sort first
    and duplicates are preserved. Writes the ``events`` table, validates its row count and checksum
    against the input, then writes the ``index`` table: each file's name, row count and key range.
    """
    output_dir = output_dir or new_scratch_path(spark, "activity_log_compaction")
    raw_events = read_feed(spark, data_dir, "activity_log")
    expected = _checksum(raw_events)
    default_file_rows = min(
        max(math.ceil(expected.n_rows / USUAL_FILES), MIN_FILE_ROWS), MAX_FILE_ROWS
    )
    file_rows = file_rows or default_file_rows

    # The source file row index lets a range boundary split even the duplicates of a single event.
    partitioned = raw_events.withColumn(
        "_place", col("_metadata.row_index")
    ).repartitionByRange(
        max(1, math.ceil(expected.n_rows / file_rows)), *SORT_COLUMNS, "_place"
    )
    sorted_events = partitioned.drop("_place").sortWithinPartitions(SORT_COLUMNS)
    events = publish(
        sorted_events, f"{output_dir}/events", max_rows_per_file=2 * file_rows
    )
    if (actual := _checksum(events)) != expected:
        raise CompactionMismatch(
            f"{output_dir}/events has {actual}, but the log has {expected}."
        )
    return publish(_build_file_index(events), f"{output_dir}/index").drop("file_name")


def _checksum(df: DataFrame) -> Row:
    """Return the row count and an order-independent checksum of all values, including duplicates."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(38,0)")
    return df.agg(count("*").alias("n_rows"), F.sum(row_hash).alias("checksum")).first()


def _build_file_index(events: DataFrame) -> DataFrame:
    sort_key = struct(*SORT_COLUMNS)
    file_stats = materialize(
        events.groupBy("_metadata.file_name").agg(
            count("*").alias("n_rows"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )
    file_order = Timeline(file_stats, [], ["first", "last", "file_name"])
    return file_order.before(file_stats, "n_before", F.sum, lit(1)).select(
        (coalesce("n_before", lit(0)) + 1).cast("int").alias("file_number"),
        "n_rows",
        *(
            col(bound)[name].alias(f"{bound}_{name}")
            for bound in ("first", "last")
            for name in SORT_COLUMNS
        ),
        "file_name",
    )
