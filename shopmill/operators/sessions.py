"""Sessionization based on an inactivity gap."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shopmill.functions.timestamps import time_bucket_index


def merge_spans(
    spans: DataFrame,
    key: str,
    gap: timedelta,
    measures: Mapping[str, Callable[[str], Column]],
    slot: str | None = None,
) -> DataFrame:
    """Merge each key's spans (``start_ts``, ``end_ts``) that are at most ``gap`` apart.

    A span is a single event or a previously computed session. The result has one row per session,
    with ``session_number`` starting at 1 in time order. ``measures`` maps additional columns to
    aggregate functions that can merge their own partial results, such as ``sum`` and ``min``.

    Spans that start in the same time bucket of width ``gap`` always share a session, so they are
    pre-aggregated. The window then processes one row per key and bucket, regardless of skew: at
    most 17,568 rows per year for a 30-minute gap. If the spans are already partitioned by key and
    bucket, pass the name of their :func:`time_bucket_index` column as ``slot`` to avoid a shuffle.
    """
    agg_exprs = [
        agg_fn(column).alias(column)
        for column, agg_fn in {"start_ts": F.min, "end_ts": F.max, **measures}.items()
    ]
    window = Window.partitionBy(key).orderBy("start_ts")
    session_expiry = (
        F.max("end_ts").over(window.rowsBetween(Window.unboundedPreceding, -1)) + gap
    )
    session_number = F.sum("_opens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.groupBy(
            key, slot or time_bucket_index(col("start_ts"), gap).alias("_slot")
        )
        .agg(*agg_exprs)
        .withColumn("_opens", when(col("start_ts") <= session_expiry, 0).otherwise(1))
        .withColumn("session_number", session_number)
        .groupBy(key, "session_number")
        .agg(*agg_exprs)
    )
