"""Anomaly detection for hourly traffic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    lit,
    make_dt_interval,
    sequence,
    size,
    sort_array,
    sqrt,
    transform,
    when,
)

from shopmill.functions.timestamps import truncate_to_hour
from shopmill.plans.traffic.events import EVENT_TYPES, filter_by_type, read_events
from shopmill.sources.scratch import materialize

HISTORY_DAYS = 28
# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
MAD_SCALE_FACTOR = 1.4826


def traffic_anomalies(
    spark: SparkSession, data_dir: str, min_score: int = 5
) -> DataFrame:
    """Detect hours in which an event type's count is unusually high or low for the time of day.

    Each hour is compared with the same hour on the previous 28 days; hours without events count as
    0. ``baseline`` is their median and ``spread`` their MAD, so both are robust to an outlier day.
    The score is a robust z-score, with the standard deviation floored at both ``sqrt(baseline)``
    (Poisson noise) and 1. Events timestamped after they were received are excluded.
    """
    events = filter_by_type(read_events(spark, data_dir), *EVENT_TYPES).filter(
        "event_ts <= received_ts"
    )
    events = events.select(
        "event_id", "event_type", truncate_to_hour("event_ts").alias("hour")
    )
    hourly = events.distinct().groupBy("event_type", "hour")
    counts = materialize(hourly.agg(count("*").alias("n")))
    first_hour, last_hour = (
        counts.agg(agg_fn("hour")).scalar() for agg_fn in (F.min, F.max)
    )

    # Hours with no events and no history score 0, so only generate hours that a count contributes to.
    age, event_count = col("age"), col("n")
    past_counts = collect_list(when(age > 0, event_count))
    hourly_history = (
        counts.withColumn("age", explode(sequence(lit(0), lit(HISTORY_DAYS))))
        .groupBy(
            (col("hour") + make_dt_interval(age)).alias("hour_start"), "event_type"
        )
        .agg(
            F.sum(when(age == 0, event_count).otherwise(0)).alias("n_events"),
            concat(
                past_counts, array_repeat(lit(0), HISTORY_DAYS - size(past_counts))
            ).alias("history"),
        )
        .filter(
            col("hour_start").between(
                first_hour + timedelta(days=HISTORY_DAYS), last_hour
            )
        )
    )
    baseline = col("baseline")
    stddev = greatest(MAD_SCALE_FACTOR * col("spread"), sqrt(baseline), lit(1))
    return (
        hourly_history.withColumn("baseline", _median(col("history")))
        .withColumn(
            "spread", _median(transform("history", lambda x: F.abs(x - baseline)))
        )
        .withColumn("score", (col("n_events") - baseline) / stddev)
        .filter(F.abs("score") > min_score)
        .drop("history")
    )


def _median(history: Column) -> Column:
    middle_values = F.slice(sort_array(history), HISTORY_DAYS // 2, 2)
    return aggregate(middle_values, lit(0.0), lambda acc, x: acc + x / 2)
