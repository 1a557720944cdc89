"""Clean the raw activity log into a validated table for downstream consumers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, to_date, when

from shopmill.functions.json_objects import (
    variant_to_int,
    parse_json_object,
    variant_to_string,
)
from shopmill.functions.text import folded
from shopmill.operators.skew import repartition_and_deduplicate
from shopmill.plans.traffic.events import EVENT_TYPES
from shopmill.sources.feeds import read_feed
from shopmill.sources.outputs import publish
from shopmill.sources.scratch import new_scratch_path
from shopmill.threads import run_concurrently

CLOCK_TOLERANCE = timedelta(minutes=5)


def activity_log_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, parse and deduplicate the raw event log, and quarantine invalid events.

    Writes the ``events`` table (valid events with all columns, partitioned by ``event_date``) and
    the ``quarantine`` table (invalid events exactly as received, with a rejection ``reason``).
    Returns each event's outcome and parsed fields. Late arrival and malformed ``props`` do not
    cause rejection.
    """
    output_dir = output_dir or new_scratch_path(spark, "activity_log_clean")
    raw_events = read_feed(spark, data_dir, "activity_log", exact=True)

    invalid_events = (
        raw_events.filter(_rejection_reason().isNotNull())
        .distinct()
        .withColumn("reason", _rejection_reason())
    )
    events, quarantined = run_concurrently(
        spark,
        lambda: _deduplicate_and_write_by_date(
            raw_events.filter(_rejection_reason().isNull()), f"{output_dir}/events"
        ),
        lambda: publish(invalid_events, f"{output_dir}/quarantine"),
    )

    fields = ["event_date", "event_type", "platform", "app_build"]
    return events.select("event_id", lit("ok").alias("outcome"), *fields).union(
        _with_parsed_fields(_with_event_date(quarantined)).select(
            "event_id", "reason", *fields
        )
    )


def _deduplicate_and_write_by_date(valid_events: DataFrame, path: str) -> DataFrame:
    """Deduplicate and repartition by date in a single shuffle and sort, then parse and write."""
    events = _with_parsed_fields(
        repartition_and_deduplicate(
            _with_event_date(valid_events), ["event_date"], "event_id"
        )
    )
    return publish(events, path, partition_by="event_date", rebalance=False)


def _with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", to_date("event_ts"))


def _rejection_reason() -> Column:
    """Return the first validation rule that a raw event fails, or null if it is valid."""
    return (
        when(isnull("event_ts"), "no_time")
        .when(col("event_ts") > col("received_ts") + CLOCK_TOLERANCE, "future_time")
        .when(
            isnull("event_type") | ~folded("event_type").isin(*EVENT_TYPES), "bad_type"
        )
        .when(isnull("device_id"), "no_device")
    )


def _with_parsed_fields(events: DataFrame) -> DataFrame:
    props = parse_json_object(
        col("props"), "platform variant, app struct<build variant>"
    )
    fields = {
        "event_type": folded("event_type"),
        "platform": variant_to_string(col("_props.platform")),
        "app_build": variant_to_int(col("_props.app.build")),
    }
    return events.withColumn("_props", props).withColumns(fields).drop("_props")
