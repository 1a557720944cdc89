"""Traffic metrics that trade a small error for lower cost where approximation helps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    to_date,
    when,
)

from shopmill.operators.skew import repartition_and_deduplicate
from shopmill.plans.traffic.events import read_events, extract_searches
from shopmill.sources.outputs import publish
from shopmill.sources.scratch import new_scratch_path

ACTIVE_WINDOW_DAYS = (1, 7, 28)
# 2**15 HyperLogLog registers: at most 32 KB per date, for a standard error below 0.6%.
DEVICE_SKETCH_BITS = 15

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# Bounds the rank error of an approximate quantile to 1/10,000 of the group's row count.
QUANTILE_ACCURACY = 10_000


def approx_active_devices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate active devices for each date and its trailing 7-day and 28-day windows.

    Writes the ``daily_sketches`` table, with one HyperLogLog sketch per date, and computes the
    estimates from that table alone. Use :func:`estimate_active_devices` for any other date range.
    """
    output_dir = output_dir or new_scratch_path(spark, "approx_active_devices")
    sketches = publish(
        read_events(spark, data_dir, "device_id", "event_ts")
        .groupBy(to_date("event_ts").alias("event_date"))
        .agg(hll_sketch_agg("device_id", DEVICE_SKETCH_BITS).alias("devices")),
        f"{output_dir}/daily_sketches",
    )
    day_offsets = explode(sequence(lit(0), lit(max(ACTIVE_WINDOW_DAYS) - 1)))
    window_sketches = {
        f"devices_{days}d": hll_union_agg(when(col("age") < days, col("devices")))
        for days in ACTIVE_WINDOW_DAYS
    }
    return (
        sketches.withColumn("age", day_offsets)
        .groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(
            F.min("age").alias("days_since_event"),
            *(
                hll_sketch_estimate(sketch).alias(name)
                for name, sketch in window_sketches.items()
            ),
        )
        .filter(col("days_since_event") == 0)
        .select("event_date", *window_sketches)
    )


def estimate_active_devices(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the number of devices active between two dates, inclusive."""
    sketches_in_range = daily_sketches.filter(
        col("event_date").between(start_date, end_date)
    )
    return sketches_in_range.select(
        hll_sketch_estimate(hll_union_agg("devices"))
    ).first()[0]


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per day and event type.

    Each estimate is an observed value; events without a measurement are excluded. Events are
    repartitioned by group so that each task builds only a few sketches instead of one per group.
    """
    probabilities = list(LATENCY_QUANTILES.values())
    latencies = (
        read_events(spark, data_dir, "event_ts")
        .filter(col("latency_ms") >= 0)
        .select(
            "event_id",
            to_date("event_ts").alias("event_date"),
            "event_type",
            "latency_ms",
        )
    )
    return (
        repartition_and_deduplicate(latencies, ["event_date", "event_type"], "event_id")
        .groupBy("event_date", "event_type")
        .agg(
            count("*").alias("n_events"),
            percentile_approx("latency_ms", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {name: col("quantiles")[i] for i, name in enumerate(LATENCY_QUANTILES)}
        )
        .drop("quantiles")
    )


def approx_frequent_searches(
    spark: SparkSession, data_dir: str, one_in: int = 200
) -> DataFrame:
    """Find the terms that make up at least ``1 / one_in`` of all searches (0.5% by default).

    Terms are lowercased and trimmed. The counts are actually exact: deduplication already shuffles
    every search, so a sketch would save little.
    """
    counts = (
        extract_searches(read_events(spark, data_dir, "props"))
        .select("event_id", "term")
        .distinct()
        .groupBy("term")
        .agg(count_if(col("term") != "").alias("n_searches"))
        .filter(col("n_searches") > 0)
    )
    with_total = counts.withColumn("n_total", counts.agg(F.sum("n_searches")).scalar())
    return with_total.filter(col("n_searches") * one_in >= col("n_total"))
