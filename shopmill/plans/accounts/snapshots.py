"""Point-in-time snapshots of each account at the start of each month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    lit,
    to_date,
)

from shopmill.functions.timestamps import truncate_to_month
from shopmill.operators.ranking import get_latest_records
from shopmill.plans.accounts.changes import (
    VERSION_ORDER,
    snapshot_versions,
    update_versions,
)
from shopmill.sources.feeds import read_feed
from shopmill.sources.outputs import publish_partitions
from shopmill.sources.scratch import new_scratch_path

SNAPSHOT_KEY = ["snapshot_date", "account_id"]
LOOKBACK_DAYS = 28
COUNT_COLUMNS = ["n_orders", "n_events_28d", "active_days_28d", "n_products_28d"]


def account_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: date = date(2024, 2, 1),
    last_month: date = date(2024, 7, 1),
) -> DataFrame:
    """Snapshot each live account's segment, orders and recent activity as of each month's start.

    A snapshot includes only rows whose event time and arrival time both precede it, so late data
    never changes it and downstream reports are reproducible. Activity covers the previous 28 days.
    Overwrites the given months in the table ``snapshots``, partitioned by ``snapshot_date``, leaves
    other partitions unchanged, and returns the whole table.
    """
    output_dir = output_dir or new_scratch_path(spark, "account_snapshots")
    first_index, last_index = (
        12 * day.year + day.month - 1 for day in (first_month, last_month)
    )
    months = [
        date(n // 12, n % 12 + 1, 1).isoformat()
        for n in range(first_index, last_index + 1)
    ]
    snapshot_dates = explode(lit(months).cast("array<date>"))

    def read_as_of_snapshots(feed_name: str, event_time_col: str) -> DataFrame:
        df = read_feed(spark, data_dir, feed_name).withColumn(
            "snapshot_date", snapshot_dates
        )
        return df.filter(_is_known_at_snapshot(event_time_col))

    updates = update_versions(
        read_as_of_snapshots("account_updates", "changed_ts"),
        "segment",
        keys=SNAPSHOT_KEY,
    )
    accounts = snapshot_versions(read_feed(spark, data_dir, "accounts"), "segment")
    versions = accounts.withColumn("snapshot_date", snapshot_dates).unionByName(updates)
    orders = read_as_of_snapshots("shop_orders", "placed_ts").groupBy(SNAPSHOT_KEY)
    orders = orders.agg(
        count("*").alias("n_orders"), F.max("placed_ts").alias("last_order_ts")
    )
    snapshots = (
        get_latest_records(versions, SNAPSHOT_KEY, VERSION_ORDER)
        .filter("is_live")
        .select(*SNAPSHOT_KEY, "segment")
        .join(orders, SNAPSHOT_KEY, "left")
        .join(
            _aggregate_recent_activity(
                read_feed(spark, data_dir, "activity_log"), months
            ),
            SNAPSHOT_KEY,
            "left",
        )
        .fillna(0, COUNT_COLUMNS)
    )
    return publish_partitions(
        snapshots, f"{output_dir}/snapshots", "snapshot_date", months
    )


def _is_known_at_snapshot(event_time_col: str) -> Column:
    cutoff_ts = col("snapshot_date").cast("timestamp_ntz")
    return (col(event_time_col) < cutoff_ts) & (col("received_ts") < cutoff_ts)


def _aggregate_recent_activity(events: DataFrame, months: list[str]) -> DataFrame:
    """Aggregate each account's activity over the lookback window of each snapshot.

    No month is shorter than the window, so an event can only count towards the next snapshot.
    """
    return (
        events.withColumn("snapshot_date", add_months(truncate_to_month("event_ts"), 1))
        .filter(
            col("snapshot_date").cast("string").isin(months)
            & _is_known_at_snapshot("event_ts")
        )
        .filter(datediff("snapshot_date", "event_ts") <= LOOKBACK_DAYS)
        .groupBy(SNAPSHOT_KEY)
        .agg(
            count_distinct("event_id").alias("n_events_28d"),
            count_distinct(to_date("event_ts")).alias("active_days_28d"),
            count_distinct("product_id").alias("n_products_28d"),
        )
    )
