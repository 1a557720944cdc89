"""Streaming detection of abandoned carts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    count,
    date_add,
    isnull,
    lit,
    to_date,
    transform,
    when,
)

from shopmill.operators.merge import net_deltas
from shopmill.operators.ranges import id_range_filter
from shopmill.operators.skew import find_hot_keys, salted_join
from shopmill.operators.temporal_joins import asof_join
from shopmill.plans.traffic.events import filter_by_type, clean_events
from shopmill.sources.scratch import materialize_with_metrics, new_scratch_path
from shopmill.sources.streams import DEFAULT_BATCHES, FeedStream
from shopmill.sources.tables import Table
from shopmill.threads import run_concurrently

CART_COLUMNS = ["event_id", "device_id", "product_id", "event_ts"]
INPUT_COLUMNS = (*CART_COLUMNS, "event_type")
DEVICE_PRODUCT_KEY = ["device_id", "product_id"]
PURCHASE_WINDOW = timedelta(hours=1)


class AbandonedCarts:
    """Maintain the ``abandoned_carts`` and ``purchases`` tables, partitioned by ``event_date``.

    ``abandoned_carts`` is a changelog: ``change`` is 1 to add a cart and -1 to retract it. All
    purchases are retained, since a cart may arrive long after its matching purchase. Each batch
    looks up only stored rows for its own devices and products, and writes only the changes.
    No deduplication ledger is needed: a duplicate of an abandoned cart merges with the existing
    row, and a duplicate of a purchased cart matches the purchase again.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        table_options = {"partition_by": "event_date", "sorted_by": "device_id"}
        self.purchases = Table(spark, f"{output_dir}/purchases", **table_options)
        self.abandoned = Table(spark, f"{output_dir}/abandoned_carts", **table_options)

    def apply(self, batch_df: DataFrame) -> None:
        events = clean_events(batch_df, "device_id", "product_id", "event_ts")
        events = (
            filter_by_type(events, "cart", "purchase").select(*INPUT_COLUMNS).distinct()
        )
        # A purchase shortly after midnight can match a cart from the previous day.
        lookback_ts = when(
            col("event_type") == "purchase", col("event_ts") - PURCHASE_WINDOW
        )
        cart_dates = array_union(
            collect_set("event_date"), collect_set(to_date(lookback_ts))
        )
        events, metrics = materialize_with_metrics(
            events.withColumn("event_date", to_date("event_ts")),
            n_events=count("*"),
            dates=cart_dates.cast("array<string>"),
            days_after=transform(
                cart_dates, lambda day: date_add(day, 1).cast("string")
            ),
        )
        dates = set(metrics["dates"])
        next_dates = set(metrics["days_after"])
        device_filter = id_range_filter(events, "device_id")
        batch_keys = events.select(DEVICE_PRODUCT_KEY).distinct()
        hot_keys = find_hot_keys(events, DEVICE_PRODUCT_KEY, metrics["n_events"])

        def read_matching_rows(
            table: Table, partitions: set[str], template_df: DataFrame
        ) -> DataFrame:
            if not table.exists:
                return template_df.filter(lit(False))
            return salted_join(
                table.read(partitions).filter(device_filter),
                batch_keys,
                DEVICE_PRODUCT_KEY,
                "left_semi",
                hot_keys,
            )

        carts = (
            filter_by_type(events, "cart")
            .drop("event_type")
            .withColumn("change", lit(1))
        )
        purchases = filter_by_type(events, "purchase").drop("event_type")
        existing_carts = _get_current_carts(
            read_matching_rows(self.abandoned, dates, carts)
        )
        existing_purchases = read_matching_rows(
            self.purchases, dates | next_dates, purchases
        )
        unpurchased_carts = _filter_unpurchased_carts(
            carts.unionByName(existing_carts), purchases.unionByName(existing_purchases)
        )
        changes = _get_current_carts(
            unpurchased_carts.unionByName(existing_carts.withColumn("change", lit(-1)))
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.purchases.append(
                purchases.join(existing_purchases, "event_id", "left_anti")
            ),
            lambda: self.abandoned.append(changes),
        )
        self.purchases.compact()
        self.abandoned.compact(_get_current_carts)

    def result(self) -> DataFrame:
        return _get_current_carts(self.abandoned.read()).select(CART_COLUMNS)


def _get_current_carts(log: DataFrame) -> DataFrame:
    return net_deltas(log, "change")


def _filter_unpurchased_carts(carts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return carts with no matching purchase within ``PURCHASE_WINDOW`` after the cart event."""
    joined_df = asof_join(
        carts.withColumn("moment", col("event_ts") + PURCHASE_WINDOW),
        purchases.select(
            "device_id", "product_id", "event_id", col("event_ts").alias("moment")
        ),
        ["device_id", "product_id"],
        "moment",
        tie_breaker="event_id",
    )
    is_abandoned = isnull("match") | (col("match.moment") < col("event_ts"))
    return joined_df.filter(is_abandoned).select(carts.columns)


def stream_abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally find carts whose product was not purchased on the same device within an hour.

    The window is measured in event time, so a purchase matches its cart regardless of arrival time.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream_abandoned_carts")
    job = AbandonedCarts(spark, output_dir)
    FeedStream(
        spark, data_dir, "activity_log", output_dir, n_batches, INPUT_COLUMNS
    ).consume(job.apply)
    return job.result()
