"""Revenue by point-in-time customer segment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull

from shopmill.functions.money import total_amount
from shopmill.functions.timestamps import truncate_to_month, timestamp_literal
from shopmill.operators.temporal_joins import asof_join
from shopmill.plans.accounts.changes import snapshot_versions, update_versions
from shopmill.plans.orders.lines import compute_order_totals
from shopmill.sources.feeds import read_feed


def revenue_by_segment_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue by each account's segment at order time.

    Orders from guests, or from accounts that were unknown or deleted at the time, have a null
    segment. Currencies are not converted.
    """
    orders = (
        read_feed(spark, data_dir, "shop_orders")
        .filter(isnotnull("placed_ts"))
        .select("order_id", "account_id", "currency", col("placed_ts").alias("moment"))
    )
    segment_history = (
        snapshot_versions(read_feed(spark, data_dir, "accounts"), "segment")
        .unionByName(
            update_versions(read_feed(spark, data_dir, "account_updates"), "segment")
        )
        .withColumn("moment", coalesce("changed_ts", timestamp_literal(datetime.min)))
        .select("account_id", "moment", "update_id", "segment")
    )
    return (
        asof_join(
            orders, segment_history, ["account_id"], "moment", tie_breaker="update_id"
        )
        .join(
            compute_order_totals(read_feed(spark, data_dir, "order_lines")),
            "order_id",
            "left",
        )
        .groupBy(
            truncate_to_month("moment").alias("order_month"),
            "match.segment",
            "currency",
        )
        .agg(count("*").alias("n_orders"), total_amount("net").alias("revenue"))
    )
