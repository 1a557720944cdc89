"""Monthly buyer acquisition, retention, reactivation and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    struct,
    when,
)

from shopmill.functions.timestamps import truncate_to_month
from shopmill.sources.feeds import read_feed


def monthly_buyer_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed buyers for each month.

    Retained buyers also ordered in the previous month; returning buyers last ordered before that.
    Lapsed buyers ordered in the previous month but not in this one. Each window partition has one
    row per calendar month, regardless of how many orders the account places.
    """
    month = col("order_month")
    account_window = Window.partitionBy("account_id").orderBy(month)
    buyer_status = (
        when(isnull("previous"), "new")
        .when(col("previous") == add_months(month, -1), "retained")
        .otherwise("returning")
    )
    next_month = add_months(month, 1)
    lapsed_status = when(~next_month.eqNullSafe(col("next")), "lapsed")
    movements = array(
        struct(month, buyer_status.alias("kind")),
        struct(next_month.alias("order_month"), lapsed_status.alias("kind")),
    )
    status_counts = [
        count_if(col("kind") == status).alias(f"n_{status}")
        for status in ("new", "retained", "returning", "lapsed")
    ]
    return (
        read_feed(spark, data_dir, "shop_orders")
        .filter(isnotnull("account_id") & isnotnull("placed_ts"))
        .select("account_id", truncate_to_month("placed_ts").alias("order_month"))
        .distinct()
        .withColumn("previous", lag(month).over(account_window))
        .withColumn("next", lead(month).over(account_window))
        .select(inline(movements))
        .groupBy(month)
        .agg(count_if(col("kind") != "lapsed").alias("n_buyers"), *status_counts)
        .filter(col("n_buyers") > 0)
    )
