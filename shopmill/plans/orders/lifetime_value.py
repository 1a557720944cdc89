"""Customer lifetime value by cohort, an upper bound on acceptable acquisition cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    isnotnull,
    isnull,
    lit,
    months_between,
    to_date,
)

from shopmill.functions.money import CENT_AMOUNT_TYPE
from shopmill.functions.timestamps import truncate_to_month
from shopmill.plans.orders.totals import with_order_totals
from shopmill.sources.feeds import read_feed


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly and cumulative revenue in euros for each acquisition cohort.

    An account's cohort is the month of its first order; guest and undated orders are excluded.
    ``eur_per_buyer`` is cumulative revenue divided by cohort size. Orders without an exchange rate
    add no revenue and are counted in ``n_unconverted``. Each window partition has one row per
    calendar month.
    """
    orders = (
        read_feed(spark, data_dir, "shop_orders")
        .filter(isnotnull("account_id") & isnotnull("placed_ts"))
        .select(
            "order_id",
            "account_id",
            "currency",
            to_date("placed_ts").alias("order_date"),
        )
    )
    lines = read_feed(spark, data_dir, "order_lines")
    rates = read_feed(spark, data_dir, "fx_rates")
    monthly_spend = (
        with_order_totals(orders, lines, rates)
        .groupBy("account_id", truncate_to_month("order_date").alias("month"))
        .agg(
            F.sum("net_eur").alias("eur"),
            count_if(isnull("net_eur")).alias("n_unconverted"),
        )
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("account_id"))
        )
        .withColumn("months_later", months_between("month", "cohort_month").cast("int"))
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("months_later")
    return (
        monthly_spend.groupBy("cohort_month", "months_later")
        .agg(
            count("*").alias("n_buyers"),
            F.sum("n_unconverted").alias("n_unconverted"),
            coalesce(F.sum("eur"), lit(0)).cast(CENT_AMOUNT_TYPE).alias("revenue_eur"),
        )
        .withColumn("cohort_size", first("n_buyers").over(cumulative_window))
        .withColumn("total_eur", F.sum("revenue_eur").over(cumulative_window))
        .withColumn(
            "eur_per_buyer", col("total_eur").cast("double") / col("cohort_size")
        )
    )
