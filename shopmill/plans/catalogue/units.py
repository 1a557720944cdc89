"""Units sold, by product, by tag and by category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    date_add,
    explode,
    isnotnull,
    lit,
    sequence,
    to_date,
    transform,
    when,
)

from shopmill.functions.text import folded
from shopmill.operators.hierarchy import subtree_totals
from shopmill.plans.orders.lines import filter_sales, join_sales_to_orders
from shopmill.sources.feeds import read_feed

CHANNELS = ("web", "app", "phone", "kiosk")


def daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total ``quantity`` per ``product_id`` and ``sale_date``, for days with sales."""
    orders = (
        read_feed(spark, data_dir, "shop_orders")
        .filter(isnotnull("placed_ts"))
        .select("order_id", to_date("placed_ts").alias("sale_date"))
    )
    return (
        join_sales_to_orders(read_feed(spark, data_dir, "order_lines"), orders)
        .groupBy("product_id", "sale_date")
        .agg(F.sum("quantity").alias("quantity"))
    )


def product_rolling_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily and seven-day rolling units for each product, filling in days without sales.

    Each daily total is exploded to that day and the following six, which both computes the rolling
    sum and creates the rows for days without sales.
    """
    return (
        daily_units(spark, data_dir)
        .withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy("product_id", date_add("sale_date", "age").alias("sale_date"))
        .agg(
            _sum_units_if(col("age") == 0).alias("units"),
            F.sum("quantity").alias("units_7d"),
        )
    )


def tag_units_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units sold per product tag, with one column for each order channel.

    Tags are lower-cased and trimmed before comparison, and tags without sales are included.
    A sale counts in full for each of its product's tags, so sales are summed per product first.
    """
    channel = when(col("channel").isin(*CHANNELS), col("channel")).otherwise("other")
    orders = read_feed(spark, data_dir, "shop_orders").select(
        "order_id", channel.alias("channel")
    )
    channel_filters = {
        f"{name}_units": col("channel") == name for name in (*CHANNELS, "other")
    }
    product_units = (
        join_sales_to_orders(read_feed(spark, data_dir, "order_lines"), orders)
        .groupBy("product_id")
        .agg(
            *(
                _sum_units_if(is_channel).alias(name)
                for name, is_channel in channel_filters.items()
            )
        )
    )
    return (
        read_feed(spark, data_dir, "products")
        .join(product_units, "product_id", "left")
        .fillna(0, list(channel_filters))
        .withColumn("tag", explode(array_distinct(transform("tags", folded))))
        .filter(col("tag") != "")
        .groupBy("tag")
        .agg(*(F.sum(name).alias(name) for name in channel_filters))
    )


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up category counts, product counts and units sold over a hierarchy of any depth.

    Each total covers a category and all its descendants. Categories in a cycle are descendants of
    each other, so they have the same totals. Products without a known category are excluded.
    """
    product_units = (
        filter_sales(read_feed(spark, data_dir, "order_lines"))
        .drop("order_id")
        .distinct()
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    direct_totals = (
        read_feed(spark, data_dir, "products")
        .join(product_units, "product_id", "left")
        .groupBy("category_id")
        .agg(count("*").alias("n_products"), F.sum("units").alias("units"))
    )
    nodes = (
        read_feed(spark, data_dir, "categories")
        .join(direct_totals, "category_id", "left")
        .fillna(0, ["n_products", "units"])
        .withColumn("n_categories", lit(1).cast("bigint"))
        .withColumnsRenamed({"category_id": "node", "parent_id": "parent"})
    )
    totals = subtree_totals(nodes, ["n_categories", "n_products", "units"])
    return totals.withColumnRenamed("node", "category_id")


def _sum_units_if(condition: Column) -> Column:
    return F.sum(when(condition, col("quantity")).otherwise(0))
