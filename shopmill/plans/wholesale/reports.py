"""Revenue, volume and customer reports for the wholesale business."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, year

from shopmill.functions.money import CENT_AMOUNT_TYPE, total_amount, two_places
from shopmill.operators.ranking import top_k
from shopmill.sources.feeds import read_feed


def revenue_by_region_nation_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discounted revenue and line item count per region, nation and order year.

    Line items are excluded if their price or discount is not a valid number, or if any foreign key
    on the join path to the region has no match. Revenue is pre-aggregated before joining, so very
    large orders and customers are reduced to a few rows and do not skew the joins.
    """

    def aggregate_by(df: DataFrame, *keys: Column | str) -> DataFrame:
        revenue = total_amount("revenue")
        n_lines = F.sum("n_lines")
        return df.groupBy(*keys).agg(revenue.alias("revenue"), n_lines.alias("n_lines"))

    def join_table(
        df: DataFrame, foreign_key: str, table: str, primary_key: str
    ) -> DataFrame:
        return df.join(
            read_feed(spark, data_dir, table), col(foreign_key) == col(primary_key)
        )

    price = two_places(col("l_extendedprice"))
    discount = two_places(col("l_discount"))
    per_order = (
        read_feed(spark, data_dir, "lineitem")
        .select("l_orderkey", (price * (1 - discount)).alias("amount"))
        .groupBy("l_orderkey")
        .agg(F.sum("amount").alias("revenue"), count("amount").alias("n_lines"))
        .filter(col("n_lines") > 0)
    )
    per_customer = aggregate_by(
        join_table(per_order, "l_orderkey", "orders", "o_orderkey"),
        "o_custkey",
        year("o_orderdate").alias("order_year"),
    )
    per_nation = aggregate_by(
        join_table(per_customer, "o_custkey", "customer", "c_custkey"),
        "c_nationkey",
        "order_year",
    )
    enriched = join_table(per_nation, "c_nationkey", "nation", "n_nationkey")
    enriched = join_table(enriched, "n_regionkey", "region", "r_regionkey")
    return aggregate_by(enriched, "r_name", "n_name", "order_year")


def line_status_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items and sum quantities by return flag and line status, with all subtotals.

    ``all_flags`` and ``all_statuses`` distinguish subtotals from nulls in the data. The cube runs
    on pre-aggregated groups, so each line item is aggregated once instead of four times.
    """
    pre_aggregated = (
        read_feed(spark, data_dir, "lineitem")
        .groupBy("l_returnflag", "l_linestatus")
        .agg(
            count("*").alias("n"),
            F.sum(two_places(col("l_quantity"))).alias("quantity"),
        )
    )
    return pre_aggregated.cube("l_returnflag", "l_linestatus").agg(
        (grouping("l_returnflag") == 1).alias("all_flags"),
        (grouping("l_linestatus") == 1).alias("all_statuses"),
        F.sum("n").alias("n_lines"),
        F.sum("quantity").cast(CENT_AMOUNT_TYPE).alias("total_quantity"),
    )


def top_customers_per_nation(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Return the top ``k`` customers by account balance in each nation.

    Ties are broken by the lowest customer key. Null and NaN balances are excluded.
    """
    balance = col("c_acctbal")
    customers = read_feed(spark, data_dir, "customer").filter(
        balance.isNotNull() & ~balance.isNaN()
    )
    return (
        top_k(
            customers, ["c_nationkey"], [balance.desc(), "c_custkey"], k, "balance_rank"
        )
        .join(
            read_feed(spark, data_dir, "nation"),
            col("c_nationkey") == col("n_nationkey"),
        )
        .select(
            "n_nationkey", "n_name", "balance_rank", "c_custkey", "c_name", "c_acctbal"
        )
    )


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the wholesale orders that have no line items."""
    line_order_keys = (
        read_feed(spark, data_dir, "lineitem").select("l_orderkey").distinct()
    )
    return (
        read_feed(spark, data_dir, "orders")
        .join(line_order_keys, col("o_orderkey") == col("l_orderkey"), "left_anti")
        .select("o_orderkey", "o_custkey", "o_orderstatus", "o_orderdate")
    )
