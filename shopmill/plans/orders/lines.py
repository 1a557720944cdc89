"""Order line amounts and sales filters shared by all jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from shopmill.functions.money import total_amount
from shopmill.operators.skew import find_hot_keys, salted_join


def is_priced() -> Column:
    """Return a predicate for lines with a non-null quantity and unit price."""
    return isnotnull("quantity") & isnotnull("unit_price")


def compute_order_totals(lines: DataFrame) -> DataFrame:
    """Return ``n_lines`` and the exact ``net`` amount of each order's deduplicated, priced lines.

    Corrections, which have a zero or negative quantity, are included like any other line.
    """
    discount = coalesce("discount", lit(0).cast("decimal(3,2)"))
    line_amount = col("quantity") * col("unit_price") * (1 - discount)
    return (
        lines.filter(is_priced())
        .select("line_id", "order_id", "quantity", "unit_price", "discount")
        .distinct()
        .groupBy("order_id")
        .agg(count("*").alias("n_lines"), total_amount(line_amount).alias("net"))
    )


def filter_sales(lines: DataFrame) -> DataFrame:
    """Return the lines with a product and a positive quantity, without deduplicating."""
    sales = lines.filter(isnotnull("product_id") & (col("quantity") > 0))
    return sales.select("line_id", "order_id", "product_id", "quantity")


def join_sales_to_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Deduplicate the sales lines and inner join them to ``orders``."""
    sales = filter_sales(lines)
    return salted_join(
        sales.distinct(),
        orders,
        ["order_id"],
        "inner",
        find_hot_keys(sales, ["order_id"]),
    )
