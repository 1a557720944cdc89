"""Market basket analysis of products that are frequently bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopmill.operators.baskets import frequent_pairs
from shopmill.operators.skew import enrich
from shopmill.plans.orders.lines import filter_sales
from shopmill.sources.feeds import read_feed
from shopmill.sources.scratch import materialize


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Find the pairs of products that are ordered together, with their support and lift.

    ``n_both``, ``n_a`` and ``n_b`` are order counts. ``lift`` is the ratio of observed
    co-occurrence to that expected by chance. Orders are included regardless of size.
    """
    sales = filter_sales(read_feed(spark, data_dir, "order_lines"))
    items = materialize(
        sales.select("order_id", "product_id").toDF("basket", "item").distinct()
    )
    n_baskets = items.select("basket").distinct().count()
    # A pair's support cannot exceed that of either product, so prune infrequent products first.
    support = materialize(
        items.groupBy("item").count().filter(col("count") >= min_orders)
    )
    frequent_items = enrich(items, support, ["item"], "left_semi")

    pairs = frequent_pairs(frequent_items, min_orders).toDF(
        "product_a", "product_b", "n_both"
    )
    for side in ("a", "b"):
        pairs = enrich(
            pairs, support.toDF(f"product_{side}", f"n_{side}"), [f"product_{side}"]
        )
    lift = (
        col("n_both").cast("double")
        * n_baskets
        / (col("n_a").cast("double") * col("n_b"))
    )
    return pairs.select(
        "product_a", "product_b", "n_both", "n_a", "n_b", lift.alias("lift")
    )
