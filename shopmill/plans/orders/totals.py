"""The order fact table, with each order's net amount in its original currency and in euros."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, to_date, when

from shopmill.functions.money import EXACT_AMOUNT_TYPE, convert_currency
from shopmill.functions.timestamps import truncate_to_month
from shopmill.operators.skew import enrich
from shopmill.operators.temporal_joins import asof_join
from shopmill.plans.orders.lines import is_priced, compute_order_totals
from shopmill.sources.feeds import read_feed
from shopmill.sources.outputs import publish
from shopmill.sources.scratch import discarding_scratch, materialize, new_scratch_path
from shopmill.threads import run_concurrently


@discarding_scratch()
def order_totals_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum each order's lines and convert to euros at the rate effective on the order date.

    Writes the ``order_totals`` table, partitioned by ``order_month`` with undated orders in the
    null partition, and the ``quarantine`` table of rejected lines. Orders without valid lines total
    0, and orders without a known exchange rate have a null euro amount.
    """
    output_dir = output_dir or new_scratch_path(spark, "order_totals_build")
    lines = read_feed(spark, data_dir, "order_lines")
    rates = read_feed(spark, data_dir, "fx_rates")
    orders = read_feed(spark, data_dir, "shop_orders").select(
        "order_id",
        "currency",
        to_date("placed_ts").alias("order_date"),
        truncate_to_month("placed_ts").alias("order_month"),
        col("ship_to.country").alias("ship_country"),
    )
    totals, _ = run_concurrently(
        spark,
        lambda: publish(
            with_order_totals(orders, lines, rates),
            f"{output_dir}/order_totals",
            "order_month",
        ),
        lambda: publish(
            _find_rejected_lines(lines, orders), f"{output_dir}/quarantine"
        ),
    )
    return totals.select(
        "order_id", "n_lines", "net", "eur_rate", "net_eur", "ship_country"
    )


def with_order_totals(
    orders: DataFrame, lines: DataFrame, rates: DataFrame
) -> DataFrame:
    """Add ``n_lines``, ``net``, ``eur_rate`` and ``net_eur`` to orders with an ``order_date``."""
    eur_rate = when(col("currency") == "EUR", 1).otherwise(col("eur_rate"))
    return (
        enrich(
            orders,
            materialize(_get_effective_rates(orders, rates)),
            ["currency", "order_date"],
        )
        .join(compute_order_totals(lines), "order_id", "left")
        .withColumn("n_lines", coalesce("n_lines", lit(0)))
        .withColumn("net", coalesce("net", lit(0)).cast(EXACT_AMOUNT_TYPE))
        .withColumn("eur_rate", eur_rate.cast("decimal(10,6)"))
        .withColumn("net_eur", convert_currency(col("net"), col("eur_rate")))
    )


def _get_effective_rates(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each currency's latest published rate as of each order date, including corrections."""
    lookup_keys = materialize(
        orders.select("currency", "order_date").dropna().distinct()
    )
    valid_rates = rates.filter(isnotnull("eur_rate")).withColumnRenamed(
        "rate_date", "order_date"
    )
    matched = asof_join(
        lookup_keys, valid_rates, ["currency"], "order_date", tie_breaker="rate_id"
    )
    return matched.select("currency", "order_date", "match.eur_rate")


def _find_rejected_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return unpriced and orphan lines, anti-joining on IDs only to avoid shuffling valid lines."""
    unknown_order_ids = materialize(
        lines.select("order_id").distinct().join(orders, "order_id", "left_anti")
    )
    orphans = enrich(
        lines.filter(is_priced()).distinct(),
        unknown_order_ids,
        ["order_id"],
        "left_semi",
    )
    reason = (
        when(isnull("quantity"), "no_quantity")
        .when(isnull("unit_price"), "no_price")
        .otherwise("no_order")
    )
    return (
        lines.filter(~is_priced())
        .distinct()
        .unionByName(orphans)
        .withColumn("reason", reason)
    )
