"""Reconcile settled payments against order totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from shopmill.functions.money import round_to_cents
from shopmill.operators.ranking import get_latest_records
from shopmill.operators.stacking import union_by_name
from shopmill.plans.orders.lines import compute_order_totals
from shopmill.plans.payments.settlements import parse_lines
from shopmill.sources.feeds import read_feed
from shopmill.sources.outputs import publish
from shopmill.sources.scratch import new_scratch_path


def payment_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare order totals with the provider's settled amounts and report every discrepancy.

    ``due`` sums all orders of a split checkout and is rounded to cents once. ``paid`` sums the
    latest record of each transaction, including instalments and reversals. Writes and returns the
    ``reconciliation`` table. Rows that are not ``matched`` are also written to ``exceptions``,
    partitioned by ``status``.
    """
    output_dir = output_dir or new_scratch_path(spark, "payment_reconciliation")
    settlements = parse_lines(read_feed(spark, data_dir, "settlement_lines"))
    settlements = settlements.select("txn_ref", "row_id", "payment_ref", "amount")
    amounts_paid = get_latest_records(settlements, ["txn_ref"], ["row_id"]).select(
        "payment_ref", "amount"
    )
    amounts_due = (
        read_feed(spark, data_dir, "shop_orders")
        .join(
            compute_order_totals(read_feed(spark, data_dir, "order_lines")),
            "order_id",
            "left",
        )
        .select("payment_ref", coalesce("net", lit(0)).alias("net"))
    )
    status = (
        when(isnull("due"), "no_order")
        .when(isnull("paid"), "unpaid")
        .when(col("paid") < col("due"), "underpaid")
        .when(col("paid") > col("due"), "overpaid")
        .otherwise("matched")
    )
    # Aggregating the union once avoids two aggregations and a full outer join.
    # Invalid lines have null fields, so they are filtered out along with orders with no payment_ref.
    balances = publish(
        union_by_name(amounts_due, amounts_paid)
        .filter(isnotnull("payment_ref"))
        .groupBy("payment_ref")
        .agg(
            round_to_cents(F.sum("net")).alias("due"),
            round_to_cents(F.sum("amount")).alias("paid"),
        )
        .withColumn("status", status),
        f"{output_dir}/reconciliation",
    )
    exceptions = balances.filter(col("status") != "matched")
    publish(exceptions, f"{output_dir}/exceptions", partition_by="status")
    return balances
