"""Daily revenue, updated incrementally as orders arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, to_date

from shopmill.functions.money import total_amount
from shopmill.functions.timestamps import timestamp_literal
from shopmill.operators.merge import accumulate
from shopmill.operators.ranges import id_range_filter
from shopmill.operators.skew import enrich
from shopmill.plans.orders.lines import compute_order_totals
from shopmill.sources.feeds import read_feed
from shopmill.sources.scratch import discarding_scratch, materialize, new_scratch_path
from shopmill.sources.streams import DEFAULT_BATCHES
from shopmill.sources.tables import Table


class DailyRevenue:
    """The ``daily_revenue`` table, partitioned by ``order_date``.

    The table's progress is a high-water mark on order arrival time. It is committed atomically with
    the data, so an interrupted run never double-counts or misses an order.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.table = Table(
            spark, f"{output_dir}/daily_revenue", partition_by="order_date"
        )

    @property
    def received_through(self) -> datetime | None:
        return self.table.progress and datetime.fromisoformat(self.table.progress)

    def is_pending(self) -> Column:
        """Return a predicate for orders received after the high-water mark."""
        if self.received_through is None:
            return lit(True)
        return col("received_ts") > timestamp_literal(self.received_through)

    def advance(self, orders: DataFrame, through: datetime) -> None:
        """Add pending orders received up to ``through``. ``orders`` must have a ``net`` column."""
        if self.received_through is not None and through <= self.received_through:
            return
        is_in_batch = self.is_pending() & (
            col("received_ts") <= timestamp_literal(through)
        )
        increments = _aggregate_daily_revenue(orders.filter(is_in_batch))
        accumulate(
            self.table,
            increments,
            "n_orders",
            ["n_late", "revenue"],
            through.isoformat(),
        )

    def restate_short_dates(self, orders: DataFrame, lines: DataFrame) -> None:
        """Recompute dates with orders that reached the feed after their batch was processed.

        These dates are found by comparing counts, which reads only two order columns and no lines.
        """
        expected_orders = orders.filter(~self.is_pending() & isnotnull("placed_ts"))
        expected_orders = expected_orders.withColumn("order_date", to_date("placed_ts"))
        _, stale_dates = self.table.stage(
            expected_orders.select("order_date", lit(1).alias("n"))
            .union(self.table.read().select("order_date", -col("n_orders")))
            .groupBy("order_date")
            .agg(F.sum("n").alias("n_missing"))
            .filter(col("n_missing") > 0)
        )
        if stale_dates:
            affected_orders = expected_orders.filter(
                col("order_date").cast("string").isin(stale_dates)
            )
            self.table.replace_partitions(
                _aggregate_daily_revenue(with_net_amount(affected_orders, lines)),
                stale_dates,
            )


def with_net_amount(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the ``net`` amount to ``orders``, filtering out other orders' lines before aggregating."""
    orders = materialize(
        orders.select("order_id", "placed_ts", "received_ts", "currency")
    )
    lines_in_range = lines.filter(id_range_filter(orders, "order_id"))
    matched_lines = enrich(
        lines_in_range, orders.select("order_id"), ["order_id"], "left_semi"
    )
    return orders.join(compute_order_totals(matched_lines), "order_id", "left")


def _aggregate_daily_revenue(orders: DataFrame) -> DataFrame:
    return (
        orders.filter(isnotnull("placed_ts"))
        .withColumn("order_date", to_date("placed_ts"))
        .groupBy("order_date", "currency")
        .agg(
            count("*").alias("n_orders"),
            count_if(to_date("received_ts") > col("order_date")).alias("n_late"),
            total_amount("net").alias("revenue"),
        )
    )


@discarding_scratch()
def daily_revenue_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally refresh revenue by order date and currency, restating dates with late orders.

    Orders received since the last run are processed in ``n_batches`` equal arrival-time intervals,
    and each batch rewrites only the partitions for its order dates. ``n_late`` counts the orders
    received after their order date. Updates and returns the ``daily_revenue`` table.
    """
    revenue = DailyRevenue(
        spark, output_dir or new_scratch_path(spark, "daily_revenue_refresh")
    )
    orders, lines = (
        read_feed(spark, data_dir, name) for name in ("shop_orders", "order_lines")
    )
    if revenue.table.exists:
        revenue.restate_short_dates(orders, lines)

    pending = orders.filter(revenue.is_pending())
    min_ts, max_ts = pending.agg(F.min("received_ts"), F.max("received_ts")).first()
    if max_ts is None:
        min_ts = max_ts = datetime.min
    pending = materialize(with_net_amount(pending, lines))
    for remaining_batches in reversed(range(n_batches)):
        revenue.advance(
            pending, through=max_ts - (max_ts - min_ts) * remaining_batches / n_batches
        )
    return revenue.table.read()
