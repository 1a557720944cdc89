"""Audit the raw feeds for duplicates, missing values and referential integrity violations."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from shopmill.operators.skew import enrich, find_hot_keys, salted_join
from shopmill.operators.stacking import union_by_name
from shopmill.sources.feeds import read_feed
from shopmill.sources.outputs import publish
from shopmill.sources.scratch import new_scratch_path


class FeedAudit(NamedTuple):
    """The data quality rules for one feed.

    ``records`` has one row per ID, with its row count in the feed (``copies``) and any other
    columns the rules need. Each rule evaluates to the number of those rows that fail it.
    """

    feed: DataFrame
    id_column: str
    records: DataFrame
    rules: Mapping[str, Column]

    def failures(self) -> DataFrame:
        """Return one row per rule and failing ID, computed in a single pass over the records."""
        failure_counts = [
            n_failed.cast("bigint").alias(name) for name, n_failed in self.rules.items()
        ]
        return (
            self.records.select(col(self.id_column).alias("failed_id"), *failure_counts)
            .unpivot("failed_id", list(self.rules), "rule_name", "n_failed")
            .filter(col("n_failed") > 0)
        )

    def sizes(self) -> DataFrame:
        """Return the feed's row count once for each rule."""
        rule_names = explode(lit(list(self.rules))).alias("rule_name")
        return self.feed.agg(count("*").alias("n_rows")).select(rule_names, "n_rows")


def data_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the raw feeds for duplicates, missing values and referential integrity violations.

    Writes and returns the ``report`` table, which has a row for every rule even if nothing fails.
    Also writes the ``failing_ids`` table, partitioned by ``rule_name``. Counts include duplicates.
    """
    output_dir = output_dir or new_scratch_path(spark, "data_quality_audit")
    audits = [
        build_audit(spark, data_dir)
        for build_audit in (_build_event_audit, _build_order_audit, _build_line_audit)
    ]
    failures = union_by_name(*(audit.failures() for audit in audits))
    failures = publish(failures, f"{output_dir}/failing_ids", partition_by="rule_name")
    report = (
        union_by_name(failures, *(audit.sizes() for audit in audits))
        .groupBy("rule_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            coalesce(F.sum("n_failed"), lit(0)).alias("n_failed"),
        )
        .withColumn("failed_share", try_divide("n_failed", "n_rows"))
    )
    return publish(report, f"{output_dir}/report")


def _build_event_audit(spark: SparkSession, data_dir: str) -> FeedAudit:
    activity_log = read_feed(spark, data_dir, "activity_log")
    events = _deduplicate_with_counts(
        activity_log.select("event_id", "event_ts", "product_id")
    )
    product_keys = _build_key_lookup(
        read_feed(spark, data_dir, "products"), "product_id"
    )
    rules = {
        "event_repeated": col("copies") - 1,
        "event_no_time": _failure_count_when(isnull("event_ts")),
        "event_unknown_product": _failure_count_when(_is_orphan_key("product_id")),
    }
    return FeedAudit(
        activity_log, "event_id", enrich(events, product_keys, ["product_id"]), rules
    )


def _build_order_audit(spark: SparkSession, data_dir: str) -> FeedAudit:
    orders = read_feed(spark, data_dir, "shop_orders")
    account_keys = _build_key_lookup(
        read_feed(spark, data_dir, "accounts"), "account_id"
    ).union(
        _build_key_lookup(read_feed(spark, data_dir, "account_updates"), "account_id")
    )
    line_order_keys = _build_key_lookup(
        read_feed(spark, data_dir, "order_lines"), "order_id"
    )
    records = orders.select(
        "order_id", "account_id", "placed_ts", lit(1).alias("copies")
    )
    records = salted_join(records, account_keys.distinct(), ["account_id"])
    records = records.join(line_order_keys.distinct(), "order_id", "left")
    rules = {
        "order_no_time": _failure_count_when(isnull("placed_ts")),
        "order_unknown_account": _failure_count_when(_is_orphan_key("account_id")),
        "order_no_lines": _failure_count_when(_is_orphan_key("order_id")),
    }
    return FeedAudit(orders, "order_id", records, rules)


def _build_line_audit(spark: SparkSession, data_dir: str) -> FeedAudit:
    lines = read_feed(spark, data_dir, "order_lines")
    order_keys = _build_key_lookup(
        read_feed(spark, data_dir, "shop_orders"), "order_id"
    )
    records = _deduplicate_with_counts(
        lines.select("line_id", "order_id", "quantity", "unit_price")
    )
    records = salted_join(
        records, order_keys, ["order_id"], hot=find_hot_keys(lines, ["order_id"])
    )
    rules = {
        "line_repeated": col("copies") - 1,
        "line_unknown_order": _failure_count_when(_is_orphan_key("order_id")),
        "line_bad_quantity": _failure_count_when(
            isnull("quantity") | (col("quantity") < 1)
        ),
        "line_bad_price": _failure_count_when(
            isnull("unit_price") | (col("unit_price") < 0)
        ),
    }
    return FeedAudit(lines, "line_id", records, rules)


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(df.columns).agg(count("*").alias("copies"))


def _failure_count_when(condition: Column) -> Column:
    return when(condition, col("copies"))


def _build_key_lookup(df: DataFrame, key: str) -> DataFrame:
    """Select the join key and a match flag that :func:`_is_orphan_key` checks after a left join."""
    return df.select(key, lit(True).alias(f"{key}_is_known"))


def _is_orphan_key(key: str) -> Column:
    return isnotnull(key) & isnull(f"{key}_is_known")
