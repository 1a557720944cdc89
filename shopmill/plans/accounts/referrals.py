"""Resolve referral chains to their root accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from shopmill.operators.hierarchy import find_roots
from shopmill.sources.feeds import read_feed


def referral_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root of each account's referral chain, and flag cycles.

    An account whose referrer is null or unknown is its own root. An account that is part of a cycle
    (including a self-referral) or leads into one has no root.
    """
    accounts = read_feed(spark, data_dir, "accounts").select(
        "account_id", "referred_by"
    )
    return find_roots(accounts.toDF("node", "parent")).select(
        col("node").alias("account_id"),
        col("root").alias("root_id"),
        col("hops").alias("n_hops"),
        isnull("root").alias("is_looped"),
    )
