"""Normalise the account snapshot and its change feed to a common schema of account versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from shopmill.operators.ranking import get_latest_records

KNOWN_OPS = ("insert", "update", "delete")
# Sort key that orders an account's versions from oldest to latest.
VERSION_ORDER = ["changed_ts", "update_id"]


def has_known_op() -> Column:
    return col("op").isin(*KNOWN_OPS)


def update_versions(
    updates: DataFrame, *attributes: str, keys: Sequence[str] = ("account_id",)
) -> DataFrame:
    """Convert valid updates to versions; a delete becomes a tombstone with ``is_live`` false."""
    is_live = col("op") != "delete"
    return updates.filter(has_known_op()).select(
        *keys,
        *VERSION_ORDER,
        is_live.alias("is_live"),
        *(when(is_live, col(name)).alias(name) for name in attributes),
    )


def snapshot_versions(accounts: DataFrame, *attributes: str) -> DataFrame:
    """Convert the snapshot to versions with a null timestamp, which sort before every update."""
    return accounts.select(
        "account_id",
        lit(None).cast("timestamp_ntz").alias("changed_ts"),
        lit(None).cast("bigint").alias("update_id"),
        lit(True).alias("is_live"),
        *attributes,
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each account."""
    return get_latest_records(versions, ["account_id"], VERSION_ORDER)
