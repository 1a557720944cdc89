"""Identify accounts that probably belong to the same person or household."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, min_by, struct

from shopmill.functions.text import folded
from shopmill.operators.components import connected_components
from shopmill.operators.skew import salted_join
from shopmill.plans.traffic.events import read_events
from shopmill.sources.feeds import read_feed
from shopmill.sources.scratch import materialize


def duplicate_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that share an email address, and mark the oldest as the canonical account.

    Addresses are lower-cased and trimmed before comparison. Groups are aggregated and joined back,
    so that a placeholder address shared by millions of accounts does not overload a single task.
    """
    accounts = (
        read_feed(spark, data_dir, "accounts")
        .withColumn("email_key", folded("email"))
        .filter(col("email_key") != "")
    )
    oldest_account_id = min_by("account_id", struct("created_ts", "account_id"))
    groups = (
        accounts.groupBy("email_key")
        .agg(count("*").alias("group_size"), oldest_account_id.alias("keeper_id"))
        .filter(col("group_size") > 1)
    )
    members = salted_join(
        accounts.select("account_id", "email_key"), groups, ["email_key"], "inner"
    )
    return members.select("account_id", "email_key", "group_size", "keeper_id")


def linked_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are transitively connected through shared devices.

    ``cluster_id`` is the cluster's smallest account id. Each account of a device is linked only to
    that device's smallest account id, which gives the same components as linking every pair.
    """
    events = read_events(spark, data_dir, "account_id", "device_id")
    account_devices = materialize(events.select("account_id", "device_id").distinct())
    devices = account_devices.groupBy("device_id").agg(
        F.min("account_id").alias("first_account")
    )
    edges = materialize(
        salted_join(account_devices, devices, ["device_id"]).drop("device_id")
    )
    components = connected_components(edges, "account_id", "first_account")

    # Attribute each device to its smallest account id, so it is counted only once.
    members = materialize(
        edges.groupBy("account_id")
        .agg(count_if(col("account_id") == col("first_account")).alias("own_devices"))
        .join(components.toDF("account_id", "cluster_id"), "account_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "account_id"))
    )
    clusters = members.groupBy("cluster_id").agg(
        count("*").alias("n_accounts"), F.sum("own_devices").alias("n_devices")
    )
    return salted_join(members, clusters, ["cluster_id"]).select(
        "account_id", "cluster_id", "n_accounts", "n_devices"
    )
