"""Account history as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from shopmill.operators.ranking import get_latest_records
from shopmill.operators.timeline import Timeline
from shopmill.plans.accounts.changes import snapshot_versions, update_versions
from shopmill.sources.feeds import read_feed
from shopmill.sources.outputs import publish
from shopmill.sources.scratch import discarding_scratch, new_scratch_path

TRACKED_COLUMNS = ("country", "segment")


@discarding_scratch()
def account_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the history of each account's country and segment as validity periods.

    A period runs from ``valid_from`` (inclusive; null if it predates the feed) to ``valid_to``
    (exclusive; null if current). Updates that change neither column do not start a period, and no
    period covers the time an account is deleted. Writes and returns the table ``history``.
    """
    output_dir = output_dir or new_scratch_path(spark, "account_history")
    versions = snapshot_versions(
        read_feed(spark, data_dir, "accounts"), *TRACKED_COLUMNS
    ).unionByName(
        update_versions(read_feed(spark, data_dir, "account_updates"), *TRACKED_COLUMNS)
    )
    timeline = Timeline(versions, ["account_id"], ["changed_ts"])

    effective_versions = get_latest_records(
        versions, ["account_id", "changed_ts"], ["update_id"]
    ).select(
        "account_id", "changed_ts", struct("is_live", *TRACKED_COLUMNS).alias("state")
    )
    state_changes = (
        timeline.previous(effective_versions, "previous", ["state"])
        .filter(~col("state").eqNullSafe(col("previous.state")))
        .drop("previous")
    )
    periods = (
        timeline.after(state_changes, "valid_to", F.min, col("changed_ts"))
        .filter("state.is_live")
        .select(
            "account_id", col("changed_ts").alias("valid_from"), "valid_to", "state.*"
        )
        .drop("is_live")
    )
    return publish(periods, f"{output_dir}/history")
