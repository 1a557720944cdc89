"""Streaming counts of live accounts per country and segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from shopmill.operators.merge import apply_new_log_rows
from shopmill.operators.ranges import id_range_filter
from shopmill.plans.accounts.changes import (
    VERSION_ORDER,
    newest_versions,
    snapshot_versions,
    update_versions,
)
from shopmill.sources.feeds import read_feed
from shopmill.sources.scratch import new_scratch_path
from shopmill.sources.streams import DEFAULT_BATCHES, FeedStream
from shopmill.sources.tables import Table

GROUP_COLUMNS = ("country", "segment")
INPUT_COLUMNS = ("account_id", "op", *VERSION_ORDER, *GROUP_COLUMNS)


class AccountCounts:
    """Maintain the ``account_counts`` table from the ``versions`` changelog.

    A version is appended only if it is newer than the account's current one, which is stored in
    ``replaces``. Each changelog row therefore moves one account between groups, and write volume
    scales with the changes rather than the total number of accounts. The changelog is sorted by
    account, so a batch reads only the Parquet pages near its own account ids. Compaction keeps
    one row per account.
    """

    def __init__(self, snapshot: DataFrame, output_dir: str) -> None:
        spark = snapshot.sparkSession
        self.versions = Table(spark, f"{output_dir}/versions", sorted_by="account_id")
        self.counts = Table(spark, f"{output_dir}/account_counts")
        if not self.versions.exists:
            initial_df = snapshot_versions(snapshot, *GROUP_COLUMNS)
            self.versions.append(
                initial_df.withColumn("replaces", lit(None).cast(initial_df.schema))
            )
        if not self.counts.exists:
            apply_new_log_rows(self.counts, self.versions, self._deltas, "n_accounts")

    def apply(self, updates: DataFrame) -> None:
        incoming_df = newest_versions(update_versions(updates, *GROUP_COLUMNS))
        existing_df = self.logged_near(updates).join(
            incoming_df, "account_id", "left_semi"
        )
        current_df = newest_versions(existing_df).select(
            "account_id", struct("*").alias("replaces")
        )
        is_newer = struct(*VERSION_ORDER) > struct(
            *(f"replaces.{c}" for c in VERSION_ORDER)
        )
        self.versions.append(
            incoming_df.join(current_df, "account_id", "left").filter(is_newer)
        )
        apply_new_log_rows(self.counts, self.versions, self._deltas, "n_accounts")
        self.versions.compact(self._cut_back)

    def logged_near(self, updates: DataFrame) -> DataFrame:
        """Read stored versions in the updated id ranges, which may include a few other accounts."""
        return (
            self.versions.read()
            .drop("replaces")
            .filter(id_range_filter(updates, "account_id"))
        )

    def result(self) -> DataFrame:
        return self.counts.read()

    @staticmethod
    def _cut_back(changelog: DataFrame) -> DataFrame:
        """Keep each account's latest version, with ``replaces`` set to itself for a zero delta."""
        return newest_versions(changelog.drop("replaces")).withColumn(
            "replaces", struct("*")
        )

    @staticmethod
    def _deltas(versions: DataFrame) -> DataFrame:
        increments = versions.filter("is_live").select(
            *GROUP_COLUMNS, lit(1).alias("n_accounts")
        )
        decrements = (
            versions.select("replaces.*")
            .filter("is_live")
            .select(*GROUP_COLUMNS, lit(-1))
        )
        return increments.union(decrements)


def stream_account_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update live account counts per country and segment from the CDC stream.

    Accounts can change groups, be deleted and be reinserted. Groups that become empty are dropped.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream_account_counts")
    job = AccountCounts(read_feed(spark, data_dir, "accounts"), output_dir)
    stream = FeedStream(
        spark, data_dir, "account_updates", output_dir, n_batches, INPUT_COLUMNS
    )
    stream.consume(job.apply)
    return job.result()
