"""Maintain the current state of every account by upserting from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shopmill.operators.ledger import Ledger
from shopmill.plans.accounts.changes import (
    has_known_op,
    newest_versions,
    snapshot_versions,
    update_versions,
)
from shopmill.sources.feeds import read_feed
from shopmill.sources.scratch import new_scratch_path
from shopmill.sources.streams import DEFAULT_BATCHES, FeedStream
from shopmill.sources.tables import Table
from shopmill.threads import run_concurrently

ATTRIBUTES = ("email", "country", "segment")


class CurrentAccounts:
    """Manages the merge-on-read ``accounts`` table and the ``quarantine`` of invalid updates.

    A batch appends one row per changed account, regardless of table size, and reads use each
    account's latest row. Older rows are dropped when the table is compacted, every 24 batches.

    Deleted accounts remain in the table as tombstones with no personal data. This prevents an older
    update from restoring an account when it arrives after the delete.
    """

    def __init__(self, snapshot: DataFrame, output_dir: str) -> None:
        spark = snapshot.sparkSession
        self.accounts = Table(spark, f"{output_dir}/accounts")
        self.quarantine = Ledger(spark, f"{output_dir}/quarantine", "update_id")
        if not self.accounts.exists:
            self.accounts.append(snapshot_versions(snapshot, *ATTRIBUTES))

    def apply(self, updates: DataFrame) -> None:
        """Merge a batch of updates. Batches may overlap, be replayed or arrive out of order."""
        invalid_updates = updates.filter(~has_known_op()).withColumn(
            "reason", lit("unknown_op")
        )
        run_concurrently(
            updates.sparkSession,
            lambda: self.accounts.append(
                newest_versions(update_versions(updates, *ATTRIBUTES))
            ),
            lambda: self.quarantine.admit(invalid_updates),
        )
        self.accounts.compact(newest_versions)
        self.quarantine.compact()

    def result(self) -> DataFrame:
        live_accounts = newest_versions(self.accounts.read()).filter("is_live")
        return live_accounts.select("account_id", *ATTRIBUTES, "changed_ts")


def account_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge the out-of-order change feed into the snapshot, and return the current accounts.

    The latest update by event time takes precedence, regardless of arrival order. ``changed_ts`` is
    null for accounts with no valid updates.
    """
    output_dir = output_dir or new_scratch_path(spark, "account_upsert")
    accounts = CurrentAccounts(read_feed(spark, data_dir, "accounts"), output_dir)
    FeedStream(spark, data_dir, "account_updates", output_dir, n_batches).consume(
        accounts.apply
    )
    return accounts.result()
