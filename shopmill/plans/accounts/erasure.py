"""Erase the personal data of deleted accounts from stored events and orders."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, regexp_replace, to_date, when

from shopmill.operators.skew import enrich
from shopmill.plans.accounts.changes import newest_versions, update_versions
from shopmill.sources.feeds import read_feed
from shopmill.sources.scratch import discarding_scratch, materialize, new_scratch_path
from shopmill.sources.tables import Table
from shopmill.threads import run_concurrently

ORDER_PII_COLUMNS = ("account_id", "ship_to", "note")


class IncompleteErasureError(RuntimeError):
    """Raised when files of a working copy still contain rows of deleted accounts."""

    def __init__(self, folders: list[str]) -> None:
        super().__init__(
            f"These folders still hold rows of deleted accounts: {', '.join(folders)}"
        )
        self.folders = folders


@discarding_scratch()
def deleted_account_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase deleted accounts from stored events and orders, and report what was erased for each.

    The first run writes working copies, the tables ``activity_log`` and ``shop_orders``; the input
    is never modified. In the copies, a deleted account's events are removed and the PII columns of
    its orders are set to null. Writes and returns the table ``report``.

    The report is committed first and rows are scrubbed before they are written to the copies, so a
    run can be interrupted at any point and restarted, and no erased row is ever written.

    For accounts deleted later, only the affected date partitions are rewritten. The job never
    deletes an earlier run's files. If any file of the copies still contains a deleted account, it
    raises ``IncompleteErasureError`` listing the superseded folders: remove those and rerun it.
    """
    output_dir = output_dir or new_scratch_path(spark, "deleted_account_erasure")
    deleted = materialize(
        find_deleted_accounts(read_feed(spark, data_dir, "account_updates"))
    )
    open_working_copy = partial(_WorkingCopy, data_dir, output_dir, deleted)
    events, orders = run_concurrently(
        spark,
        lambda: open_working_copy("activity_log"),
        lambda: open_working_copy("shop_orders"),
    )

    report = Table(spark, f"{output_dir}/report")
    _commit_erasure_report(
        report, deleted, events_removed=events.traces, orders_blanked=orders.traces
    )
    unerased_event_dirs, unerased_order_dirs = run_concurrently(
        spark,
        lambda: events.erase(_without_events),
        lambda: orders.erase(_anonymize_orders),
    )
    if unerased_event_dirs or unerased_order_dirs:
        raise IncompleteErasureError(unerased_event_dirs + unerased_order_dirs)
    return report.read()


def find_deleted_accounts(updates: DataFrame) -> DataFrame:
    """Return ``account_id`` and ``deleted_ts`` of the accounts whose latest update is a delete."""
    tombstones = newest_versions(update_versions(updates)).filter(~col("is_live"))
    return tombstones.select("account_id", col("changed_ts").alias("deleted_ts"))


class _WorkingCopy:
    """A feed's copy, possibly unwritten. ``traces`` counts rows per deleted account and date."""

    def __init__(
        self, data_dir: str, output_dir: str, deleted: DataFrame, feed_name: str
    ) -> None:
        spark = deleted.sparkSession
        self._deleted = deleted
        # Feeds are in arrival order, so partitioning them by arrival date needs no shuffle.
        self._table = Table(
            spark, f"{output_dir}/{feed_name}", "received_date", rebalance=False
        )
        self._rows = (
            self._table.read()
            if self._table.exists
            else read_feed(spark, data_dir, feed_name)
        )
        affected_rows = self._of_deleted(
            self._rows, to_date("received_ts").alias("received_date")
        )
        counts = affected_rows.groupBy("account_id", "received_date").agg(
            count("*").alias("n")
        )
        self.traces, self._affected = self._table.stage(counts)

    def erase(self, scrub: Callable[[DataFrame, DataFrame], DataFrame]) -> list[str]:
        """Write scrubbed rows. Return any current or superseded folders with deleted accounts."""
        table = self._table
        if self._affected or not table.exists:
            df = table.read(self._affected) if table.exists else self._rows
            scrubbed = scrub(_with_row_index(df), self._deleted).select(df.columns)
            output_df = scrubbed.withColumn("received_date", to_date("received_ts"))
            table.replace_partitions(output_df, self._affected)
        reader = table.spark.read.schema("account_id bigint").option(
            "recursiveFileLookup", True
        )
        folder = regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
        unerased_rows = self._of_deleted(reader.parquet(f"{table.path}/data"), folder)
        return sorted(
            folder for (folder,) in unerased_rows.select("folder").distinct().collect()
        )

    def _of_deleted(self, df: DataFrame, extra_col: Column) -> DataFrame:
        projected = _with_row_index(df).select("account_id", "_place", extra_col)
        return enrich(projected, self._deleted, ["account_id"], "left_semi")


def _with_row_index(df: DataFrame) -> DataFrame:
    """Add the file row index, so a salted join can spread duplicate rows, which must all count."""
    return df.withColumn("_place", col("_metadata.row_index"))


def _commit_erasure_report(
    report: Table, deleted: DataFrame, **counts_by_metric: DataFrame
) -> None:
    """Commit the row counts per deleted account, preserving counts of previously erased rows."""
    report_df = deleted
    for metric, daily_counts in counts_by_metric.items():
        counts = daily_counts.groupBy("account_id").agg(F.sum("n").alias(metric))
        if report.exists:
            counts = counts.union(report.read().select("account_id", metric))
            counts = counts.groupBy("account_id").agg(F.max(metric).alias(metric))
        report_df = report_df.join(counts, "account_id", "left")
    report.replace(report_df.fillna(0, list(counts_by_metric)))


def _without_events(events: DataFrame, deleted: DataFrame) -> DataFrame:
    return enrich(events, deleted, ["account_id"], "left_anti")


def _anonymize_orders(orders: DataFrame, deleted: DataFrame) -> DataFrame:
    masked_cols = {
        name: when(isnull("deleted_ts"), col(name)) for name in ORDER_PII_COLUMNS
    }
    return enrich(orders, deleted, ["account_id"]).withColumns(masked_cols)
