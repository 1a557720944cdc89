"""Read a feed as a Structured Streaming file source."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shopmill.sources.feeds import SCHEMAS, declared_schema, feed_path, read_feed
from shopmill.sources.files import FileSystem
from shopmill.sources.scratch import discarding_scratch

INTERVAL_SETTING = "spark.shopmill.streamInterval"
DEFAULT_BATCHES = 3
# Limits how much a failed batch must reprocess when catching up on a large backlog.
MAX_FILES_PER_BATCH = 10_000
MAX_ROWS_PER_LANDED_FILE = 250_000
# By default, Spark skips files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"


class SourceChanged(RuntimeError):
    """Raised when a job resumes with a source that does not match its checkpoint."""


class FeedStream:
    """Expose a feed's unprocessed files as the streaming DataFrame ``rows``.

    The checkpoint is stored in ``output_dir``, so each run resumes where the last one ended or
    failed. A full backlog is processed in about ``n_batches`` micro-batches. The stream then
    stops, unless the session's :data:`INTERVAL_SETTING` sets a trigger interval.

    Pass only the required ``columns``: Spark cannot push column pruning through ``foreachBatch``.

    A folder is streamed in place, and files may be added or removed. A file cannot span batches,
    so a single-file feed is first split into smaller files under ``output_dir``. Resuming with a
    different folder or a modified file raises :class:`SourceChanged`, because new records cannot
    be identified.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        feed_name: str,
        output_dir: str,
        n_batches: int = DEFAULT_BATCHES,
        columns: Sequence[str] | None = None,
    ) -> None:
        columns = list(columns or SCHEMAS[feed_name])
        feed_df = read_feed(spark, data_dir, feed_name).select(columns)
        source_path = feed_path(data_dir, feed_name)
        n_files = len(feed_df.inputFiles())
        self._checkpoint = _resolve_checkpoint_path(
            spark, source_path, f"{output_dir}/checkpoints"
        )
        if not FileSystem(spark, source_path).is_folder(source_path):
            source_path, n_files = _split_into_landing_files(
                feed_df, f"{self._checkpoint}/landing", n_batches
            )
        if interval := spark.conf.get(INTERVAL_SETTING, None):
            self._trigger = {"processingTime": interval}
            files_per_batch = MAX_FILES_PER_BATCH
        else:
            self._trigger = {"availableNow": True}
            files_per_batch = math.ceil(n_files / n_batches)
        self.rows = (
            spark.readStream.schema(declared_schema(feed_name))
            .option("maxFilesPerTrigger", min(files_per_batch, MAX_FILES_PER_BATCH))
            .option("maxFileAge", UNLIMITED_FILE_AGE)
            .parquet(source_path)
            .select(columns)
        )

    def consume(
        self,
        apply_batch: Callable[[DataFrame], None],
        derived_df: DataFrame | None = None,
    ) -> None:
        """Call ``apply_batch`` on each micro-batch of ``rows``, or of ``derived_df`` if given.

        The query runs in update mode, so each batch contains only new or changed rows. Failed
        batches are replayed, so ``apply_batch`` must be idempotent.
        """

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with discarding_scratch():
                apply_batch(batch_df)

        query = (
            (self.rows if derived_df is None else derived_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**self._trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _resolve_checkpoint_path(
    spark: SparkSession, source_path: str, checkpoint_root: str
) -> str:
    """Return the checkpoint path for the source, raising if one exists for a different source."""
    fs = FileSystem(spark, source_path)
    source_id = fs.full_name(source_path) + (
        "" if fs.is_folder(source_path) else fs.stamp(source_path)
    )
    source_hash = hashlib.sha256(source_id.encode()).hexdigest()[:16]
    if set(FileSystem(spark, checkpoint_root).names(checkpoint_root)) - {source_hash}:
        raise SourceChanged(
            f"{source_path} is not the feed that {checkpoint_root} was made for. Deliver a growing feed as"
            " new files in one folder, or start again with a new output folder."
        )
    return f"{checkpoint_root}/{source_hash}"


def _split_into_landing_files(
    feed_df: DataFrame, landing_dir: str, n_batches: int
) -> tuple[str, int]:
    """Split the feed into evenly sized files unless already done; return their folder and count."""
    fs = FileSystem(feed_df.sparkSession, landing_dir)
    n_attempts = len(fs.names(landing_dir))
    attempt_dir = f"{landing_dir}/attempt-{n_attempts}"
    if not fs.exists(f"{attempt_dir}/_SUCCESS"):
        attempt_dir = f"{landing_dir}/attempt-{n_attempts + 1}"
        rows_per_file = min(
            math.ceil(feed_df.count() / n_batches), MAX_ROWS_PER_LANDED_FILE
        )
        feed_df.write.option("maxRecordsPerFile", rows_per_file).parquet(attempt_dir)
        # Preserve feed order: file names follow it, but the stream reads the oldest files first.
        fs.date_in_name_order(attempt_dir)
    return attempt_dir, sum(name.endswith(".parquet") for name in fs.names(attempt_dir))
