"""Versioned Parquet tables with atomic commits, for incremental jobs.

Spark writes every change to a new folder. A small commit file then lists the folders that make up
the table, so an interrupted job leaves the previous version intact::

    <table>/data/write=00000002-5f1c9a3e/order_date=2024-03-15/part-....parquet
    <table>/commits/00000002.json

A table supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.types import StructType

from shopmill.sources.files import FileSystem
from shopmill.sources.scratch import materialize_with_metrics

WRITE_ID_COLUMN = "write"
# Spark's folder name for null or empty partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_FOLDERS_PER_PARTITION = 24
# Parquet page row limit for sorted tables. A scan reads this many rows per key lookup.
ROWS_PER_SORTED_PAGE = 1_000

logger = logging.getLogger(__name__)


class DataFolder(NamedTuple):
    """A folder of Parquet files, with the version that added it and its partition value."""

    path: str
    version: int
    partition: str | None


class StagedData(NamedTuple):
    """Materialized rows and their target table partitions."""

    rows: DataFrame
    partitions: set[str | None]


class Table:
    """A table snapshot taken at open time, plus any changes committed through this instance.

    ``progress`` is any JSON value that the writer commits together with the data, typically its
    input offset. Partitions are identified by their string value, such as ``"2024-03-15"``.

    ``rebalance`` shuffles rows before writing, so that a small partition gets one file and a large
    one is split across tasks. Disable it if each task holds rows for only a few partitions.
    Rows are sorted by ``sorted_by`` on write to enable data skipping for filters on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        rebalance: bool = True,
        sorted_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.rebalance = rebalance
        self.sorted_by = sorted_by
        self.progress: Any = None
        self.folders: list[DataFolder] = []
        self._schema: dict[str, Any] = {}
        self._files = FileSystem(spark, path)
        self.version = self._last_version()
        if self.exists:
            commit = json.loads(self._files.read_text(self._commit_path(self.version)))
            self.partition_by = commit["partition_by"]
            self.progress = commit["progress"]
            self.folders = [DataFolder(*folder) for folder in commit["folders"]]
            self._schema = commit["schema"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def partitions(self) -> set[str | None]:
        """The values of all non-empty partitions."""
        return {folder.partition for folder in self.folders}

    def stage(self, df: DataFrame) -> StagedData:
        """Materialize ``df`` and collect its partition values in the same pass."""
        partition_expr = coalesce(col(self.partition_by).cast("string"), lit(""))
        staged_df, metrics = materialize_with_metrics(
            df, names=collect_set(partition_expr)
        )
        return StagedData(staged_df, {value or None for value in metrics["names"]})

    def read(self, partitions: Collection[str | None] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        selected = self.partitions if partitions is None else partitions
        return self._read(
            [folder for folder in self.folders if folder.partition in selected]
        )

    def read_written_since(self, version: int) -> DataFrame:
        """Read the rows in the current snapshot that were written after ``version``."""
        return self._read(
            [folder for folder in self.folders if folder.version > version]
        )

    def append(self, df: DataFrame, progress: Any = None) -> None:
        """Append ``df`` to the table."""
        self._commit(df, self.folders, progress)

    def replace(self, df: DataFrame, progress: Any = None) -> None:
        """Overwrite the whole table with ``df``."""
        self._commit(df, [], progress)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str | None], progress: Any = None
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving other partitions' files untouched."""
        retained_folders = [
            folder for folder in self.folders if folder.partition not in partitions
        ]
        self._commit(df, retained_folders, progress)

    def compact(
        self, reduce_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact each partition that exceeds the folder limit, applying ``reduce_fn`` to its rows.

        Compacted rows are tagged with the pre-compaction version, so incremental consumers of
        :meth:`read_written_since` must be caught up first, and will not receive them again.
        """
        folder_counts = Counter(folder.partition for folder in self.folders)
        if fragmented := {
            partition
            for partition, n in folder_counts.items()
            if n > MAX_FOLDERS_PER_PARTITION
        }:
            retained_folders = [
                folder for folder in self.folders if folder.partition not in fragmented
            ]
            self._commit(
                reduce_fn(self.read(fragmented)), retained_folders, None, is_news=False
            )

    def stale_folders(self) -> list[str]:
        """List unreferenced data folders left by replaced versions and interrupted writes."""
        active_paths = {folder.path for folder in self.folders}
        write_dirs = self._files.names(f"{self.path}/data")
        all_paths = [
            path
            for write_dir in write_dirs
            for path in self._leaves(write_dir) or [write_dir]
        ]
        return [
            f"{self.path}/data/{path}" for path in all_paths if path not in active_paths
        ]

    def _last_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list every commit.
        """

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:08d}.json"

    def _leaves(self, write_dir: str) -> dict[str, str | None]:
        """Map each leaf folder produced by a write to its partition value."""
        if self.partition_by is None:
            return {write_dir: None}
        prefix = f"{self.partition_by}="
        names = self._files.names(f"{self.path}/data/{write_dir}")
        partition_values = [
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        ]
        return {
            f"{write_dir}/{prefix}{value}": (
                None if value == NULL_PARTITION else unquote(value)
            )
            for value in partition_values
        }

    def _read(self, folders: list[DataFolder]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}.")
        schema = StructType.fromJson(self._schema)
        columns = schema.fieldNames()
        if not folders:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_columns).filter(lit(False))
        reader = self.spark.read.schema(schema.add(WRITE_ID_COLUMN, "string"))
        paths = [f"{self.path}/data/{folder.path}" for folder in folders]
        return (
            reader.option("basePath", f"{self.path}/data")
            .parquet(*paths)
            .select(columns)
        )

    def _commit(
        self,
        df: DataFrame,
        retained_folders: list[DataFolder],
        progress: Any,
        is_news: bool = True,
    ) -> None:
        if retained_folders:
            df = df.to(StructType.fromJson(self._schema))
        version = self.version + 1
        write_dir = f"{WRITE_ID_COLUMN}={version:08d}-{uuid.uuid4().hex[:8]}"
        self._write(df, f"{self.path}/data/{write_dir}")

        data_version = version if is_news else self.version
        new_folders = [
            DataFolder(path, data_version, value)
            for path, value in self._leaves(write_dir).items()
        ]
        commit = {
            "schema": df.schema.toNullable().jsonValue(),
            "partition_by": self.partition_by,
            "progress": self.progress if progress is None else progress,
            "folders": retained_folders + new_folders,
        }
        self._files.create_text(self._commit_path(version), json.dumps(commit))
        self.version, self.folders = version, commit["folders"]
        self._schema, self.progress = commit["schema"], commit["progress"]
        logger.info("Committed version %d of %s.", version, self.path)

    def _write(self, df: DataFrame, path: str) -> None:
        if self.partition_by and self.rebalance:
            df = df.hint("rebalance", self.partition_by)
        if self.sorted_by and self.partition_by:
            df = df.sortWithinPartitions(self.partition_by, self.sorted_by)
        elif self.sorted_by:
            df = df.orderBy(self.sorted_by)
        options = (
            {"parquet.page.row.count.limit": ROWS_PER_SORTED_PAGE}
            if self.sorted_by
            else {}
        )
        df.write.options(**options).parquet(path, partitionBy=self.partition_by)
