"""Writers for outputs that are recomputed on each run and stored as plain, portable Parquet.

Output is written to a staging folder and then moved into place, so a failed run leaves the previous
output intact. Replaced data is moved to ``_unused/<name>`` in the same parent folder, not deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from shopmill.sources.files import FileSystem


def publish(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    *,
    rebalance: bool = True,
    max_rows_per_file: int = 0,
) -> DataFrame:
    """Overwrite the Parquet dataset at ``path`` with ``df`` and read it back.

    ``rebalance`` shuffles rows before a partitioned write, so that a small partition gets one file
    and a large one is split across tasks. Disable it if rows are already clustered by partition.
    """
    fs = FileSystem(df.sparkSession, path)
    staging_path = _write_to_staging(
        df, path, partition_by, rebalance, max_rows_per_file
    )
    if partition_by and not any(
        name.startswith(partition_by) for name in fs.names(staging_path)
    ):
        # An empty partitioned write has no data files, so add one to preserve the schema.
        df.limit(0).write.mode("append").parquet(staging_path)
    _swap_folders(fs, staging_path, path, _new_unused_path(path, "replaced"))
    return _read_back(df, path)


def publish_partitions(
    df: DataFrame, path: str, partition_by: str, partitions: Collection[str]
) -> DataFrame:
    """Like :func:`publish`, but overwrite only the given partitions. Return the whole table."""
    fs = FileSystem(df.sparkSession, path)
    staging_path = _write_to_staging(df, path, partition_by)
    backup_path = _new_unused_path(path, "replaced")
    fs.make_folder(path)
    for folder in (f"{partition_by}={partition}" for partition in partitions):
        _swap_folders(
            fs,
            f"{staging_path}/{folder}",
            f"{path}/{folder}",
            f"{backup_path}/{folder}",
        )
    fs.remove_folder(staging_path)
    return _read_back(df, path)


def list_unused_folders(spark: SparkSession, path: str) -> list[str]:
    """List the replaced versions and interrupted writes of the output at ``path``."""
    return [
        f"{_unused_root(path)}/{name}"
        for name in FileSystem(spark, path).names(_unused_root(path))
    ]


def _unused_root(path: str) -> str:
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_unused/{name}"


def _new_unused_path(path: str, prefix: str) -> str:
    return f"{_unused_root(path)}/{prefix}-{uuid.uuid4().hex}"


def _write_to_staging(
    df: DataFrame,
    path: str,
    partition_by: str | None,
    rebalance: bool = True,
    max_rows_per_file: int = 0,
) -> str:
    staging_path = _new_unused_path(path, "draft")
    if partition_by and rebalance:
        df = df.hint("rebalance", partition_by)
    df.write.options(maxRecordsPerFile=max_rows_per_file).parquet(
        staging_path, partitionBy=partition_by
    )
    return staging_path


def _swap_folders(
    fs: FileSystem, staging_path: str, output_path: str, backup_path: str
) -> None:
    for source, target in ((output_path, backup_path), (staging_path, output_path)):
        if fs.exists(source):
            fs.move(source, target)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
