"""Skew-resistant joins and shuffles, for data where a few hot keys account for most rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
which is not the case when joining to an aggregate on the same key. This module salts hot keys
instead. Sampling only affects partitioning: every row is processed regardless of the sample.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from shopmill.sources.scratch import cached

HOT_KEY_ROWS_SETTING = "spark.shopmill.hotKeyRows"
BROADCAST_BYTES_SETTING = "spark.shopmill.broadcastBytes"
DEFAULT_HOT_KEY_ROWS = 100_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

HOT_SHARE_OF_PARTITION = 0.25
# Expected number of sampled rows for a key at the hot key threshold.
SAMPLED_ROWS_PER_HOT_KEY = 100
# Use several salt buckets per shuffle partition to even out hash partitioning collisions.
SPLITS_PER_PARTITION = 4
# Salt buckets for a key at the threshold, enough to keep tasks small even when buckets collide.
SPLITS_AT_HOT_THRESHOLD = 10


class HotKey(NamedTuple):
    """A key with too many rows for one task, and its number of salt buckets (``pieces``)."""

    fingerprint: int
    sampled_rows: int
    pieces: int


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key may be split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def sample_keys(df: DataFrame) -> DataFrame:
    """Sample the smallest fraction of rows needed to detect hot keys."""
    fraction = SAMPLED_ROWS_PER_HOT_KEY / get_hot_key_threshold(df.sparkSession)
    return df.sample(min(1.0, fraction), seed=0)


def find_hot_keys_in_sample(sample: DataFrame, keys: Sequence[str]) -> list[HotKey]:
    """Find the hot keys in a sample returned by :func:`sample_keys`.

    A key is hot if it exceeds the row threshold and would fill a significant fraction of a shuffle
    partition. There is at most one hot key per partition, since any further key is smaller than
    the average partition. Salt buckets total at most five per partition, regardless of input size.
    """
    spark = sample.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    threshold = min(SAMPLED_ROWS_PER_HOT_KEY, get_hot_key_threshold(spark))
    counts = sample.select(_hash_keys(keys).alias("key")).rollup("key").count()
    top_counts = counts.filter(col("count") > threshold).orderBy(desc("count"))
    counts = dict(top_counts.take(n_partitions + 1))
    avg_partition_rows = counts.pop(None, 0) / n_partitions
    hot_counts = {
        key: n
        for key, n in counts.items()
        if n > HOT_SHARE_OF_PARTITION * avg_partition_rows
    }
    avg_bucket_rows = sum(hot_counts.values()) / (SPLITS_PER_PARTITION * n_partitions)
    bucket_size = max(avg_bucket_rows, threshold / SPLITS_AT_HOT_THRESHOLD)
    return [
        HotKey(key, n, math.ceil(n / bucket_size))
        for key, n in hot_counts.items()
        if n > bucket_size
    ]


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> list[HotKey]:
    """Find hot keys in one scan of the key columns, skipping it if ``n_rows`` is too low for any."""
    if n_rows is not None and n_rows <= get_hot_key_threshold(df.sparkSession):
        return []
    return find_hot_keys_in_sample(sample_keys(df.select(*keys)), keys)


def is_hot(keys: Sequence[str], hot: Sequence[HotKey]) -> Column:
    """Return a non-null boolean column that is true for rows with a hot key."""
    return _hash_keys(keys).isin([key.fingerprint for key in hot])


def mark_hot_keys(
    df: DataFrame, keys: Sequence[str], hot: Sequence[HotKey]
) -> DataFrame:
    """Add the column ``_hot``: the row's :class:`HotKey` as a struct, or null for non-hot keys."""
    if len(hot) == 1:
        fields = [
            lit(n).cast("bigint").alias(name) for name, n in hot[0]._asdict().items()
        ]
        return df.withColumn("_hot", when(is_hot(keys, hot), struct(*fields)))
    hot_keys_df = df.sparkSession.createDataFrame(
        pa.table({"_hot": [key._asdict() for key in hot]})
    )
    return df.join(
        broadcast(hot_keys_df), _hash_keys(keys) == col("_hot.fingerprint"), "left"
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: Sequence[HotKey] | None = None,
) -> DataFrame:
    """Join ``df`` to an unskewed lookup table of any size, salting the hot keys in ``df``.

    Detecting hot keys evaluates ``df``. If that is expensive, run :func:`find_hot_keys` on the
    underlying scan and pass the result as ``hot``. The salt is a hash of the whole row so that task
    retries are deterministic; rows must therefore not be exact duplicates, which share a salt.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A salted join cannot keep the table's unmatched rows: {how!r}"
        )
    if any(df.schema[key].dataType != lookup_df.schema[key].dataType for key in keys):
        raise TypeError(
            f"The key columns {list(keys)} must have the same types on both sides."
        )
    if hot is None:
        hot = find_hot_keys(df, keys)
    if not hot:
        return df.join(lookup_df, list(keys), how)

    salt_values = explode(sequence(lit(0), coalesce(col("_hot.pieces") - 1, lit(0))))
    replicated_df = (
        mark_hot_keys(lookup_df, keys, hot)
        .withColumn("_salt", salt_values)
        .drop("_hot")
    )
    salted_df = _with_salt(df, keys, hot, df.columns)
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's JSON-serialized size is within the broadcast threshold."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    (size_bytes,) = df.select(F.sum(octet_length(to_json(struct("*"))))).first()
    return (size_bytes or 0) <= max_bytes


def enrich(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: Sequence[HotKey] | None = None,
) -> DataFrame:
    """Broadcast join ``df`` to a lookup table, falling back to a salted join if it is too large."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how, hot)


def deduplicate_hot_ids(
    df: DataFrame, id_columns: Sequence[str], hot: Sequence[HotKey]
) -> DataFrame:
    """Deduplicate rows with hot ids, passing all other rows through without a shuffle."""
    if not hot:
        return df
    is_hot_id = is_hot(id_columns, hot)
    return df.filter(~is_hot_id).union(df.filter(is_hot_id).distinct())


def repartition_and_deduplicate(
    df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Deduplicate by id and colocate each key's rows in as few partitions as needed.

    Rows with the same id must be exact duplicates. One shuffle replaces both ``distinct()`` and the
    rebalance before a partitioned write. Only heavily duplicated ids are deduplicated beforehand.
    """
    repartitioned_df = repartition_with_salt(df, keys, id_column)
    salt_columns = ["_salt"] if "_salt" in repartitioned_df.columns else []
    return repartitioned_df.dropDuplicates([*keys, *salt_columns, id_column]).drop(
        "_salt"
    )


def repartition_with_salt(
    df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Repartition by key, colocating remaining duplicates for :func:`repartition_and_deduplicate`.

    If any key is hot, a ``_salt`` column is added with each row's salt bucket.
    """
    with cached(sample_keys(df.select(id_column, *keys))) as sample:
        hot = find_hot_keys_in_sample(sample, keys)
        # Duplicates share a key, so an id can only be hot if a key is.
        hot_ids = hot and find_hot_keys_in_sample(sample, [id_column])
    df = deduplicate_hot_ids(df, [id_column], hot_ids)
    if hot:
        df = _with_salt(df, keys, hot, [id_column])
        keys = [*keys, "_salt"]
    return df.repartition(*keys)


def _hash_keys(keys: Sequence[str]) -> Column:
    """Hash the key columns. A collision only causes a key to be salted unnecessarily."""
    return xxhash64(lit(0), *keys)


def _with_salt(
    df: DataFrame,
    keys: Sequence[str],
    hot: Sequence[HotKey],
    hash_columns: Sequence[str],
) -> DataFrame:
    """Add ``_salt``: the row's salt bucket for hot keys, or 0 for all other keys."""
    salt = coalesce(pmod(xxhash64(*hash_columns), "_hot.pieces"), lit(0))
    return mark_hot_keys(df, keys, hot).withColumn("_salt", salt).drop("_hot")
