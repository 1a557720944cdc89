"""Test that salted joins and running aggregates match standard results with balanced tasks."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    spark_partition_id,
    when,
)

from shopmill.operators.ranking import get_latest_records
from shopmill.operators.sessions import merge_spans
from shopmill.operators.skew import (
    enrich,
    repartition_and_deduplicate,
    find_hot_keys,
    salted_join,
)
from shopmill.operators.temporal_joins import asof_join, count_preceding
from shopmill.operators.timeline import Timeline
from tests.support import to_multiset, physical_plan

N_ROWS = 600_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has 90% of rows, above the default hot key threshold."""
    key = when(col("id") % 10 == 0, col("id")).otherwise(0)
    return spark.range(N_ROWS).withColumn("key", key)


def max_rows_per_task(df, column):
    partition_counts_df = df.groupBy(spark_partition_id()).agg(count(column).alias("n"))
    return partition_counts_df.agg(F.max("n")).first()[0]


def make_timestamped_rows(spark, seed, n):
    rng = Random(seed)
    timestamps = [datetime(2024, 3, 10) + timedelta(hours=hours) for hours in range(12)]
    rows = [(i, rng.choice([1, 1, 1, 2, i]), rng.choice(timestamps)) for i in range(n)]
    return rows, spark.createDataFrame(
        rows + rows[:9], "id bigint, key bigint, at timestamp_ntz"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(strained_spark, how):
    keys = [1] * 40 + [None] * 20 + [9] * 10 + [2, 3]
    df = strained_spark.createDataFrame(list(enumerate(keys)), "id int, key int")
    lookup_df = strained_spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c")], "key int, v string"
    )
    assert len(find_hot_keys(df, ["key"])) == 3
    assert to_multiset(salted_join(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_uniform_distribution_has_no_hot_keys(strained_spark):
    assert (
        find_hot_keys(
            strained_spark.range(40_000).selectExpr("id % 4000 AS key"), ["key"]
        )
        == []
    )


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark):
    df = spark.range(1)
    with pytest.raises(ValueError):
        salted_join(df, df, ["id"], "full")
    with pytest.raises(TypeError):
        salted_join(df, df.select(col("id").cast("int")), ["id"])


def test_salted_join_distributes_hot_key(skewed):
    key_counts_df = skewed.groupBy("key").count().hint("merge")
    assert (
        max_rows_per_task(salted_join(skewed, key_counts_df, ["key"]), "count")
        < N_ROWS / 2
    )


def test_enrich_broadcasts_only_within_size_threshold(either_spark):
    plan = physical_plan(enrich(either_spark.range(50), either_spark.range(5), ["id"]))
    broadcast_enabled = (
        either_spark.conf.get("spark.shopmill.broadcastBytes", None) != "0"
    )
    assert ("BroadcastHashJoin" in plan) == broadcast_enabled


def test_repartition_and_deduplicate_removes_duplicates(either_spark):
    rows = [(i, i % 3 or None, f"row {i}") for i in range(40)] + [(40, 7, None)]
    duplicated_df = either_spark.createDataFrame(
        rows * 2 + rows[:1] * 50, "id int, key int, v string"
    )
    assert to_multiset(
        repartition_and_deduplicate(duplicated_df, ["key"], "id")
    ) == to_multiset(rows)


def test_repartition_and_deduplicate_distributes_hot_key_in_single_shuffle(skewed):
    deduplicated_df = repartition_and_deduplicate(skewed, ["key"], "id")
    assert physical_plan(deduplicated_df).count("hashpartitioning") == 1
    assert max_rows_per_task(deduplicated_df, "id") < N_ROWS / 2


def test_asof_join_distributes_hot_key_with_identical_timestamps(skewed):
    df = skewed.withColumn("at", lit(0))
    joined_df = asof_join(df, df.filter("id % 10 = 0"), ["key"], "at", tie_breaker="id")
    assert max_rows_per_task(joined_df, "match") < N_ROWS / 2
    assert joined_df.filter("match.id = key").count() == N_ROWS


@pytest.mark.parametrize("keys", [["key"], []])
def test_timeline_distributes_hot_key_with_exact_results(skewed, keys):
    counts_df = Timeline(skewed, keys, ["id"]).before(skewed, "n", F.sum, lit(1))
    assert max_rows_per_task(counts_df, "n") < N_ROWS / 2
    n_preceding = col("id") - floor(col("id") / 10) - 1 if keys else col("id")
    hot_key_df = counts_df.filter((col("key") == 0) & (col("id") > 0))
    assert hot_key_df.filter(
        ~col("n").eqNullSafe(n_preceding + (1 if keys else 0))
    ).isEmpty()


@pytest.mark.parametrize(
    ("aggregate", "expected"), [(F.sum, "id"), (F.max, "least(id, 1)")]
)
def test_timeline_counts_heavily_duplicated_row_once(skewed, aggregate, expected):
    df = skewed.select(lit(1).alias("key"), expr("key div 10").alias("id"))
    result_df = Timeline(df, ["key"], ["id"]).before(df, "n", aggregate, lit(1))
    is_correct = coalesce("n", lit(0)) == expr(expected)
    assert result_df.agg(count("*"), bool_and(is_correct)).first() == (
        N_ROWS / 10,
        True,
    )


@pytest.mark.parametrize("aggregate", [F.sum, F.min])
def test_timeline_matches_standard_window(strained_spark, aggregate):
    rng = Random(0)
    choice = rng.choice
    df = strained_spark.createDataFrame(
        [
            (choice([1, 1, None, i]), choice([None, 1, 2]), i, choice([None, i]))
            for i in range(300)
        ],
        "key int, major int, minor int, value int",
    )
    timeline = Timeline(df.filter("minor < 100"), ["key"], ["major", "minor"])
    result_df = timeline.before(df, "before", aggregate, col("value"))
    result_df = timeline.after(result_df, "after", aggregate, col("value"))

    window = Window.partitionBy("key").orderBy("major", "minor")
    before = aggregate("value").over(window.rowsBetween(Window.unboundedPreceding, -1))
    after = aggregate("value").over(window.rowsBetween(1, Window.unboundedFollowing))
    assert to_multiset(result_df) == to_multiset(df.select("*", before, after))


def test_asof_join_matches_brute_force(either_spark):
    left_rows, left_df = make_timestamped_rows(either_spark, seed=1, n=60)
    right_rows, right_df = make_timestamped_rows(either_spark, seed=2, n=40)

    def find_match(key, ts):
        return max(
            ((t, i) for i, k, t in right_rows if k == key and t <= ts), default=None
        )

    joined_df = asof_join(left_df, right_df, ["key"], "at", tie_breaker="id")
    assert to_multiset(joined_df) == to_multiset(
        (i, key, ts, find_match(key, ts)) for i, key, ts in left_rows
    )


def test_asof_join_does_not_match_null_keys_or_timestamps(spark):
    schema = "id int, key int, at timestamp_ntz"
    ts = datetime(2024, 1, 1)
    left_df = spark.createDataFrame([(1, None, ts), (2, 1, None), (3, 1, ts)], schema)
    right_df = spark.createDataFrame([(4, None, ts), (5, 1, None)], schema)
    joined_df = asof_join(left_df, right_df, ["key"], "at", tie_breaker="id")
    assert to_multiset(joined_df.select("id", "match")) == to_multiset(
        [(1, None), (2, None), (3, None)]
    )


def test_count_preceding_matches_brute_force(either_spark):
    left_rows, left_df = make_timestamped_rows(either_spark, seed=1, n=60)
    right_rows, right_df = make_timestamped_rows(either_spark, seed=2, n=90)
    lookback = timedelta(hours=3)
    combined_df = left_df.withColumn("right", lit(False)).union(
        right_df.select("*", lit(True))
    )
    counts_df = count_preceding(combined_df, col("right"), ["key"], "at", lookback, "n")
    assert to_multiset(counts_df.drop("right")) == to_multiset(
        (
            i,
            key,
            ts,
            sum(k == key and ts - lookback <= t < ts for _, k, t in right_rows),
        )
        for i, key, ts in left_rows
    )


def test_merge_spans_merges_overlaps_and_splits_only_above_max_gap(spark):
    def minute_ts(n):
        return datetime(2024, 1, 1) + timedelta(minutes=n)

    spans = [
        (1, minute_ts(a), minute_ts(b), 1)
        for a, b in [(0, 200), (50, 60), (230, 230), (261, 270)]
    ]
    schema = "key int, start_ts timestamp_ntz, end_ts timestamp_ntz, n int"
    df = spark.createDataFrame(spans, schema)
    assert to_multiset(
        merge_spans(df, "key", timedelta(minutes=30), {"n": F.sum})
    ) == to_multiset(
        [
            (1, 1, minute_ts(0), minute_ts(230), 3),
            (1, 2, minute_ts(261), minute_ts(270), 1),
        ]
    )


def test_get_latest_records_keeps_whole_rows_and_ranks_null_lowest(spark):
    rows = [(1, None, "old"), (1, 2, None), (1, 1, "mid"), (None, 1, "keyless")]
    versions_df = spark.createDataFrame(rows, "key int, version int, v string")
    latest_df = get_latest_records(versions_df, ["key"], ["version"])
    assert to_multiset(latest_df) == Counter([(1, 2, None), (None, 1, "keyless")])
