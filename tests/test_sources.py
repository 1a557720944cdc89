"""Test batch feed reads, feed streaming, and table storage."""

from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopmill.operators.ranges import id_range_filter
from shopmill.session import clone_session
from shopmill.sources.feeds import SchemaMismatch, read_feed
from shopmill.sources.outputs import publish, list_unused_folders
from shopmill.sources.scratch import (
    discard,
    discarding_scratch,
    materialize,
    shared_root,
)
from shopmill.sources.streams import INTERVAL_SETTING, FeedStream, SourceChanged
from shopmill.sources.tables import Table
from tests.support import (
    make_arrow_feed,
    to_multiset,
    is_on_disk,
    count_scanned_rows,
    write_feeds,
)

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def days(spark):
    return lambda *rows: spark.createDataFrame(rows, "day date, n bigint")


def test_schema_mismatch_reports_all_errors(spark, tmp_path):
    invalid_table = pa.table(
        {"category_id": ["1"], "category_name": ["x"], "colour": ["red"]}
    )
    pq.write_table(invalid_table, tmp_path / "categories.parquet")
    with pytest.raises(SchemaMismatch) as exc_info:
        read_feed(spark, str(tmp_path), "categories", exact=True)
    assert str(exc_info.value).endswith(
        "category_id should be bigint but is string; "
        "parent_id should be bigint but is missing; colour is not declared"
    )


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    parent = clone_session(spark, {"spark.shopmill.hotKeyRows": "7"})
    child = clone_session(parent, {"spark.sql.shuffle.partitions": "1"})
    assert child.conf.get("spark.shopmill.hotKeyRows") == "7"
    assert parent.conf.get("spark.sql.shuffle.partitions") != "1"


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_root(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_cleanup_deletes_only_data_materialized_in_context(spark, tmp_path):
    existing_df = materialize(spark.range(3))
    feed_df = read_feed(spark, write_feeds(tmp_path), "region")
    with pytest.raises(InterruptedError), discarding_scratch():
        scoped_df = materialize(existing_df)
        discard(materialize(scoped_df))
        discard(feed_df)
        assert is_on_disk(scoped_df)
        raise InterruptedError
    assert [is_on_disk(df) for df in (existing_df, feed_df, scoped_df)] == [
        True,
        True,
        False,
    ]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_replace_partitions_does_not_rewrite_other_partitions(spark, days, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="day")
    table.replace(days((MONDAY, 1), (TUESDAY, 2), (None, 3)), progress={"through": 1})
    monday_files = table.read({str(MONDAY)}).inputFiles()
    table.replace_partitions(days((None, 4)), {str(TUESDAY), None})

    reopened = Table(spark, str(tmp_path))
    assert to_multiset(reopened.read()) == to_multiset([(MONDAY, 1), (None, 4)])
    assert reopened.read({str(MONDAY)}).inputFiles() == monday_files
    assert reopened.progress == {"through": 1}


def test_partition_values_support_special_characters(spark, tmp_path):
    names = ["a/b", "50%", "x=y z", "[1]*", "{a,b}", "007", "é"]
    df = spark.createDataFrame([(name, 1) for name in names], "name string, n int")
    table = Table(spark, str(tmp_path), partition_by="name")
    table.replace(df)
    assert table.partitions == table.stage(df).partitions == set(names)
    assert to_multiset(table.read()) == to_multiset(df)


def test_interrupted_write_is_not_visible_to_readers(
    spark, days, tmp_path, stopping_after
):
    Table(spark, str(tmp_path), partition_by="day").replace(days((MONDAY, 1)))
    with stopping_after(0):
        Table(spark, str(tmp_path)).replace(days((MONDAY, 2)))
    table = Table(spark, str(tmp_path))
    assert to_multiset(table.read()) == to_multiset([(MONDAY, 1)])
    assert len(table.stale_folders()) == 1


def test_table_reads_have_snapshot_isolation(spark, days, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(days((MONDAY, 1)))
    snapshot_df = table.read()
    table.replace(days((TUESDAY, 2)))
    assert to_multiset(table.read()) == to_multiset([(TUESDAY, 2)])
    assert to_multiset(snapshot_df) == to_multiset([(MONDAY, 1)])


def test_write_from_stale_version_is_rejected(spark, days, tmp_path):
    stale_table = Table(spark, str(tmp_path))
    Table(spark, str(tmp_path)).replace(days((MONDAY, 1)))
    with pytest.raises(FileExistsError):
        stale_table.append(days((TUESDAY, 2)))
    assert to_multiset(Table(spark, str(tmp_path)).read()) == to_multiset([(MONDAY, 1)])


def test_compaction_merges_fragmented_partitions_without_affecting_incremental_reads(
    spark, days, tmp_path, monkeypatch
):
    monkeypatch.setattr("shopmill.sources.tables.MAX_FOLDERS_PER_PARTITION", 1)
    table = Table(spark, str(tmp_path), partition_by="day")
    table.append(days((MONDAY, 1), (TUESDAY, 2)))
    table.append(days((MONDAY, 3)))
    tuesday_files = table.read({str(TUESDAY)}).inputFiles()
    last_read_version = table.version
    table.compact()
    assert (
        len(table.folders) == 2
        and table.read({str(TUESDAY)}).inputFiles() == tuesday_files
    )
    table.append(days((MONDAY, 4)))

    reopened = Table(spark, str(tmp_path))
    assert sorted(row.n for row in reopened.read().collect()) == [1, 2, 3, 4]
    assert to_multiset(reopened.read_written_since(last_read_version)) == to_multiset(
        [(MONDAY, 4)]
    )


@pytest.mark.parametrize(("n_ids", "most_read"), [(0, 0), (40, 40_000), (200, 400_000)])
def test_id_range_filter_enables_data_skipping_on_sorted_table(
    spark, tmp_path, n_ids, most_read
):
    table = Table(spark, str(tmp_path), sorted_by="id")
    table.append(spark.range(-200_000, 200_000).repartition(3))
    lookup_ids_df = spark.range(n_ids).selectExpr("id * 48611 % 400000 - 200000 AS id")
    filtered_df = table.read().filter(id_range_filter(lookup_ids_df, "id"))
    assert lookup_ids_df.subtract(filtered_df).isEmpty()
    assert count_scanned_rows(filtered_df.filter("id % 100 = 0")) <= most_read


def test_publish_preserves_schema_of_empty_result(spark, days, tmp_path):
    publish(days(), str(tmp_path / "days"), partition_by="day")
    published_df = spark.read.parquet(str(tmp_path / "days"))
    assert (published_df.dtypes, published_df.count()) == (
        [("day", "date"), ("n", "bigint")],
        0,
    )


def test_publish_replaces_atomically_and_retains_previous_output(spark, days, tmp_path):
    path = str(tmp_path / "days")
    publish(days((MONDAY, 1)), path, partition_by="day")
    publish(days((TUESDAY, 2)), path, partition_by="day")
    (previous_path,) = list_unused_folders(spark, path)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        publish(
            days((MONDAY, 0)).selectExpr("day", "1 div n AS n"),
            path,
            partition_by="day",
        )
    assert to_multiset(spark.read.parquet(path)) == to_multiset([(2, TUESDAY)])
    assert to_multiset(spark.read.parquet(previous_path)) == to_multiset([(1, MONDAY)])


def consume_batch_ids(spark, data_dir, output_dir):
    batches = []

    def record_batch(batch_df):
        batches.append(sorted(row.event_id for row in batch_df.collect()))

    FeedStream(
        spark, str(data_dir), "activity_log", str(output_dir), n_batches=3
    ).consume(record_batch)
    return batches


def test_single_file_is_streamed_in_order_exactly_once(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path / "in", activity_log=[{"event_id": i} for i in range(7)]
    )
    assert consume_batch_ids(spark, data_dir, tmp_path / "out") == [
        [0, 1, 2],
        [3, 4, 5],
        [6],
    ]
    assert consume_batch_ids(spark, data_dir, tmp_path / "out") == []


def test_stream_fails_when_single_file_source_changes(spark, tmp_path):
    consume_batch_ids(
        spark, write_feeds(tmp_path / "in", activity_log=[{"event_id": 1}]), tmp_path
    )
    modified_dir = write_feeds(
        tmp_path / "in", activity_log=[{"event_id": 1}, {"event_id": 2}]
    )
    with pytest.raises(SourceChanged, match="new output folder"):
        consume_batch_ids(spark, modified_dir, tmp_path)


@pytest.mark.parametrize("n_files", [1, 3])
def test_stream_reads_folder_in_place_and_discovers_new_files(spark, tmp_path, n_files):
    folder = tmp_path / "activity_log.parquet"
    folder.mkdir()

    def write_event_files(*ids):
        for i in ids:
            pq.write_table(
                make_arrow_feed("activity_log", [{"event_id": i}]),
                folder / f"{i}.parquet",
            )

    write_event_files(*range(n_files))
    assert (
        sorted(consume_batch_ids(spark, tmp_path, tmp_path / "out"))
        == [[0], [1], [2]][:n_files]
    )
    write_event_files(3)
    assert consume_batch_ids(spark, tmp_path, tmp_path / "out") == [[3]]
    assert not any((tmp_path / "out").rglob("*.parquet"))


def test_stream_reads_and_stages_only_requested_columns(spark, tmp_path):
    data_dir = write_feeds(tmp_path / "in", activity_log=[{"event_id": 1, "url": "/p"}])
    stream = FeedStream(
        spark, data_dir, "activity_log", str(tmp_path / "out"), columns=["url"]
    )
    (staged_file,) = (tmp_path / "out").rglob("*.parquet")
    assert stream.rows.columns == pq.read_schema(staged_file).names == ["url"]


def test_partially_staged_feed_is_not_streamed(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path / "in", activity_log=[{"event_id": i} for i in range(2)]
    )
    FeedStream(spark, data_dir, "activity_log", str(tmp_path / "out"))
    (success_marker,) = (tmp_path / "out").rglob("_SUCCESS")
    success_marker.unlink()
    assert consume_batch_ids(spark, data_dir, tmp_path / "out") == [[0], [1]]


def test_stream_with_trigger_interval_waits_for_new_files(spark, tmp_path):
    folder = tmp_path / "activity_log.parquet"
    seen_ids = []
    folder.mkdir()

    def write_event_file(i):
        pq.write_table(
            make_arrow_feed("activity_log", [{"event_id": i}]), folder / f"{i}.parquet"
        )

    def process_batch(batch_df):
        seen_ids.append(batch_df.first().event_id)
        if len(seen_ids) == 3:
            raise InterruptedError("stopped by the test")
        write_event_file(len(seen_ids))

    session = clone_session(spark, {INTERVAL_SETTING: "100 milliseconds"})
    write_event_file(0)
    with pytest.raises(Exception, match="stopped by the test"):
        FeedStream(
            session, str(tmp_path), "activity_log", str(tmp_path / "out")
        ).consume(process_batch)
    assert seen_ids == [0, 1, 2]
