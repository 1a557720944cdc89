"""Streaming and incremental jobs produce the same results regardless of batching or restarts."""

from datetime import datetime, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest

from shopmill.jobs import JOBS
from shopmill.plans.accounts.upsert import CurrentAccounts
from shopmill.session import clone_session
from shopmill.sources.feeds import SCHEMAS, read_feed
from shopmill.streaming.abandoned_carts import AbandonedCarts
from shopmill.streaming.account_counts import AccountCounts
from shopmill.streaming.device_sessions import DeviceSessions
from shopmill.streaming.event_dedup import UniqueEvents
from shopmill.streaming.hourly_counts import HourlyCounts
from tests.messy_feeds import generate_messy_feeds
from tests.support import (
    make_arrow_feed,
    assert_matches_sql,
    at,
    to_multiset,
    count_scanned_rows,
    write_feeds,
)

# The number of commits after which each job is in the middle of its second batch.
MID_BATCH_FAILURE_POINTS = {
    "account_upsert": 4,
    "daily_revenue_refresh": 1,
    "stream_abandoned_carts": 3,
    "stream_account_counts": 5,
    "stream_category_activity": 3,
    "stream_device_sessions": 3,
    "stream_event_dedup": 1,
    "stream_feed_health": 1,
    "stream_hourly_counts": 3,
}


@pytest.fixture
def batch_of(spark, tmp_path_factory):
    def build(name, *rows):
        return read_feed(
            spark, write_feeds(tmp_path_factory.mktemp("batch"), **{name: rows}), name
        )

    return build


@pytest.fixture
def events(batch_of):
    """Build an event batch for one device and product from (id, timestamp, type) tuples."""

    def build(*rows):
        defaults = {
            "device_id": 1,
            "product_id": 1,
            "received_ts": at("03-09"),
            "url": "/p",
        }
        columns = ("event_id", "event_ts", "event_type")
        return batch_of(
            "activity_log", *(defaults | dict(zip(columns, row)) for row in rows)
        )

    return build


@pytest.fixture
def updates(batch_of):
    """Build an update batch for account 1 from (id, operation, timestamp, country) tuples."""

    def build(*rows):
        defaults = {"account_id": 1, "received_ts": at("03-09")}
        columns = ("update_id", "op", "changed_ts", "country")
        return batch_of(
            "account_updates", *(defaults | dict(zip(columns, row)) for row in rows)
        )

    return build


@pytest.fixture
def eager_compaction(monkeypatch):
    monkeypatch.setattr("shopmill.sources.tables.MAX_FOLDERS_PER_PARTITION", 1)


def capture_appended_rows(table, action):
    """Run ``action``, assert that it rewrites no existing data, and return the appended rows."""
    version = table.version
    folders = set(table.folders)
    action()
    assert folders <= set(table.folders)
    return table.read_written_since(version).collect()


@pytest.mark.usefixtures("eager_compaction")
@pytest.mark.parametrize("name", MID_BATCH_FAILURE_POINTS)
def test_mid_batch_restart_does_not_change_results(
    spark, tmp_path, stopping_after, name
):
    data_dir = write_feeds(
        tmp_path / "input", **generate_messy_feeds(seed=Random(name).randrange(1000))
    )
    job = JOBS[name]
    output_dir = str(tmp_path / "output")
    with stopping_after(MID_BATCH_FAILURE_POINTS[name]):
        job(spark, data_dir, output_dir, n_batches=2)
    assert_matches_sql(job(spark, data_dir, output_dir, n_batches=2), job, data_dir)


def test_replayed_batch_writes_no_duplicate_events(spark, tmp_path, events):
    unique_events = UniqueEvents(spark, str(tmp_path))
    batch = events((1, None, " VIEW"), (1, None, " VIEW"), (2, at("03-01"), "cart"))
    unique_events.apply(batch)
    unique_events.apply(batch)
    assert to_multiset(
        unique_events.events.read().select(*SCHEMAS["activity_log"])
    ) == to_multiset(batch.distinct())


def test_deduplicates_events_across_months_and_batches(spark, tmp_path, batch_of):
    january, march, june = (
        {"event_id": i, "received_ts": at(f"0{i}-30")} for i in (1, 3, 6)
    )
    unique_events = UniqueEvents(spark, str(tmp_path))
    for rows in ([january], [march], [], [june, january], [march]):
        unique_events.apply(batch_of("activity_log", *rows))
    assert to_multiset(unique_events.result().select("event_id")) == to_multiset(
        [(1,), (3,), (6,)]
    )


def test_late_event_merges_two_sessions_across_midnight(spark, tmp_path, events):
    sessions = DeviceSessions(spark, str(tmp_path))
    sessions.apply(events((1, at("03-01 23:20")), (2, at("03-02 00:20"))))
    assert sessions.result().count() == 2
    sessions.apply(events((3, at("03-01 23:50")), (1, at("03-01 23:20"))))
    assert to_multiset(sessions.result()) == to_multiset(
        [(1, at("03-01 23:20"), at("03-02 00:20"), 3)]
    )


@pytest.mark.parametrize("n_events", [1, 50, 300])
def test_late_event_extends_session_of_any_length_backwards(
    spark, tmp_path, events, n_events
):
    timestamps = [
        at("03-01 23:50") + i * timedelta(minutes=30) for i in range(n_events + 1)
    ]
    late_event, *on_time_events = enumerate(timestamps)
    sessions = DeviceSessions(spark, str(tmp_path))
    sessions.apply(events(*on_time_events))
    sessions.apply(events(late_event))
    assert to_multiset(sessions.result()) == to_multiset(
        [(1, timestamps[0], timestamps[-1], len(timestamps))]
    )


def test_clock_reset_does_not_trigger_scan_of_all_later_sessions(
    spark, tmp_path, events
):
    sessions = DeviceSessions(spark, str(tmp_path))
    sessions.apply(events((1, at("03-01"))))
    # Corrupt the file so that the next batch fails if it reads this date's partition.
    (parquet_file,) = (tmp_path / "sessions").rglob("*.parquet")
    parquet_file.write_bytes(b"unreadable")
    sessions.apply(events((2, datetime(1970, 1, 1))))
    assert sessions.sessions.partitions == {"-1_0", "19782_19783"}


def test_sessions_scan_each_batch_once_and_leave_nothing_cached(
    spark, tmp_path, events
):
    n_scanned = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            n_scanned.add(record_batch.num_rows)
            yield record_batch

    already_cached = set(spark._jsc.getPersistentRDDs())
    sessions = DeviceSessions(spark, str(tmp_path))
    for ids in ([1, 2], [2, 3, 4]):
        batch = events(*((i, at("03-01")) for i in ids))
        sessions.apply(batch.mapInArrow(count_rows, batch.schema))
    assert n_scanned.value == 5
    assert to_multiset(sessions.result()) == to_multiset(
        [(1, at("03-01"), at("03-01"), 4)]
    )
    assert set(spark._jsc.getPersistentRDDs()) <= already_cached


def test_sessions_do_not_read_back_newly_written_events(
    spark, tmp_path, batch_of, monkeypatch
):
    sessions = DeviceSessions(spark, str(tmp_path))
    original_append = sessions.seen.append

    def append_and_corrupt(df):
        original_append(df)
        # Test-only fault injection: corrupt the files so that reading them fails.
        for parquet_file in (tmp_path / "seen_events").rglob("*.parquet"):
            parquet_file.write_bytes(b"unreadable")

    monkeypatch.setattr(sessions.seen, "append", append_and_corrupt)
    for i, timestamp in enumerate([at("03-01 23:50"), at("03-02 00:10")]):
        event = {
            "event_id": i,
            "device_id": 1,
            "event_ts": timestamp,
            "received_ts": timestamp,
        }
        sessions.apply(batch_of("activity_log", event))
    assert to_multiset(sessions.result()) == to_multiset(
        [(1, at("03-01 23:50"), at("03-02 00:10"), 2)]
    )


def test_events_committed_before_failure_are_merged_exactly_once(
    spark, tmp_path, events, stopping_after
):
    first_batch = events((1, at("03-01 10:00")), (1, at("03-01 10:00")), (2, None))
    with stopping_after(1):
        DeviceSessions(spark, str(tmp_path)).apply(first_batch)
    null_device_batch = events((4, at("03-01 10:10"))).replace(1, None, "device_id")
    sessions = DeviceSessions(spark, str(tmp_path))
    for batch in (
        events((3, at("03-01 10:30"))),
        events(),
        first_batch.union(null_device_batch),
    ):
        sessions.apply(batch)
        assert to_multiset(sessions.result()) == to_multiset(
            [(1, at("03-01 10:00"), at("03-01 10:30"), 2)]
        )


def test_large_date_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = clone_session(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    )
    timestamp_exprs = [
        f"timestamp_ntz '2024-03-01' AS {name}" for name in ("event_ts", "received_ts")
    ]
    sessions = DeviceSessions(session, str(tmp_path))
    sessions.apply(
        session.range(50_000).selectExpr(
            "id AS event_id", "1L AS device_id", *timestamp_exprs
        )
    )
    assert len(sessions.seen.read().inputFiles()) > 1
    assert to_multiset(sessions.result()) == to_multiset(
        [(1, at("03-01"), at("03-01"), 50_000)]
    )


def test_purchase_clears_carts_regardless_of_arrival_order(spark, tmp_path, events):
    carts = AbandonedCarts(spark, str(tmp_path))
    early_carts = [(1, at("03-01 23:10"), "cart"), (2, at("03-01 23:09:59"), "cart")]
    carts.apply(events(*early_carts))
    assert carts.result().count() == 2
    carts.apply(events((3, at("03-02 00:10"), "purchase")))
    assert to_multiset(carts.result().select("event_id")) == to_multiset([(2,)])
    carts.apply(events((4, at("03-01 23:50"), "cart"), *early_carts))
    assert to_multiset(carts.result().select("event_id")) == to_multiset([(2,)])


@pytest.mark.parametrize("keeper", [AbandonedCarts, DeviceSessions])
def test_streams_handle_min_and_max_timestamps(spark, tmp_path, events, keeper):
    processor = keeper(spark, str(tmp_path))
    processor.apply(events((1, at("03-01"), "cart")))
    processor.apply(events((2, datetime.min, "purchase"), (3, datetime.max, "cart")))
    assert processor.result().count() == {AbandonedCarts: 2, DeviceSessions: 3}[keeper]


@pytest.mark.usefixtures("eager_compaction")
def test_stale_update_does_not_undo_delete(tmp_path, batch_of, updates):
    accounts = CurrentAccounts(batch_of("accounts", {"account_id": 1}), str(tmp_path))
    unknown_op_update = (3, "touch", at("03-03"), "IT")
    accounts.apply(updates((2, "delete", at("03-02")), unknown_op_update))
    accounts.apply(updates((1, "update", at("03-01"), "FR"), unknown_op_update))
    assert accounts.result().isEmpty()
    assert to_multiset(
        accounts.quarantine.read().select("update_id", "reason")
    ) == to_multiset([(3, "unknown_op")])


def test_account_counts_reflect_country_change_and_delete(tmp_path, batch_of, updates):
    counts = AccountCounts(
        batch_of("accounts", {"account_id": 1, "country": "DE"}), str(tmp_path)
    )
    assert to_multiset(counts.result()) == to_multiset([("DE", None, 1)])
    country_update = updates((1, "update", at("03-01"), "FR"))
    counts.apply(country_update)
    assert to_multiset(counts.result()) == to_multiset([("FR", None, 1)])
    counts.apply(updates((2, "delete", at("03-02"))))
    counts.apply(country_update)
    assert counts.result().isEmpty()


@pytest.mark.usefixtures("eager_compaction")
def test_version_log_compaction_preserves_account_counts(tmp_path, batch_of, updates):
    snapshot = batch_of(
        "accounts", {"account_id": 1}, {"account_id": 2, "country": "DE"}
    )
    counts = AccountCounts(snapshot, str(tmp_path))
    counts.apply(updates((2, "delete", at("03-02"))))
    counts.apply(updates((1, "update", at("03-01"), "FR")))
    assert to_multiset(counts.result()) == to_multiset([("DE", None, 1)])
    counts.apply(updates((3, "insert", at("03-03"), "DE")))
    assert to_multiset(counts.result()) == to_multiset([("DE", None, 2)])
    assert counts.versions.read().count() == 2


@pytest.mark.parametrize("n_files", [1, 2, 3])
def test_feed_health_keeps_counting_after_source_files_expire(spark, tmp_path, n_files):
    feed_dir = tmp_path / "activity_log.parquet"
    delivery = {"received_ts": at("03-01 10:15")}
    feed_dir.mkdir()
    for i in range(n_files):
        pq.write_table(
            make_arrow_feed("activity_log", [delivery] * (6 // n_files)),
            feed_dir / f"{i}",
        )
    JOBS["stream_feed_health"](spark, str(tmp_path), str(tmp_path / "output"))
    for file in feed_dir.iterdir():
        file.unlink()
    pq.write_table(make_arrow_feed("activity_log", [delivery] * 4), feed_dir / "later")
    health = JOBS["stream_feed_health"](spark, str(tmp_path), str(tmp_path / "output"))
    assert [row.n_deliveries for row in health.collect()] == [10]


def test_old_duplicate_is_compared_only_within_its_arrival_hour(
    spark, tmp_path, batch_of
):
    arrival_times = ["01-05 03:00", "01-05 20:00", "01-06", "03-01", "06-29"]
    stored_events = [
        {"event_id": i, "received_ts": at(time)} for i, time in enumerate(arrival_times)
    ]
    unique_events = UniqueEvents(spark, str(tmp_path))
    unique_events.apply(batch_of("activity_log", *stored_events))
    batch = batch_of(
        "activity_log", stored_events[0], {"event_id": 9, "received_ts": at("06-30")}
    )
    dedup_candidates = unique_events.events.received_with(batch)
    assert len(dedup_candidates.inputFiles()) == 1
    assert [row.event_id for row in dedup_candidates.collect()] == [0]


@pytest.mark.usefixtures("eager_compaction")
def test_compaction_does_not_lose_or_double_count_events(spark, tmp_path, events):
    counts = HourlyCounts(spark, str(tmp_path))
    for ids in ([1], [2], [1, 3]):
        counts.apply(events(*((i, at("03-01"), "view") for i in ids)))
    assert len(counts.seen.folders) == 1
    assert [row.n_events for row in counts.result().collect()] == [3]


def test_upsert_writes_only_updated_rows(tmp_path, batch_of):
    snapshot = batch_of("accounts", *({"account_id": i} for i in range(6000)))
    defaults = {"op": "update", "changed_ts": at("03-01"), "received_ts": at("03-01")}
    changes = [defaults | {"update_id": i, "account_id": 150 * i} for i in range(40)]
    accounts = CurrentAccounts(snapshot, str(tmp_path))
    batch = batch_of("account_updates", *changes)
    assert (
        len(capture_appended_rows(accounts.accounts, lambda: accounts.apply(batch)))
        == 40
    )


def test_account_counts_scan_one_page_for_single_update(tmp_path, batch_of, updates):
    snapshot = batch_of(
        "accounts", *({"account_id": i * 7 % 20_000} for i in range(20_000))
    )
    counts = AccountCounts(snapshot, str(tmp_path))
    assert (
        0
        < count_scanned_rows(counts.logged_near(updates((1, "delete", at("03-01")))))
        <= 1000
    )


@pytest.mark.parametrize("keeper", [AbandonedCarts, DeviceSessions])
def test_late_event_writes_rows_only_for_its_device(spark, tmp_path, events, keeper):
    processor = keeper(spark, str(tmp_path))
    carts = events(*((i, at("03-01 10:00"), "cart") for i in range(50)))
    processor.apply(carts.withColumn("device_id", carts.event_id))
    table = processor.abandoned if keeper is AbandonedCarts else processor.sessions
    appended_rows = capture_appended_rows(
        table, lambda: processor.apply(events((50, at("03-01 10:10"), "purchase")))
    )
    assert {row.device_id for row in appended_rows} == {1}
    assert (
        processor.result().count() == {AbandonedCarts: 49, DeviceSessions: 50}[keeper]
    )


def test_replayed_batch_adds_no_purchases_or_carts(spark, tmp_path, events):
    carts = AbandonedCarts(spark, str(tmp_path))
    batch = events((1, at("03-01 10:00"), "purchase"), (2, at("03-01 12:00"), "cart"))
    carts.apply(batch)
    carts.apply(batch)
    assert (carts.purchases.read().count(), carts.abandoned.read().count()) == (1, 1)
