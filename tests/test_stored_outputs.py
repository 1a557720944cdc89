"""Tests for the tables that batch jobs persist, including their behavior on reruns."""

import math
import shutil
from datetime import date
from decimal import Decimal
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from shopmill.jobs import JOBS
from shopmill.plans.accounts.erasure import IncompleteErasureError
from shopmill.plans.orders.daily_revenue import DailyRevenue, with_net_amount
from shopmill.sources.feeds import SCHEMAS, SchemaMismatch
from shopmill.sources.tables import NULL_PARTITION, Table
from tests.support import make_arrow_feed, at, to_multiset, records, write_feeds


class Workspace:
    """Input and output directories for a job under test."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.input = base_dir / "input"
        self.output = base_dir / "output"

    def run(self, job, **feeds):
        if feeds:
            write_feeds(self.input, **feeds)
        return JOBS[job](self.spark, str(self.input), str(self.output))

    def run_twice(self, job, **feeds):
        self.run(job, **feeds)
        return self.run(job)

    def table(self, name):
        return Table(self.spark, str(self.output / name))

    def rows(self, name, *columns):
        """Return a table's committed rows as a multiset, falling back to plain Parquet."""
        table = self.table(name)
        df = table.read() if table.exists else self.spark.read.parquet(table.path)
        return to_multiset(df.select(*columns or "*"))

    def partitions(self, name):
        return {
            path.name.partition("=")[2] for path in (self.output / name).glob("*=*")
        }


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, tmp_path)


def to_stored_rows(feed_name, rows):
    return to_multiset(
        tuple(row.get(column) for column in SCHEMAS[feed_name]) for row in rows
    )


def test_settlement_load_partitions_by_month_and_quarantines_invalid_lines(workspace):
    # Synthetic data; the last two lines are intentionally malformed.
    lines = [
        "txn_ref|payment_ref|settled_on|amount|memo",
        "T1|P1|2024-01-31|10.00|first",
        ' T1 | P1 | 2024-02-01 | 12.00 |"corrected',
        "T2|P2|2024-03-05|-0.50|",
        "T2|P2|2024-03-05|1,50|",
        "",
    ]
    feed = [
        {"row_id": i, "file_name": "f.txt", "raw_line": line}
        for i, line in enumerate(lines)
    ]
    outcomes_df = workspace.run_twice("settlement_file_load", settlement_lines=feed)
    assert to_multiset(outcomes_df.select("row_id", "outcome")) == to_multiset(
        enumerate(
            ["header", "superseded", "loaded", "loaded", "bad_amount", "bad_shape"]
        )
    )
    assert workspace.partitions("settlements") == {"2024-02-01", "2024-03-01"}
    assert workspace.rows("settlements", "txn_ref", "amount", "memo") == to_multiset(
        [("T1", Decimal("12.00"), '"corrected'), ("T2", Decimal("-0.50"), "")]
    )
    assert workspace.rows(
        "quarantine", "file_name", "raw_line", "reason"
    ) == to_multiset([("f.txt", lines[4], "bad_amount"), ("f.txt", "", "bad_shape")])


def test_log_clean_partitions_by_date_and_quarantines_invalid_events_unchanged(
    workspace,
):
    valid_event = {
        "event_id": 1,
        "event_ts": at("03-02 00:05"),
        "received_ts": at("03-02 00:00"),
    }
    valid_event |= {
        "device_id": 7,
        "event_type": " View",
        "url": "/p",
        "props": '{"platform":"web"}',
    }
    future_event = valid_event | {"event_id": 2, "received_ts": at("03-01 23:59:59")}
    workspace.run_twice(
        "activity_log_clean", activity_log=[valid_event, future_event] * 2
    )
    assert workspace.partitions("events") == {"2024-03-02"}
    assert workspace.rows("events", *SCHEMAS["activity_log"]) == to_stored_rows(
        "activity_log", [valid_event | {"event_type": "view"}]
    )
    assert workspace.rows("quarantine", *SCHEMAS["activity_log"]) == to_stored_rows(
        "activity_log", [future_event]
    )
    assert workspace.rows("quarantine", "reason") == to_multiset([("future_time",)])


def test_log_clean_fails_on_schema_mismatch_before_writing(workspace):
    write_feeds(workspace.input)
    feed_without_url = make_arrow_feed("activity_log", []).drop_columns("url")
    pq.write_table(feed_without_url, workspace.input / "activity_log.parquet")
    with pytest.raises(SchemaMismatch, match="url should be string but is missing"):
        workspace.run("activity_log_clean")
    assert not workspace.output.exists()


def test_order_totals_are_partitioned_by_month_and_invalid_lines_are_quarantined(
    workspace,
):
    price = Decimal("2.50")
    workspace.run_twice(
        "order_totals_build",
        shop_orders=records(
            "order_id currency placed_ts", (1, "USD", at("03-03")), (2, "EUR")
        ),
        order_lines=records(
            "line_id order_id quantity unit_price",
            *[(1, 1, 2, price), (2, 1, None, price), (3, 2, 1, None), (4, 9, 1, price)]
            * 2,
        ),
        fx_rates=records(
            "rate_id currency rate_date eur_rate",
            (1, "USD", date(2024, 3, 1), Decimal("0.8")),
            (2, "USD", date(2024, 3, 1), Decimal("0.9")),
            (3, "USD", date(2024, 3, 2), None),
            (4, "USD", date(2024, 3, 4), Decimal("0.7")),
        ),
    )
    assert workspace.partitions("order_totals") == {"2024-03-01", NULL_PARTITION}
    assert workspace.rows("order_totals", "order_id", "net_eur") == to_multiset(
        [(1, Decimal("4.5")), (2, 0)]
    )
    assert workspace.rows("quarantine", "line_id", "reason") == to_multiset(
        [(2, "no_quantity"), (3, "no_price"), (4, "no_order")]
    )


def test_history_merges_contiguous_periods_with_the_same_state(workspace):
    workspace.run_twice(
        "account_history",
        accounts=records("account_id country", (1, "DE")),
        account_updates=records(
            "update_id account_id op changed_ts country",
            (5, 1, "insert", at("04-01"), "FR"),
            (1, 1, "update", at("01-01"), "DE"),
            (2, 1, "delete", at("02-01")),
            (3, 1, "update", at("02-01"), "FR"),
            (4, 1, "delete", at("03-01")),
        ),
    )
    assert workspace.rows(
        "history", "valid_from", "valid_to", "country"
    ) == to_multiset(
        [
            (None, at("02-01"), "DE"),
            (at("02-01"), at("03-01"), "FR"),
            (at("04-01"), None, "FR"),
        ]
    )


def test_rerun_overwrites_payment_exceptions(workspace):
    def reconcile_and_read_exceptions(*amounts):
        workspace.run(
            "payment_reconciliation",
            shop_orders=records("order_id payment_ref", (1, "P1"), (2, "P2")),
            order_lines=records(
                "line_id order_id quantity unit_price", (1, 1, 1, Decimal(10))
            ),
            settlement_lines=[
                {"row_id": i, "raw_line": f"T{i}|P1|2024-01-01|{amount}|"}
                for i, amount in enumerate(amounts)
            ],
        )
        return workspace.rows("exceptions", "payment_ref", "status")

    assert reconcile_and_read_exceptions("4.00") == to_multiset(
        [("P1", "underpaid"), ("P2", "unpaid")]
    )
    assert reconcile_and_read_exceptions("4.00", "6.00") == to_multiset(
        [("P2", "unpaid")]
    )
    assert workspace.partitions("exceptions") == {"unpaid"}


def test_audit_writes_report_and_failing_ids(workspace):
    report_df = workspace.run(
        "data_quality_audit",
        activity_log=records("event_id product_id", (1, 5), (1, 5), (1, 5)),
        shop_orders=records("order_id placed_ts", (2, at("01-01"))),
    )
    assert workspace.rows("report") == to_multiset(report_df)
    assert workspace.rows(
        "failing_ids", "rule_name", "failed_id", "n_failed"
    ) == to_multiset(
        [
            ("event_repeated", 1, 2),
            ("event_no_time", 1, 3),
            ("event_unknown_product", 1, 3),
            ("order_no_lines", 2, 1),
        ]
    )


def test_late_order_rewrites_only_its_date_partition(workspace):
    columns = "order_id placed_ts received_ts"
    orders = records(
        columns, (1, at("03-01"), at("03-01")), (2, at("03-02"), at("03-02"))
    )
    workspace.run("daily_revenue_refresh", shop_orders=orders)
    folders_before = set(workspace.table("daily_revenue").folders)

    orders += records(columns, (3, at("03-01 09:00"), at("03-09")))
    workspace.run("daily_revenue_refresh", shop_orders=orders)
    table = workspace.table("daily_revenue")
    assert {folder.partition for folder in folders_before ^ set(table.folders)} == {
        "2024-03-01"
    }
    assert workspace.rows(
        "daily_revenue", "order_date", "n_orders", "n_late"
    ) == to_multiset([(date(2024, 3, 1), 2, 1), (date(2024, 3, 2), 1, 0)])

    workspace.run("daily_revenue_refresh")
    replayed_df = workspace.spark.createDataFrame(
        make_arrow_feed("shop_orders", orders)
    )
    DailyRevenue(workspace.spark, str(workspace.output)).advance(
        replayed_df, through=at("03-09")
    )
    assert workspace.table("daily_revenue").version == table.version


def test_late_order_at_the_watermark_is_not_dropped(workspace):
    columns = "order_id placed_ts received_ts"
    expired_order, retained_order, late_order = records(
        columns,
        (1, at("03-01"), at("03-01")),
        (2, at("03-02"), at("03-02 10:00")),
        (3, at("03-02"), at("03-02 10:00")),
    )
    lines = records("line_id order_id quantity unit_price", (1, 3, 2, Decimal(5)))
    workspace.run(
        "daily_revenue_refresh",
        shop_orders=[expired_order, retained_order],
        order_lines=lines,
    )
    workspace.run(
        "daily_revenue_refresh",
        shop_orders=[retained_order, late_order],
        order_lines=lines,
    )
    assert workspace.rows(
        "daily_revenue", "order_date", "n_orders", "revenue"
    ) == to_multiset([(date(2024, 3, 1), 1, 0), (date(2024, 3, 2), 2, 10)])


def test_net_amount_semi_joins_lines_before_aggregating(spark):
    def make_feed_df(feed_name, rows):
        return spark.createDataFrame(make_arrow_feed(feed_name, rows))

    lines = records(
        "line_id order_id quantity unit_price", *((i, i, i, 1) for i in range(9))
    )
    orders = records("order_id", (1,), (8,))
    result_df = with_net_amount(
        make_feed_df("shop_orders", orders), make_feed_df("order_lines", lines)
    )
    assert to_multiset(result_df.select("order_id", "net")) == to_multiset(
        [(1, 1), (8, 8)]
    )
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate") < plan.index("LeftSemi")


@pytest.mark.parametrize("job", ["settlement_file_load", "product_recommendations"])
def test_job_with_persisted_result_cleans_up_scratch_data(
    workspace, job, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "shopmill.sources.scratch.shared_root", lambda spark: str(tmp_path)
    )
    assert workspace.run(job, shop_orders=[]).collect() == []
    assert list((tmp_path / "shopmill").iterdir()) == []


def test_snapshots_are_point_in_time_and_rebuilt_independently(workspace):
    workspace.run(
        "account_snapshots",
        accounts=records("account_id segment", (1, "basic")),
        account_updates=records(
            "update_id account_id op changed_ts received_ts segment",
            (1, 1, "update", at("01-20"), at("02-01"), "plus"),
            (2, 1, "delete", at("03-31"), at("03-31")),
        ),
        shop_orders=records(
            "account_id placed_ts received_ts", (1, at("01-31"), at("02-02"))
        ),
        activity_log=records(
            "event_id account_id event_ts received_ts product_id",
            (1, 1, at("01-03 23:59"), at("01-04"), 5),
            *[
                (2, 1, at("01-04"), at("01-04"), 6),
                (3, 1, at("01-04 09:00"), at("01-31")),
            ]
            * 2,
        ),
    )
    february_files = set(workspace.output.glob("snapshots/*=2024-02-01/*"))
    march_range = {"first_month": date(2024, 3, 1), "last_month": date(2024, 3, 1)}
    paths = str(workspace.input), str(workspace.output)
    assert sorted(
        JOBS["account_snapshots"](workspace.spark, *paths, **march_range).collect()
    ) == [
        (date(2024, 2, 1), 1, "basic", 0, None, 2, 1, 1),
        (date(2024, 3, 1), 1, "plus", 1, at("01-31"), 0, 0, 0),
    ]
    assert set(workspace.output.glob("snapshots/*=2024-02-01/*")) == february_files


def test_compaction_splits_skewed_device_and_duplicate_events_across_files(workspace):
    keys = [(None if i % 7 == 0 else min(i % 50, 9), i) for i in range(4000)] + [
        (9, 1)
    ] * 3000
    events = records("device_id event_id", *keys)
    result_df = workspace.run_twice("activity_log_compaction", activity_log=events)
    index = sorted(workspace.rows("index").elements())
    assert to_multiset(result_df) == to_multiset(row[:-1] for row in index)
    assert [row[0] for row in index] == list(range(1, len(index) + 1))
    assert len(index) <= math.ceil(2 * len(keys) / 1000)

    stored_keys = []
    for _, n_rows, *key_bounds, file_name in index:
        file_data = pq.read_table(workspace.output / "events" / file_name).to_pydict()
        file_keys = list(zip(file_data["device_id"], file_data["event_id"]))
        assert (
            len(file_keys) == n_rows <= 2000
            and [*file_keys[0], *file_keys[-1]] == key_bounds
        )
        stored_keys += file_keys
    assert stored_keys == sorted(keys, key=lambda key: (key[0] is not None, key))


class TestErasure:
    # Synthetic personal data. Account 1 is deleted; account 2 was deleted and then recreated.
    events = records(
        "event_id account_id received_ts url",
        *[(1, 1, at("01-05"), "/private"), (2, 2, at("01-06")), (3, None, at("02-01"))]
        * 2,
    )
    orders = records(
        "order_id account_id received_ts note ship_to channel",
        (1, 1, at("01-05"), "private", {"country": "DE", "postcode": "private"}, "web"),
        (2, 2, at("01-06"), "kept", None, "app"),
    )
    updates = records(
        "update_id account_id op changed_ts",
        (1, 1, "delete", at("03-01")),
        (2, 2, "delete", at("03-01")),
        (3, 2, "insert", at("03-01")),
    )
    feeds = {"activity_log": events, "shop_orders": orders, "account_updates": updates}

    def assert_erased(self, workspace, report_df):
        assert (
            to_multiset(report_df)
            == workspace.rows("report")
            == to_multiset([(1, at("03-01"), 2, 1)])
        )
        assert workspace.rows(
            "activity_log", *SCHEMAS["activity_log"]
        ) == to_stored_rows(
            "activity_log", [event for event in self.events if event["account_id"] != 1]
        )
        redacted_order = self.orders[0] | {
            "account_id": None,
            "note": None,
            "ship_to": None,
        }
        assert workspace.rows("shop_orders", *SCHEMAS["shop_orders"]) == to_stored_rows(
            "shop_orders", [redacted_order, self.orders[1]]
        )

    def assert_no_file_keeps_the_data(self, workspace):
        for file in workspace.output.rglob("*.parquet"):
            assert "private" not in str(pq.ParquetFile(file).read().to_pylist())

    def test_erases_pii_from_all_output_files_without_modifying_input(self, workspace):
        write_feeds(workspace.input, **self.feeds)
        input_before = {file: file.read_bytes() for file in workspace.input.iterdir()}
        self.assert_erased(workspace, workspace.run_twice("deleted_account_erasure"))
        assert {
            file: file.read_bytes() for file in workspace.input.iterdir()
        } == input_before
        self.assert_no_file_keeps_the_data(workspace)
        assert workspace.table("activity_log").stale_folders() == []
        assert workspace.table("shop_orders").stale_folders() == []

    @pytest.mark.parametrize("n_commits", [0, 1, 2])
    def test_restart_produces_same_tables_and_report(
        self, workspace, stopping_after, n_commits
    ):
        with stopping_after(n_commits):
            workspace.run("deleted_account_erasure", **self.feeds)
        self.assert_erased(workspace, workspace.run("deleted_account_erasure"))
        self.assert_no_file_keeps_the_data(workspace)

    def test_later_erasure_fails_until_stale_files_are_removed(self, workspace):
        workspace.run("deleted_account_erasure", **self.feeds | {"account_updates": []})
        with pytest.raises(IncompleteErasureError) as exc_info:
            workspace.run("deleted_account_erasure", **self.feeds)
        assert [folder[-10:] for folder in exc_info.value.folders] == ["2024-01-05"] * 2
        for folder in exc_info.value.folders:
            shutil.rmtree(urlparse(folder).path)
        self.assert_erased(workspace, workspace.run("deleted_account_erasure"))
        self.assert_no_file_keeps_the_data(workspace)

    def test_raises_when_deleted_account_rows_remain(self, workspace, monkeypatch):
        monkeypatch.setattr(
            "shopmill.plans.accounts.erasure._without_events", lambda df, _: df
        )
        with pytest.raises(IncompleteErasureError):
            workspace.run("deleted_account_erasure", **self.feeds)
