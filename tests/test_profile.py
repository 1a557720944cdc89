"""Tests for the column profile's shuffle partitioning and its handling of edge-case values."""

import re
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from shopmill.plans.quality.profile import feed_column_profile
from shopmill.session import clone_session
from tests.support import make_arrow_feed, at, physical_plan, records, write_feeds


@pytest.fixture
def counting_shuffle(monkeypatch, supplied_dir):
    """Run the profile job and return the keys and partition count of its value-count shuffle."""
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def run(spark, **options):
        feed_column_profile(spark, supplied_dir, **options)
        shuffle_keys, n_partitions = re.search(
            r"hashpartitioning\((.*?), (\d+)\)", plans[-1]
        ).groups()
        return set(re.findall(r"(\w+)#", shuffle_keys)), int(n_partitions)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return run


def test_shuffle_keys_exclude_table_and_column_names(spark, counting_shuffle):
    shuffle_keys, _ = counting_shuffle(spark)
    assert shuffle_keys == {"column_id", "number", "moment", "text"}


def test_shuffle_partitions_increase_when_input_exceeds_task_size(
    spark, counting_shuffle
):
    session = clone_session(spark, {"spark.sql.shuffle.partitions": "1"})
    original_conf = session.conf.getAll
    _, n_large_partitions = counting_shuffle(session, task_bytes=256 * 1024)
    _, n_small_partitions = counting_shuffle(session, task_bytes=32 * 1024)
    assert 1 < n_large_partitions < n_small_partitions / 2
    assert session.conf.getAll == original_conf


def test_profile_is_exact_for_extreme_values_duplicates_and_undeclared_columns(
    strained_spark, tmp_path
):
    lines = records(
        "line_id quantity unit_price",
        (2**63 - 1, 0, Decimal("9.50")),
        (2**63 - 1, 0, Decimal("9.50")),
        (-(2**63), None, Decimal("10.00")),
        (None, None, Decimal("-0.01")),
    )
    max_decimal = Decimal("9" * 36 + ".99")
    undeclared_columns = {
        "total": pa.array(
            [max_decimal, Decimal(0), Decimal(0), None], pa.decimal128(38, 2)
        ),
        "weight": pa.array([1.5, 1.5, 2.0, None]),
        "label": pa.array(["", "12", "a" * 64, None]),
        # DST gap: the session time zone skips from 02:00 to 03:00 on this day.
        "packed_ts": pa.array([at("03-10 02:30"), at("03-10 03:30"), None, None]),
    }
    feed = make_arrow_feed("order_lines", lines)
    for name, values in undeclared_columns.items():
        feed = feed.append_column(name, values)
    data_dir = write_feeds(tmp_path)
    pq.write_table(feed, tmp_path / "order_lines.parquet")

    profile = {
        row[:2]: row[2:]
        for row in feed_column_profile(strained_spark, data_dir).collect()
    }
    expected = {
        "line_id": (4, 1, 2, 2, -(2**63), 2**63 - 1, None, None, None),
        "quantity": (4, 2, 1, 2, 0, 0, None, None, None),
        "unit_price": (4, 0, 3, 2, Decimal("-0.01"), 10, None, None, None),
        "discount": (4, 4, 0, 0, None, None, None, None, None),
        "total": (4, 1, 2, 2, 0, max_decimal, None, None, None),
        "weight": (4, 1, 2, 2, None, None, None, None, None),
        "label": (4, 1, 3, 1, None, None, None, None, 64),
        "packed_ts": (
            4,
            2,
            2,
            1,
            None,
            None,
            at("03-10 02:30"),
            at("03-10 03:30"),
            None,
        ),
    }
    assert {name: profile["order_lines", name] for name in expected} == expected
