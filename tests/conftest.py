"""Shared fixtures for the Spark session, supplied datasets and generated messy feeds."""

from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from shopmill.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from shopmill.session import create_local_session
from shopmill.sources.files import FileSystem
from tests.messy_feeds import generate_messy_feeds
from tests.support import write_feeds

# Force small inputs through the large-scale code paths: a few rows make a hot key and broadcast joins
# are disabled. The time zone has a DST gap on 10 March 2024, which the messy feeds cover.
STRESS_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "3",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(4, {"spark.log.level": "ERROR"})
    yield session
    session.stop()


@pytest.fixture
def strained_spark(spark):
    original_settings = {key: spark.conf.get(key, None) for key in STRESS_SETTINGS}
    for key, value in STRESS_SETTINGS.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["spark", "strained_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


def get_test_data_dir(scale_factor):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def supplied_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_supplied_dir():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("messy"), **generate_messy_feeds(seed=1))


@pytest.fixture
def stopping_after(monkeypatch):
    """Return a context manager that injects a failure after the given number of commits."""
    original_create_text = FileSystem.create_text

    @contextmanager
    def fail_after_commits(n_commits):
        remaining_commits = iter(range(n_commits))

        def create_text_or_fail(fs, path, text):
            if next(remaining_commits, None) is None:
                raise InterruptedError("stopped by the test")
            original_create_text(fs, path, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(FileSystem, "create_text", create_text_or_fail)
            yield

    return fail_after_commits
