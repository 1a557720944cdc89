"""Test that shuffle files are deleted when their query completes."""

import time

from shopmill.sources.scratch import SHUFFLE_CLEANUP_SETTING, discarding_shuffles


def list_shuffle_files(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    return {
        path
        for path in disk_manager.getAllFiles().mkString("\n").split("\n")
        if "/shuffle_" in path
    }


def test_cleanup_deletes_only_shuffle_files_created_in_context(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    initial_files = list_shuffle_files(spark)
    existing_df = spark.range(100).repartition(3)
    existing_df.collect()
    retained_files = list_shuffle_files(spark) - initial_files

    with discarding_shuffles(spark):
        scoped_df = spark.range(200).repartition(3)
        assert len(scoped_df.collect()) == 200
    deadline = time.monotonic() + 30
    while (
        list_shuffle_files(spark) - initial_files != retained_files
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert list_shuffle_files(spark) - initial_files == retained_files != set()
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
