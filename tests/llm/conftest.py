"""Fixtures that inspect the physical plans of the corpus operators."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import physical_plan


@pytest.fixture
def without_python(monkeypatch):
    """Fail Parquet writes that run Python on executors; return the check for final results."""
    original_write = DataFrameWriter.parquet

    def assert_jvm_only(df):
        assert not re.findall("Python|Pandas|Arrow|ExistingRDD", physical_plan(df))
        return df

    def check_and_write(writer, *args, **kwargs):
        assert_jvm_only(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
    return assert_jvm_only
