"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import math
import threading
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shopmill.jobs import Job, load_reference_sql
from shopmill.sources.feeds import SCHEMAS, feed_path

Rows = Iterable[Mapping[str, Any]]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(3,2)": pa.decimal128(3, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(10,6)": pa.decimal128(10, 6),
    "array<string>": pa.list_(pa.string()),
    "struct<country:string,postcode:string>": pa.struct(
        {"country": pa.string(), "postcode": pa.string()}
    ),
}
SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def at(text: str) -> datetime:
    """Parse a string such as ``03-01 10:30`` as a timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by column name; rows may omit trailing columns."""
    return [dict(zip(columns.split(), row)) for row in rows]


def make_arrow_feed(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the feed's declared schema; missing columns are null."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_feeds(data_dir: Path, **rows: Rows) -> str:
    """Write every input table to ``data_dir``; tables that are not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_feed(name, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_feed_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table without Spark."""
    return pq.read_table(feed_path(data_dir, name)).to_pylist()


def is_on_disk(rows: DataFrame) -> bool:
    return all(Path(urlparse(file).path).exists() for file in rows.inputFiles())


def physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def lose_executors(rows: DataFrame) -> None:
    """Simulate executor loss by removing all shuffle outputs and cached blocks.

    This is a no-op when called from a thread pool, where steps run concurrently.
    """
    if not threading.current_thread().name.startswith("ThreadPoolExecutor"):
        jsc = rows.sparkSession._jsc
        spark_env = jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)


def count_scanned_rows(rows: DataFrame) -> int:
    """Execute a single-table filter query and return the output row count of its scan node."""
    rows.collect()
    scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset of tuples for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, allowing floating-point error from summation order."""

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left: Any, right: Any) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9)
        return left == right

    actual = sorted(actual, key=non_float_key)
    expected = sorted(expected, key=non_float_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"got {tuple(actual_row)}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, job: Job, data_dir: str) -> None:
    """Assert that column names, types and rows match the output of the job's reference SQL."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_reference_sql(job))
        duckdb_types = [str(dtype).lower() for dtype in expected.types]
        spark_types = [SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in duckdb_types]
        assert result.dtypes == list(zip(expected.columns, spark_types))
        assert_same_rows(result.collect(), expected.fetchall())
