"""Helpers for generating synthetic texts and small document DataFrames."""

from __future__ import annotations

import string
from random import Random

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "doc doc_order text_hash start data runs spans lot slice origin rank node a.b".split()


def random_words(seed, n):
    """Return ``n`` random seven-letter words; duplicates are extremely unlikely."""
    rng = Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(n)]


def random_text(seed, n):
    return " ".join(random_words(seed, n))


def make_documents(spark, rows):
    """Create a DataFrame from tuples of doc_id, text and optionally source and lang."""
    columns = ("doc_id", "text", "source", "lang")
    schema = pa.schema(
        {name: pa.int64() if name == "doc_id" else pa.string() for name in columns}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, r)) for r in rows], schema)
    )


def with_conflicting_columns(df, *extra_columns):
    """Add columns that collide with internal column names, each holding its own name."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def assert_conflicting_columns_intact(rows):
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
