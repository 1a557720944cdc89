"""Shared helpers for corpus operators: document keys and pass-through of input columns.

Operators work on a few internal columns while the original row is packed into the ``doc`` struct.
This prevents name collisions between input columns and internal ones.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

# Non-null key, equal only for rows with the same id and text. Rows with a null id sort last.
DOC_KEY = ["doc_order", "text_hash"]
DOC_KEY_SCHEMA = "doc_order long, text_hash long"
MAX_DOC_ID = 2**63 - 1

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def select_with_doc_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given columns together with :data:`DOC_KEY`."""
    doc_order = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
    return docs.select(
        doc_order.alias("doc_order"), xxhash64("text").alias("text_hash"), *columns
    )


def pack_doc() -> Column:
    """Pack all input columns into the ``doc`` struct."""
    return struct("*").alias("doc")


def unpack_doc(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Unpack the ``doc`` struct and append ``extra_columns``, replacing any of the same name."""
    field_names = [
        name
        for name in df.schema["doc"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(col("doc")[name].alias(name) for name in field_names),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def join_doc_annotations(docs: DataFrame, doc_annotations: DataFrame) -> DataFrame:
    """Pack each row into ``doc`` and left join annotations, which must be unique per key."""
    return select_with_doc_key(docs, pack_doc()).join(doc_annotations, DOC_KEY, "left")


def utf8_bytes(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def array_literal(value: Any, data_type: str) -> Column:
    """Build a constant array from a single JSON literal instead of one literal per element."""
    return from_json(lit(json.dumps(value)), data_type)
