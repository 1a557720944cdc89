"""Strict, type-aware parsing of JSON objects stored in a string column."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomized per process so that input data cannot spoof the sentinel.
END_SENTINEL = f"end_{uuid.uuid4().hex}"


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse text using ``schema`` (a DDL field list); null unless it is exactly one JSON object.

    Declare scalar fields as ``variant`` and pass them to :func:`variant_to_string` or
    :func:`variant_to_int`, since other types would coerce between numbers and strings.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped
    in an array with a sentinel, which is the second element only if the text is one complete value.
    """
    wrapped_json = concat(lit("["), text, lit(f',{{"{END_SENTINEL}":true}}]'))
    # The variant parser rejects duplicate keys, so rejects fall back to the slower `from_json`.
    # That misses errors inside the fields it extracts, so first validate without extracting any.
    sentinel_check = from_json(
        wrapped_json, f"array<struct<{END_SENTINEL} boolean>>", STRICT_JSON_OPTIONS
    )
    fallback = when(get(sentinel_check, 1)[END_SENTINEL], from_json(text, schema))

    def extract_fields(variant: Column) -> Column:
        is_complete = try_variant_get(variant, f"$[1].{END_SENTINEL}", "boolean")
        fields = try_variant_get(variant, "$[0]", f"struct<{schema}>")
        return when(is_complete, fields).otherwise(fallback)

    # Binding the variant to a lambda variable parses it once, however often it is referenced.
    return get(transform(array(try_parse_json(wrapped_json)), extract_fields), 0)


def variant_to_string(variant: Column) -> Column:
    """Return the ``variant`` as a string if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def variant_to_int(variant: Column) -> Column:
    """Return the ``variant`` as an int if it is an in-range integer literal, otherwise null."""
    return when(schema_of_variant(variant) == "BIGINT", variant.try_cast("int"))
