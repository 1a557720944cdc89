"""Input table schemas and a reader that validates files against them.

Feed rows with the same id (``event_id``, ``line_id``, ``update_id``) are exact duplicates caused by
redelivery. Jobs therefore deduplicate with ``distinct()`` on the id plus the columns they need,
which removes duplicates within each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, dict[str, str]] = {
    "activity_log": {
        "event_id": "bigint",
        "event_ts": "timestamp_ntz",
        "received_ts": "timestamp_ntz",
        "account_id": "bigint",
        "device_id": "bigint",
        "event_type": "string",
        "product_id": "bigint",
        "latency_ms": "int",
        "url": "string",
        "props": "string",
    },
    "shop_orders": {
        "order_id": "bigint",
        "account_id": "bigint",
        "placed_ts": "timestamp_ntz",
        "received_ts": "timestamp_ntz",
        "channel": "string",
        "currency": "string",
        "payment_ref": "string",
        "ship_to": "struct<country:string,postcode:string>",
        "note": "string",
        "was_returned": "boolean",
    },
    "order_lines": {
        "line_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
        "discount": "decimal(3,2)",
    },
    "settlement_lines": {
        "row_id": "bigint",
        "file_name": "string",
        "raw_line": "string",
    },
    "accounts": {
        "account_id": "bigint",
        "email": "string",
        "country": "string",
        "segment": "string",
        "created_ts": "timestamp_ntz",
        "referred_by": "bigint",
    },
    "account_updates": {
        "update_id": "bigint",
        "account_id": "bigint",
        "op": "string",
        "changed_ts": "timestamp_ntz",
        "received_ts": "timestamp_ntz",
        "email": "string",
        "country": "string",
        "segment": "string",
    },
    "products": {
        "product_id": "bigint",
        "category_id": "bigint",
        "title": "string",
        "list_price": "decimal(10,2)",
        "tags": "array<string>",
    },
    "categories": {
        "category_id": "bigint",
        "parent_id": "bigint",
        "category_name": "string",
    },
    "fx_rates": {
        "rate_id": "bigint",
        "currency": "string",
        "rate_date": "date",
        "eur_rate": "decimal(10,6)",
    },
    "region": {"r_regionkey": "int", "r_name": "string"},
    "nation": {"n_nationkey": "int", "n_name": "string", "n_regionkey": "int"},
    "customer": {
        "c_custkey": "bigint",
        "c_name": "string",
        "c_nationkey": "int",
        "c_acctbal": "double",
    },
    "orders": {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderstatus": "string",
        "o_orderdate": "timestamp_ntz",
    },
    "lineitem": {
        "l_orderkey": "bigint",
        "l_quantity": "double",
        "l_extendedprice": "double",
        "l_discount": "double",
        "l_returnflag": "string",
        "l_linestatus": "string",
    },
}


class SchemaMismatch(ValueError):
    """Raised when an input table does not match its declared schema."""


def feed_path(data_dir: str, feed_name: str) -> str:
    """Return the path of a feed's Parquet file or folder, named ``<feed_name>.parquet``."""
    return f"{data_dir}/{feed_name}.parquet"


def declared_schema(feed_name: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in SCHEMAS[feed_name].items()
    )


def read_feed(
    spark: SparkSession, data_dir: str, feed_name: str, *, exact: bool = False
) -> DataFrame:
    """Read an input table, or raise :class:`SchemaMismatch` listing all schema violations.

    Undeclared columns are passed through, or treated as violations if ``exact`` is set.
    """
    path = feed_path(data_dir, feed_name)
    df = spark.read.parquet(path)
    expected_types = SCHEMAS[feed_name]
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    ]
    if exact:
        errors += [
            f"{column} is not declared"
            for column in actual_types
            if column not in expected_types
        ]
    if errors:
        raise SchemaMismatch(
            f"{path} does not match the schema of {feed_name}: {'; '.join(errors)}"
        )
    return df
