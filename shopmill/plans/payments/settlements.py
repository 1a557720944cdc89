"""Load the provider's settlement files, which have five pipe-delimited fields per line."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    size,
    split,
    trim,
    trunc,
    when,
)

from shopmill.operators.skew import salted_join
from shopmill.sources.feeds import read_feed
from shopmill.sources.outputs import publish
from shopmill.sources.scratch import discarding_scratch, materialize, new_scratch_path
from shopmill.threads import run_concurrently

FIELDS = ("txn_ref", "payment_ref", "settled_on", "amount", "memo")
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_PATTERN = r"\A-?[0-9]{1,12}\.[0-9]{2}\z"
EARLIEST_DATE = date(1900, 1, 1)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed :data:`FIELDS` and set ``fault`` on invalid lines.

    Every pipe is a delimiter: the provider does not quote fields, so quotes are treated as text.
    """
    raw_fields = {
        name: trim(get("_fields", index)) for index, name in enumerate(FIELDS)
    }
    typed_fields = {
        **raw_fields,
        "settled_on": when(
            raw_fields["settled_on"].rlike(DATE_PATTERN),
            raw_fields["settled_on"].try_cast("date"),
        ),
        "amount": when(
            raw_fields["amount"].rlike(AMOUNT_PATTERN),
            raw_fields["amount"].try_cast("decimal(14,2)"),
        ),
    }
    parse_error = (
        when(size("_fields") != len(FIELDS), "bad_shape")
        .when(raw_fields["settled_on"] == "settled_on", "header")
        .when((col("txn_ref") == "") | (col("payment_ref") == ""), "bad_ref")
        .when(isnull("settled_on") | (col("settled_on") < EARLIEST_DATE), "bad_date")
        .when(isnull("amount"), "bad_amount")
    )
    return (
        lines.withColumn("_fields", split("raw_line", r"\|"))
        .withColumns(typed_fields)
        .withColumn("fault", parse_error)
        .withColumns({name: when(isnull("fault"), col(name)) for name in FIELDS})
        .drop("_fields")
    )


@discarding_scratch()
def settlement_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load settlement files into a typed table, applying corrections and quarantining bad lines.

    The latest valid line for each transaction is ``loaded`` and earlier ones are ``superseded``.
    Writes the ``settlements`` table, partitioned by ``settled_month``, and the ``quarantine``
    table; both exclude header lines. Writes and returns the ``outcomes`` table covering all lines.
    """
    output_dir = output_dir or new_scratch_path(spark, "settlement_file_load")
    parsed = materialize(
        parse_lines(read_feed(spark, data_dir, "settlement_lines")).withColumn(
            "raw_line", when(isnotnull("fault"), col("raw_line"))
        )
    )
    duplicate_txns = (
        parsed.groupBy("txn_ref")
        .agg(F.max("row_id").alias("last_row_id"), count("txn_ref").alias("n_sent"))
        .filter(col("n_sent") > 1)
    )
    load_status = when(col("row_id") < col("last_row_id"), "superseded").otherwise(
        "loaded"
    )
    outcome = coalesce("fault", load_status)
    classified = salted_join(parsed, duplicate_txns, ["txn_ref"]).withColumn(
        "outcome", outcome
    )

    loaded = classified.filter(col("outcome") == "loaded").select(
        "row_id",
        "file_name",
        *FIELDS,
        trunc("settled_on", "month").alias("settled_month"),
    )
    rejected = parsed.filter(col("fault") != "header").select(
        "row_id", "file_name", "raw_line", col("fault").alias("reason")
    )
    outcomes = classified.select(
        "row_id", "outcome", "txn_ref", "payment_ref", "settled_on", "amount"
    )
    published_outcomes, *_ = run_concurrently(
        spark,
        lambda: publish(outcomes, f"{output_dir}/outcomes"),
        lambda: publish(
            loaded, f"{output_dir}/settlements", partition_by="settled_month"
        ),
        lambda: publish(rejected, f"{output_dir}/quarantine"),
    )
    return published_outcomes
