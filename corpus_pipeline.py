"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output, and the directory containing the ``labels``
and ``benchmark`` tables. All stages but the last preserve the input schema, including extra
columns. Empty input produces empty output. See each operator's docstring for its full semantics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmill.llm.decontamination import drop_contaminated
from shopmill.llm.mixing import cyclic_weights, mix_sources
from shopmill.llm.near_duplicates import drop_near_duplicates
from shopmill.llm.queries import (
    MAX_EPOCHS,
    MIX_BUDGET,
    N_SHARDS,
    SOURCE_WEIGHTS,
    is_held_out,
    log_length,
    read_table,
    read_texts,
)
from shopmill.llm.sharding import assign_shards
from shopmill.llm.toxicity import drop_toxic, fit_toxicity_model
from shopmill.sources.scratch import discarding_scratch, new_scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are treated as non-toxic."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, fit_toxicity_model(docs, train_labels))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group. Rows with no id or no words are always kept."""
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, including null, to their target weights, using each row at most twice."""
    weights = cyclic_weights(docs, SOURCE_WEIGHTS)
    return mix_sources(docs, weights, budget=MIX_BUDGET, max_epochs=MAX_EPOCHS)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every row, even duplicates and rows without text."""
    return assign_shards(docs, ["lang", "source", log_length()], n_shards=N_SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with discarding_scratch():
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs
