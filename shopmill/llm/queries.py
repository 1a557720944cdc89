"""Jobs that run each operator on a data directory with production settings and return flat reports.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    log1p,
    sha2,
    size,
    transform,
)

from shopmill.llm import spans
from shopmill.llm.corpus import utf8_bytes, word_count
from shopmill.llm.decontamination import find_leaks
from shopmill.llm.main_text import extract_main_text
from shopmill.llm.mixing import cyclic_weights, plan_mix
from shopmill.llm.near_duplicates import near_duplicate_groups
from shopmill.llm.pii import find_personal_data
from shopmill.llm.repeated_lines import remove_repeated_lines
from shopmill.llm.repeated_substrings import remove_repeated_substrings
from shopmill.llm.search import quantize, top_k_by_inner_product
from shopmill.llm.sharding import assign_shards
from shopmill.llm.steps import ensure_parallelism, checkpoint
from shopmill.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model, score_toxicity
from shopmill.sources.feeds import feed_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
N_SHARDS = 24
VECTOR_SCALE = 64
QUERY_EVERY = 20
N_NEIGHBOURS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(feed_path(data_dir, name))


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table with enough partitions to use every core for CPU-heavy text processing."""
    return ensure_parallelism(read_table(spark, data_dir, name))


def is_held_out() -> Column:
    """Check whether a document is in the 25% holdout set used to evaluate the classifier."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def log_length() -> Column:
    """Return log byte length as a sharding dimension, so each doubling is an equal step."""
    return log1p(length(utf8_bytes()))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words sampled per document, with cyclic source weights 5, 2, 1 and a 150% budget."""
    docs = read_table(spark, data_dir, "documents")
    sizes = checkpoint(docs.select("doc_id", "source", word_count().alias("size")))
    mix_plan = plan_mix(
        sizes,
        cyclic_weights(sizes, SOURCE_WEIGHTS),
        budget=MIX_BUDGET,
        max_epochs=MAX_EPOCHS,
        size=col("size"),
        identity=["doc_id"],
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return top_k_by_inner_product(queries, vectors, N_NEIGHBOURS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    groups = near_duplicate_groups(read_texts(spark, data_dir))
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text without duplicate lines and passages, along with the removed byte ranges."""
    cleaned = remove_repeated_lines(read_texts(spark, data_dir))
    return cleaned.select(
        "doc_id",
        spans.total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        _format_records(col("removed"), "start", "end").alias("removed"),
        "text",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the held-out labels."""
    docs = read_texts(spark, data_dir)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(read_texts(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked certain."""
    annotated = find_personal_data(read_texts(spark, data_dir))
    all_spans = col("personal_data")
    fields = ("kind", "start", "end")
    certain_spans = F.filter(all_spans, lambda span: span.is_certain)

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(certain_spans, lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    return annotated.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(_format_records(certain_spans, *fields), 256).alias("base_sha256"),
        _format_records(all_spans, *fields).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity."""
    docs = read_texts(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_leaks(docs, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        _format_records(col("leaks"), "item_id", "first_word").alias("items"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, by language and length."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(utf8_bytes())
    )
    return assign_shards(docs, ["lang", log_length()], n_shards=N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; report bytes removed and a digest of the remaining text."""
    cleaned = remove_repeated_substrings(read_texts(spark, data_dir), length=100)
    return cleaned.select(
        "doc_id",
        length(utf8_bytes()).cast("long").alias("n_bytes"),
        spans.total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _format_records(records: Column, *fields: str) -> Column:
    """Format an array of structs as a string, joining fields with colons and records with commas."""
    joined = transform(
        records, lambda record: concat_ws(":", *(record[f] for f in fields))
    )
    return array_join(joined, ",")


JOBS = (
    source_mix,
    nearest_vectors,
    near_duplicates,
    repeated_lines,
    toxicity_scores,
    page_texts,
    personal_data,
    benchmark_leaks,
    shard_assignments,
    repeated_substrings,
)
