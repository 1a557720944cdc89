"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

If two 16-chunk signatures differ in at most 31 symbols, at least one chunk differs in at most one.
Each chunk is therefore indexed once per symbol, with that symbol masked out, so every such pair
shares a bucket. Pairs with a similarity of 0.75 exceed that distance about once in 70,000 cases,
and pairs at 0.8 once in 12 million. Every match is verified against the full shingle sets.

The cost is linear in group size. Identical sets are first deduplicated to one representative. Each
bucket's members are then compared only with its first member, which connects most of a group. The
remaining unconnected pairs in each bucket are filtered in tiles of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from shopmill.llm import minhash
from shopmill.llm.corpus import array_literal, unpack_doc, utf8_bytes, pack_doc
from shopmill.llm.steps import limit_arrow_batch_size, checkpoint, checkpoint_with_count
from shopmill.operators.components import connected_components
from shopmill.operators.ranking import get_latest_records, top_k
from shopmill.operators.skew import HotKey, find_hot_keys, salted_join
from shopmill.sources.scratch import discard


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    ``percent`` is the minimum Jaccard similarity between two sets of ``shingle_words``-word
    shingles. Well below 75, set ``chunk_errors`` to 2 to avoid missing matches near the threshold.
    """

    percent: int = 75
    shingle_words: int = 5
    chunk_errors: int = 1
    tile_rows: int = 512

    def __post_init__(self) -> None:
        if (
            not 50 <= self.percent <= 100
            or not 0 <= self.chunk_errors < minhash.CHUNK_SYMBOLS
        ):
            raise ValueError(
                f"The similarity must be 50 to 100 and the errors 0 to 3: {self}"
            )

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to be compared."""
        return minhash.N_CHUNKS * (self.chunk_errors + 1) - 1

    def allows(self, left: Column, right: Column) -> Column:
        return minhash.may_be_similar(left, right, self.max_distance, self.percent)


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the lowest id in its group.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle
    width forms a single shingle. Null texts and texts without words never match. Rows with a null
    id are ignored. Rows that share an id are deduplicated, keeping the text with the highest hash.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        utf8_bytes().alias("text"),
    )
    raw_sketches = texts.mapInArrow(
        partial(minhash.sketch_texts, width=config.shingle_words),
        f"doc_id long, text_hash long, {minhash.SKETCH_SCHEMA}",
    )
    sketches = checkpoint(get_latest_records(raw_sketches, ["doc_id"], ["text_hash"]))
    sketch = struct("n_shingles", "signature", "parity")
    representatives = checkpoint(
        sketches.filter("n_shingles > 0")
        .groupBy("set_hash")
        .agg(F.min("doc_id").alias("doc_id"), any_value(sketch).alias("sketch"))
    )
    labelled = _with_component(
        representatives, _find_components(representatives, texts, config)
    )
    return salted_join(
        sketches.select("doc_id", "n_shingles", "set_hash"),
        labelled.select("set_hash", "component"),
        ["set_hash"],
    ).select(
        "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from :func:`near_duplicate_groups`, choosing the lowest id.

    All rows with a null id are kept. The output has the same columns as the input.
    """
    root_ids = (
        near_duplicate_groups(docs, config)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    root_docs = docs.select("doc_id", pack_doc()).join(
        checkpoint(root_ids), "doc_id", "left_semi"
    )
    order = [xxhash64("doc.text").desc(), xxhash64(col("doc").cast("string"))]
    return unpack_doc(top_k(root_docs, ["doc_id"], order, 1, "rank")).union(
        docs.filter("doc_id IS NULL")
    )


def _find_components(
    representatives: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for each representative connected to a lower id."""
    members, n_members = checkpoint_with_count(_bucket_members(representatives, config))
    candidate_texts = texts.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    texts = checkpoint(get_latest_records(candidate_texts, ["doc_id"], ["text_hash"]))
    filter_similar = partial(
        minhash.similar_pairs, width=config.shingle_words, percent=config.percent
    )

    def verify_pairs(candidates: DataFrame) -> tuple[DataFrame, int]:
        with_texts = _enrich_pairs(candidates, texts, "text")
        return checkpoint_with_count(
            with_texts.mapInArrow(filter_similar, "low long, high long")
        )

    other_members = members.filter("doc_id != first_id")
    star_pairs = other_members.select(
        col("first_id").alias("low"), col("doc_id").alias("high")
    ).distinct()
    candidate_pairs = _enrich_pairs(star_pairs, representatives, "sketch").filter(
        config.allows(col("low_sketch"), col("high_sketch"))
    )
    edges, _ = verify_pairs(candidate_pairs)
    components = connected_components(edges, "low", "high")

    unresolved = _filter_unresolved_buckets(
        _with_component(other_members, components),
        find_hot_keys(members, ["bucket"], n_members),
    )
    unresolved = checkpoint(
        unresolved.join(representatives.select("doc_id", "sketch"), "doc_id")
    )
    edges, n_edges = verify_pairs(_find_unconnected_candidates(unresolved, config))
    for intermediate in (members, texts, unresolved):
        discard(intermediate)
    return (
        connected_components(edges.union(components), "low", "high")
        if n_edges
        else components
    )


def _bucket_members(representatives: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, ``chunk``, ``doc_id`` and ``first_id``, excluding singleton buckets."""
    masks = array_literal(minhash.error_masks(config.chunk_errors), "array<long>")
    bucket = xxhash64("chunk", "mask", col("symbols").bitwiseAND(col("mask")))
    entries = (
        representatives.select(
            "doc_id", posexplode("sketch.signature").alias("chunk", "symbols")
        )
        .withColumn("mask", explode(masks))
        .select(bucket.alias("bucket"), "chunk", "doc_id")
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    return salted_join(
        entries, checkpoint(shared_buckets.drop("n_members")), ["bucket"], "inner"
    )


def _enrich_pairs(pairs: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    """Add ``low_<column>`` and ``high_<column>`` from a lookup table with one row per document."""
    pairs, n_pairs = checkpoint_with_count(pairs.select("low", "high"))
    enriched = pairs
    for join_key in ("high", "low"):
        keyed_lookup = lookup.select(
            col("doc_id").alias(join_key), col(column).alias(f"{join_key}_{column}")
        )
        enriched = salted_join(
            enriched,
            keyed_lookup,
            [join_key],
            "inner",
            find_hot_keys(pairs, [join_key], n_pairs),
        )
    return enriched


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _filter_unresolved_buckets(
    members: DataFrame, hot_buckets: list[HotKey]
) -> DataFrame:
    """Keep buckets that span multiple components, and flag members outside the largest one."""
    buckets = (
        members.groupBy("bucket", "component")
        .agg(count("*").alias("n"))
        .groupBy("bucket")
        .agg(
            F.max(struct("n", "component")).component.alias("largest"),
            F.sum("n").alias("n_members"),
            (F.sum("n") - F.max("n")).alias("n_outsiders"),
        )
        .filter("n_outsiders > 0")
    )
    unresolved = salted_join(
        members, checkpoint(buckets), ["bucket"], "inner", hot_buckets
    )
    is_outside_largest = col("component") != col("largest")
    return unresolved.withColumn("is_outsider", is_outside_largest).drop(
        "largest", "first_id"
    )


def _find_unconnected_candidates(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs that share a bucket but belong to different components.

    Members outside a bucket's largest component are compared with all of its members. Each pair is
    considered only in its first matching chunk.
    """

    def assign_tiles(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        n_tiles, n_replicas = (
            ceil(col(f"n_{axis}") / config.tile_rows)
            for axis in (hashed_axis, replicated_axis)
        )
        return df.select(
            "*",
            pmod(xxhash64("doc_id"), n_tiles).alias(hashed_axis),
            explode(sequence(lit(0), n_replicas - 1)).alias(replicated_axis),
        )

    minority_members = assign_tiles(
        members.filter("is_outsider"), "outsiders", "members"
    ).alias("one")
    all_members = assign_tiles(members, "members", "outsiders").alias("other")
    sketches = (col("one.sketch"), col("other.sketch"))
    ids = ("one.doc_id", "other.doc_id")
    errors = enumerate(minhash.chunk_errors(*sketches))
    first_chunk = coalesce(
        *(when(n <= config.chunk_errors, chunk) for chunk, n in errors)
    )
    is_candidate = (
        when(expr("one.component = other.component"), False)
        .when(expr("other.is_outsider AND one.doc_id > other.doc_id"), False)
        .when(first_chunk != col("one.chunk"), False)
        .otherwise(config.allows(*sketches))
    )
    pairs = minority_members.join(
        all_members, ["bucket", "outsiders", "members"]
    ).filter(is_candidate)
    return pairs.select(
        least(*ids).alias("low"), greatest(*ids).alias("high")
    ).distinct()
