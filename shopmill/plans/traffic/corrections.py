"""Spelling suggestions for search terms.

Candidates are generated by symmetric deletion to avoid a cross join: two terms within edit distance
2 become equal after deleting at most two characters from each. Terms that produce the same variant
by deleting the same positions are equally close to a term matched through it, so only the most
frequent is kept. This bounds the candidates per variant. Very long terms have too many deletion
variants, so they are split into three segments that serve as join keys instead: two edits leave at
least one segment intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    floor,
    greatest,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from shopmill.operators.skew import salted_join
from shopmill.plans.traffic.events import read_events, extract_searches
from shopmill.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2
MAX_SHORT_TERM_LENGTH = 40


def search_term_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a more frequent term at edit distance 1 or 2 for each search term.

    Candidates are ranked by smallest distance, then highest search count, then code point order.
    Terms are lowercased and trimmed. Terms without a suggestion are omitted.
    """
    searches_by_term = extract_searches(read_events(spark, data_dir)).groupBy("term")
    terms = materialize(
        searches_by_term.agg(count_distinct("event_id").alias("n")).hint("rebalance")
    )
    terms = terms.filter("term != ''")
    length = F.length("term")

    candidate_keys = _generate_deletion_keys(
        terms.filter(length <= MAX_SHORT_TERM_LENGTH + MAX_EDIT_DISTANCE)
    ).union(
        _generate_segment_keys(
            terms.filter(length > MAX_SHORT_TERM_LENGTH - MAX_EDIT_DISTANCE), slack=0
        )
    )
    rank_key = struct((-col("n")).alias("minus_n"), col("term").alias("suggestion"))
    candidates = candidate_keys.groupBy("key", "way").agg(
        F.min(rank_key).alias("offer")
    )
    query_keys = _generate_deletion_keys(
        terms.filter(length <= MAX_SHORT_TERM_LENGTH)
    ).union(
        _generate_segment_keys(
            terms.filter(length > MAX_SHORT_TERM_LENGTH), slack=MAX_EDIT_DISTANCE
        )
    )
    return (
        salted_join(
            query_keys.drop("way"),
            candidates.select("key", "offer.*"),
            ["key"],
            "inner",
        )
        .filter(col("minus_n") < -col("n"))
        .withColumn("distance", levenshtein("term", "suggestion", MAX_EDIT_DISTANCE))
        .filter("distance > 0")
        .groupBy("term", col("n").alias("n_searches"))
        .agg(F.min(struct("distance", "minus_n", "suggestion")).alias("best"))
        .withColumn("n_suggestion_searches", -col("best.minus_n"))
        .select(
            "term",
            "best.suggestion",
            "best.distance",
            "n_searches",
            "n_suggestion_searches",
        )
    )


def _explode_range(low: Column | int, high: Column | int) -> Column:
    return explode(sequence(lit(low), lit(high)))


def _generate_deletion_keys(terms: DataFrame) -> DataFrame:
    """Generate a join key for each variant of a term with up to two characters deleted.

    ``key`` is the hash of the variant and ``way`` is the hash of the deleted positions.
    """

    def delete_char(position_col: str, text: Column) -> Column:
        return when(
            col(position_col) > 0, overlay(text, lit(""), position_col, 1)
        ).otherwise(text)

    positions = terms.withColumn(
        "later", _explode_range(0, F.length("term"))
    ).withColumn("earlier", _explode_range(0, greatest(col("later") - 1, lit(0))))
    key = xxhash64(delete_char("earlier", delete_char("later", col("term"))))
    return positions.select(
        "term", "n", key.alias("key"), xxhash64("earlier", "later").alias("way")
    )


def _generate_segment_keys(terms: DataFrame, slack: int) -> DataFrame:
    """Generate join keys for a term's three segments.

    The keys cover every change in term length and segment offset that ``slack`` edits can cause.
    """
    target_length = col("size")
    segment_width = floor(col("size") / (MAX_EDIT_DISTANCE + 1))
    start = greatest(col("third") * segment_width + col("shift"), lit(0))
    key = xxhash64(target_length, "third", substring("term", start + 1, segment_width))
    return (
        terms.withColumn(
            "size", _explode_range(F.length("term") - slack, F.length("term") + slack)
        )
        .withColumn("third", _explode_range(0, MAX_EDIT_DISTANCE))
        .withColumn("shift", _explode_range(-slack, slack))
        .select("term", "n", key.alias("key"), xxhash64("term").alias("way"))
    )
