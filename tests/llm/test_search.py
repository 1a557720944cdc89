"""Test top-k vector search against brute-force scoring of every pair."""

import math
from random import Random

import pyarrow as pa
import pytest

from shopmill.llm.queries import nearest_vectors
from shopmill.llm.search import MAX_SCORE, quantize, top_k_by_inner_product
from tests.llm import brute_force
from tests.llm.texts import with_conflicting_columns
from tests.support import to_multiset, read_feed_rows


def table(spark, rows, element_type=pa.int64()):
    ids, vectors = zip(*rows)
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "vector": pa.array(vectors, pa.list_(element_type))})
    )


def test_matches_brute_force_on_supplied_embeddings(spark, supplied_dir):
    rows = read_feed_rows(supplied_dir, "embeddings")
    vectors = {
        row["vec_id"]: brute_force.quantized(row["embedding"], 64) for row in rows
    }
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0}
    result = nearest_vectors(spark, supplied_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert to_multiset(result) == to_multiset(brute_force.top_k(queries, vectors, 20))


@pytest.mark.parametrize("magnitude", [2, 2**28])
def test_breaks_ties_across_blocks_by_smallest_id(spark, magnitude):
    rng = Random(magnitude)
    values = [-magnitude, 0, magnitude - 1, magnitude]
    vectors = {
        i: rng.choices(values, k=3) if i % 3 else [magnitude, 1, 0] for i in range(150)
    }
    queries = {i: vectors[i] for i in range(0, 150, 2)} | {-1: [0, 0, 0]}
    input_dfs = (
        table(spark, vectors_by_id.items()) for vectors_by_id in (queries, vectors)
    )
    result = top_k_by_inner_product(*input_dfs, k=7, block_rows=40)
    assert to_multiset(result) == to_multiset(brute_force.top_k(queries, vectors, 7))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {1: [0.5, -0.26], 2: [-0.01], 3: [], 4: [1.0, 1.0, 1.0], 9: [2.0**50]}
    invalid = [(5, None), (6, [None, 1.0]), (7, [math.nan]), (8, [-math.inf])]
    df = table(
        spark, [*valid.items(), *valid.items(), *invalid, (None, [1.0])], pa.float32()
    )
    df = with_conflicting_columns(df, "floor", "score")
    df = df.withColumn("vector", quantize("vector", 4))
    vectors = {
        vec_id: brute_force.quantized(vector, 4) for vec_id, vector in valid.items()
    }
    expected = brute_force.top_k(vectors, vectors, 20)
    assert to_multiset(top_k_by_inner_product(df, df, 20)) == to_multiset(expected)
    assert top_k_by_inner_product(df, df.filter("vec_id BETWEEN 5 AND 8"), 20).isEmpty()


def test_clamps_scores_that_overflow_int64(spark):
    df = table(spark, [(1, [2**62, 1]), (2, [2**62, 0]), (3, [-4, 0]), (4, [0, 5])])
    result = sorted(top_k_by_inner_product(df.filter("vec_id = 1"), df, 3).collect())
    assert result == [(1, 1, 2, MAX_SCORE), (1, 2, 4, 5), (1, 3, 3, -MAX_SCORE)]
