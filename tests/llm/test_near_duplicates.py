"""Tests for near-duplicate detection against a brute-force pairwise comparison of shingle sets."""

from random import Random

import pytest

from shopmill.llm import minhash
from shopmill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from shopmill.llm.queries import near_duplicates
from tests.llm import brute_force
from tests.llm.texts import (
    assert_conflicting_columns_intact,
    make_documents,
    random_text,
    random_words,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_feed_rows


def make_edge_case_texts():
    rng, words = Random(3), random_words("chain", 400)
    chain = [" ".join(words[start : start + 104]) for start in range(0, 280, 14)]
    words = random_words("edge", 104)
    at_threshold = [" ".join(words), " ".join(words[:79]), " ".join(words[26:])]
    words, edited_variants = random_words("family", 130), []
    for variant_id in range(120):
        edit_positions = set(rng.sample(range(0, 130, 10), rng.randrange(2, 7)))
        edited_variants.append(
            " ".join(f"{w}!" if i in edit_positions else w for i, w in enumerate(words))
        )
        edited_variants[-1] += f" end{variant_id}"
    shared_prefix_texts = [
        f"{random_text('shared', 60)} {random_text(i, 12)}" for i in range(60)
    ]
    short_texts = [
        "a b",
        "A\tb\n",
        "b a",
        "É",
        "é",
        "a b",
        "a b c d e",
        "a b c d",
        "a a a a a a a",
    ]
    long_text = random_text("long", 30_000)
    blank_texts = [None, None, "", "", " \n"]
    texts = [
        *chain,
        *at_threshold,
        *edited_variants,
        *shared_prefix_texts,
        *short_texts,
        *blank_texts,
    ]
    texts += [long_text, f"{long_text} more", *["copy of a copy"] * 100]
    rng.shuffle(texts)
    return dict(enumerate(texts, -5))


def test_matches_brute_force_on_supplied_documents(spark, supplied_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_feed_rows(supplied_dir, "documents")
    }
    expected = [
        (*row, row[0] == row[2]) for row in brute_force.near_duplicate_groups(texts)
    ]
    assert to_multiset(near_duplicates(spark, supplied_dir)) == to_multiset(expected)


def test_matches_brute_force_on_chains_sparse_clusters_and_threshold_pairs(
    strained_spark,
):
    texts = make_edge_case_texts()
    groups = near_duplicate_groups(
        make_documents(strained_spark, texts.items()), SimilarityConfig(tile_rows=8)
    )
    assert to_multiset(groups) == to_multiset(brute_force.near_duplicate_groups(texts))


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(1, 60)
    expected = [
        (1, f"{text} edited"),
        (3, random_text(2, 60)),
        (4, None),
        (5, None),
        (None, text),
    ]
    rows = [*expected, (2, text), (2, text), expected[0], expected[2]]
    docs = with_conflicting_columns(make_documents(spark, rows), "component_id")
    result = drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert to_multiset(row[:2] for row in result.collect()) == to_multiset(expected)
    assert_conflicting_columns_intact(result.collect())


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_within_max_distance_share_bucket_with_evenly_spread_errors(
    chunk_errors,
):
    rng = Random(0)
    masks = minhash.error_masks(chunk_errors)
    max_distance = SimilarityConfig(chunk_errors=chunk_errors).max_distance
    for n_errors, shares_bucket in [
        (max_distance, True),
        (max_distance + 1, False),
    ] * 20:
        errors_per_chunk = [
            len(range(i, n_errors, minhash.N_CHUNKS)) for i in range(minhash.N_CHUNKS)
        ]
        differences = [
            sum(rng.sample(minhash.SYMBOL_MASKS, n)) for n in errors_per_chunk
        ]
        assert (
            any(bits & mask == 0 for bits in differences for mask in masks)
            == shares_bucket
        )
