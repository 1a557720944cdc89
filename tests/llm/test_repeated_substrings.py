"""Test suffix arrays against a naive sort, and substring deduplication against brute force."""

from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopmill.llm.queries import repeated_substrings
from shopmill.llm.repeated_substrings import remove_repeated_substrings
from shopmill.llm.suffix_array import build_plcp_array, build_suffix_array
from tests.llm import brute_force
from tests.llm.texts import (
    assert_conflicting_columns_intact,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_feed_rows


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 4), max_size=40), st.integers(1, 6))
def test_suffix_and_plcp_arrays_match_brute_force(symbols, n_repeats):
    text = [*symbols * n_repeats, 0]
    suffix_array = build_suffix_array(np.array(text, np.int32))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    lcp_lengths = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_plcp_array(np.array(text, np.int32), suffix_array)[
        suffix_array
    ].tolist() == [0, *lcp_lengths]


def test_matches_brute_force_on_supplied_documents(spark, supplied_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_feed_rows(supplied_dir, "documents")
    }
    expected = [
        (
            i,
            (n := len(texts[i].encode())),
            n - len(kept),
            len(spans),
            sha256(kept).hexdigest(),
        )
        for i, (spans, kept) in brute_force.repeated_substrings(texts, 100).items()
    ]
    assert to_multiset(repeated_substrings(spark, supplied_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("length", [9, 40])
def test_handles_periodic_texts_and_passages_too_frequent_for_one_shard(
    spark, monkeypatch, length
):
    monkeypatch.setattr("shopmill.llm.repeated_substrings.WINDOWS_PER_STRETCH", 700)
    rng = Random(length)
    passage = random_text("common", 12)
    texts = [
        f"{random_text(i, 3)}{passage[: rng.randrange(96)]}{random_text(-i, 3)}"
        for i in range(1, 150)
    ]
    texts += ["".join(rng.choices("aé", k=rng.randrange(300))) for _ in range(20)]
    split_text = random_text("halves", 10)[: 2 * length - 2]
    texts += [
        "z" * length,
        "y" * (length + 1),
        "xw" * 2000,
        None,
        "",
        random_text("long", 3000) * 2,
    ]
    texts += [split_text[: length - 1], split_text[length - 1 :], split_text, "\0" * 99]
    expected = brute_force.repeated_substrings(dict(enumerate(texts)), length)

    docs = make_documents(spark, enumerate(texts))
    cleaned = remove_repeated_substrings(
        docs, length=length, shard_bytes=6000
    ).collect()
    assert {
        row.doc_id: (list(map(tuple, row.removed)), row.kept) for row in cleaned
    } == expected


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(strained_spark):
    text = random_text(1, 30)
    docs = make_documents(strained_spark, [(None, text), (7, text), (7, text)])
    cleaned = remove_repeated_substrings(
        with_conflicting_columns(docs, "kept")
    ).collect()
    expected = [(None, b""), (7, text.encode()), (7, text.encode())]
    assert to_multiset((row.doc_id, bytes(row.kept)) for row in cleaned) == to_multiset(
        expected
    )
    assert_conflicting_columns_intact(cleaned)
