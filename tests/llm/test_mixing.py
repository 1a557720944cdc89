"""Tests for source mixing: target sizes, sampling accuracy and determinism."""

from random import Random

import pytest

from shopmill.llm.mixing import cyclic_weights, mix_sources, plan_mix
from shopmill.llm.queries import source_mix
from shopmill.session import clone_session
from tests.llm import brute_force
from tests.llm.brute_force import sum_by_key
from tests.llm.texts import (
    assert_conflicting_columns_intact,
    make_documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_feed_rows


def assert_meets_targets(rows):
    source_sizes = sum_by_key(rows, lambda row: row["source"], lambda row: row["size"])
    sampled_sizes = sum_by_key(
        rows, lambda row: row["source"], lambda row: row["size"] * row["copies"]
    )
    targets = brute_force.compute_source_targets(
        source_sizes, (5, 2, 1), budget=1.5, max_epochs=2
    )
    for row in rows:
        assert row["size"] == len(brute_force.split_words(row["text"]))
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(float(targets[row["source"]]))
        assert abs(row["copies"] - row["target"] / (row["source_size"] or 1)) < 1
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(
            r["size"] for r in rows if r["source"] == source
        )


def test_source_mix_meets_targets_on_supplied_documents(spark, supplied_dir):
    mix = {
        row.doc_id: row.asDict() for row in source_mix(spark, supplied_dir).collect()
    }
    assert all(row["taken"] == row["size"] * row["copies"] for row in mix.values())
    assert_meets_targets(
        [doc | mix[doc["doc_id"]] for doc in read_feed_rows(supplied_dir, "documents")]
    )


def test_plan_mix_handles_edge_case_rows(strained_spark):
    rng = Random(1)
    sources = ["hot"] * 4 + ["B", "a", "", "é", "\U0001f600", "ａ", None]
    rows = [(i, "w " * rng.randrange(30), rng.choice(sources)) for i in range(400)]
    rows += [
        (None, "no\tid", "a"),
        (400, None, "void"),
        (401, "long " * 50_000, "B"),
        *rows[:20],
    ]
    docs = with_conflicting_columns(
        make_documents(strained_spark, rows), "Size", "copies"
    )
    plan_rows = plan_mix(docs, cyclic_weights(docs, (5, 2, 1)), budget=1.5).collect()
    assert to_multiset(row[:3] for row in plan_rows) == to_multiset(rows)
    assert_meets_targets(plan_rows)
    assert_conflicting_columns_intact(plan_rows)


def test_mix_is_exact_for_equal_sizes_and_independent_of_partitioning(spark):
    rows = [(i, "three equal words", "abc"[i % 3]) for i in range(600)]
    mixes = []
    for n_partitions in (1, 13):
        session = clone_session(
            spark, {"spark.sql.shuffle.partitions": str(n_partitions)}
        )
        docs = with_conflicting_columns(
            make_documents(session, rows), "copies"
        ).repartition(n_partitions)
        weights = session.sql(
            "SELECT * FROM VALUES ('a', 7), ('b', 1) AS given(source, weight)"
        )
        mixes.append(mix_sources(docs, weights, budget=2 / 3).collect())
    assert to_multiset(mixes[0]) == to_multiset(mixes[1])
    assert sum_by_key(mixes[0], lambda row: row.source, lambda row: 1) == {
        "a": 350,
        "b": 50,
    }
    assert {row.copies for row in mixes[0]} == {"copies"}
