"""Test sharding: balanced byte sizes, contiguous slots and co-location of related documents."""

import math
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, when

from shopmill.llm.queries import shard_assignments
from shopmill.llm.sharding import assign_shards, write_shards
from tests.llm.brute_force import has_contiguous_slots, sum_by_key
from tests.llm.texts import (
    assert_conflicting_columns_intact,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_feed_rows


def assert_balanced_shards(rows, n_shards):
    sizes = sum_by_key(rows, lambda row: row.shard, lambda row: row.size)
    mean_size = sum(sizes.values()) / n_shards
    max_doc_size = max(row.size for row in rows)
    assert sorted(sizes) == list(range(n_shards))
    assert all(
        abs(size - mean_size) <= max_doc_size + 0.005 * mean_size
        for size in sizes.values()
    )
    assert has_contiguous_slots(rows)


def test_balances_supplied_documents_and_colocates_duplicates(spark, supplied_dir):
    rows = shard_assignments(spark, supplied_dir).collect()
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_feed_rows(supplied_dir, "documents")
    }
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    )
    assert_balanced_shards(rows, 24)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_splits_oversized_duplicate_group_and_assigns_edge_case_rows(spark):
    rows = [(i, "the same twenty bytes", "hot") for i in range(600)]
    rows += [
        (i, random_text(i, i % 7), [None, "a", "b"][i % 3]) for i in range(600, 900)
    ]
    rows += [(None, "no id", None), (900, None, "a"), *rows[-3:]]
    docs = with_conflicting_columns(make_documents(spark, rows), "shard", "SLOT")
    non_finite_key = when(col("doc_id") % 5 == 0, math.nan).when(
        col("doc_id") % 5 == 1, math.inf
    )
    sharded = assign_shards(
        docs, ["source", length("text"), non_finite_key], n_shards=7
    ).collect()
    assert to_multiset(row[:3] for row in sharded) == to_multiset(rows)
    assert_balanced_shards(sharded, 7)
    assert_conflicting_columns_intact(sharded)


def test_target_size_shards_are_grouped_by_metadata_and_written_in_slot_order(
    spark, tmp_path
):
    rows = [(i, f"{i:012d}", "ab"[i % 2], "xy"[i // 2 % 2]) for i in range(200)]
    sharded = assign_shards(
        make_documents(spark, rows), ["source", "lang"], target_bytes=1000
    )
    write_shards(sharded, str(tmp_path / "shards"))
    shards = [
        pq.ParquetFile(file).read().to_pydict() for file in tmp_path.rglob("*.parquet")
    ]
    assert [shard["slot"] for shard in shards] == [list(range(50))] * 4
    assert all(len(set(zip(shard["source"], shard["lang"]))) == 1 for shard in shards)


def test_handles_fewer_documents_than_shards(spark):
    docs = make_documents(spark, [(1, "x" * 3_000_000), (2, "")])
    sharded = assign_shards(docs, ["source"], n_shards=3).drop("text").collect()
    assert {row.shard for row in sharded} <= {0, 1, 2} and has_contiguous_slots(sharded)
    assert sorted(row.size for row in sharded) == [8, 3_000_008]


def test_target_bytes_and_n_shards_are_mutually_exclusive(spark):
    with pytest.raises(ValueError, match="either target_bytes or n_shards"):
        assign_shards(make_documents(spark, []), ["source"], target_bytes=1, n_shards=1)
