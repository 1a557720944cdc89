"""Exact co-occurrence counts of frequent item pairs, for baskets of any size.

A small basket yields a bounded number of pairs, which are aggregated map-side. The pair count grows
quadratically with basket size, so large baskets get two optimizations that keep the result exact:

* Prefix filtering: if a pair shares ``n`` baskets, at least one is outside the ``n - 1`` largest of
  both items. Each item is therefore pruned from its ``n - 1`` largest baskets, which are only used
  to verify candidate pairs found elsewhere. The very largest baskets generate no candidates.
* Blocking: the remaining items are split into blocks, and block pairs are distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shopmill.operators.ranking import top_k
from shopmill.operators.skew import enrich, salted_join, get_shuffle_partitions
from shopmill.sources.scratch import materialize, materialize_with_count

BLOCK_ITEMS = 256


def frequent_pairs(
    items: DataFrame, min_support: int, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return ``item_a < item_b`` and ``n_both`` for all pairs in at least ``min_support`` baskets.

    ``items`` must contain distinct (``basket``, ``item``) rows and is scanned several times. A
    basket is considered large if it has more than ``block_items`` items.
    """
    basket_sizes = items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets, n_large = materialize_with_count(
        basket_sizes.filter(col("size") > block_items)
    )
    if n_large:
        counts = _count_with_large_baskets(
            items, large_baskets, min_support, block_items
        )
    else:
        counts = _count_pairs(
            _pairs_within_blocks(_group_into_blocks(items, ["basket"]))
        )
    return counts.filter(col("n_both") >= min_support)


def _count_with_large_baskets(
    items: DataFrame, large_baskets: DataFrame, min_support: int, block_items: int
) -> DataFrame:
    items_with_size = enrich(items, large_baskets, ["basket"])
    large_basket_items = materialize(items_with_size.filter(col("size").isNotNull()))
    pruned_items = top_k(
        large_basket_items, ["item"], [desc("size"), "basket"], min_support - 1, "_rank"
    )
    pruned_items = materialize(pruned_items.select("basket", "item"))
    remaining_items = large_basket_items.join(
        pruned_items, ["basket", "item"], "left_anti"
    ).drop("size")

    small_basket_pairs = _pairs_within_blocks(
        _group_into_blocks(items_with_size.filter(col("size").isNull()), ["basket"])
    )
    candidates = materialize(
        _count_pairs(
            small_basket_pairs.union(_pairs_by_block(remaining_items, block_items))
        )
    )
    recovered_counts = _count_pairs(
        _recover_pruned_pairs(candidates, pruned_items, large_basket_items)
    )
    return (
        candidates.union(recovered_counts)
        .groupBy("item_a", "item_b")
        .agg(F.sum("n_both").alias("n_both"))
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("n_both"))


def _group_into_blocks(items: DataFrame, keys: list[str]) -> DataFrame:
    """Collect each group's items into an array. Groups must be no larger than a block."""
    return items.groupBy(keys).agg(collect_list("item").alias("items"))


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select(explode("items").alias("item_a"), "items")
    return exploded.select("item_a", explode("items").alias("item_b")).filter(
        "item_a < item_b"
    )


def _pairs_by_block(items: DataFrame, block_items: int) -> DataFrame:
    """Generate the item pairs of large baskets, with at most two blocks in any one row."""
    block_counts = items.groupBy("basket").agg(
        ceil(count("*") / block_items).alias("n_blocks")
    )
    items_with_block = salted_join(items, block_counts, ["basket"]).withColumn(
        "block", pmod(xxhash64("item"), "n_blocks")
    )
    blocks = materialize(
        _group_into_blocks(items_with_block, ["basket", "n_blocks", "block"])
    )

    partner_block = explode(sequence(lit(0), col("n_blocks") - 1))
    replicated_blocks = blocks.select(
        "basket", "block", partner_block.alias("partner"), "items"
    )
    low_blocks = replicated_blocks.filter("block < partner").toDF(
        "basket", "low", "high", "low_items"
    )
    high_blocks = replicated_blocks.filter("block > partner").toDF(
        "basket", "high", "low", "high_items"
    )
    # Fix the partition count so AQE does not coalesce by size: these rows are few but expensive.
    cross_block_pairs = (
        low_blocks.repartition(
            get_shuffle_partitions(items.sparkSession), "basket", "low", "high"
        )
        .join(high_blocks, ["basket", "low", "high"])
        .select(explode("low_items").alias("one"), "high_items")
        .select("one", explode("high_items").alias("other"))
        .select(least("one", "other"), greatest("one", "other"))
    )
    return _pairs_within_blocks(blocks).union(cross_block_pairs)


def _recover_pruned_pairs(
    candidates: DataFrame, pruned_items: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Emit each candidate pair once per shared basket from which either item was pruned."""
    pruned_baskets_by_item = pruned_items.groupBy("item").agg(collect_list("basket"))
    pairs = candidates.select("item_a", "item_b")
    for item_column in ("item_a", "item_b"):
        pairs = enrich(
            pairs,
            pruned_baskets_by_item.toDF(item_column, f"aside_{item_column}"),
            [item_column],
            "inner",
        )
    baskets = explode(array_union("aside_item_a", "aside_item_b"))
    pairs = pairs.select("item_a", "item_b", baskets.alias("basket"))
    for item_column in ("item_a", "item_b"):
        basket_items = large_basket_items.select(
            "basket", col("item").alias(item_column)
        )
        pairs = enrich(pairs, basket_items, ["basket", item_column], "left_semi")
    return pairs
