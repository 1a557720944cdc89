"""Exact top-k item recommendations per owner, ranked by the summed scores of any number of rules.

Joining owners to the rules of their items would fan out to thousands of rows per owner, as popular
items have both the most owners and the most rules. Instead, owners are hashed into blocks, and
rules into bands by suggested item. A tile pairs one block with one band's rules for the block's
items. Every sum is complete within a tile, so each tile only has to emit its top k per owner.
"""

from __future__ import annotations

import math
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shopmill.operators.ranking import top_k
from shopmill.operators.skew import enrich
from shopmill.operators.stacking import union_by_name
from shopmill.sources.scratch import materialize

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 1_000_000
BAND_RULES = 2_000_000
MAX_RANK = 2**63 - 1


def top_k_suggestions(
    owned_items: DataFrame,
    rules: DataFrame,
    fallbacks: DataFrame,
    k: int,
    *,
    block_rows: int = BLOCK_ROWS,
    band_rules: int = BAND_RULES,
) -> DataFrame:
    """Return ``owner``, 1-based ``rank`` and ``item`` for each owner's top ``k`` unowned items.

    ``owned_items`` holds distinct ``owner`` and ``item`` pairs. Each row of ``rules`` gives the
    owners of its ``item`` a positive ``score`` for the item in ``suggests``. ``fallbacks`` lists
    default candidates: an ``owner``, an ``item`` it does not own, and a priority in ``place``.
    Candidates are ranked by total score descending, then by place and item ascending.

    All columns must be non-null bigint, and every input is read several times. ``block_rows`` and
    ``band_rules`` roughly cap the owner rows and rules per task; neither affects the result.
    """
    n_bands = max(1, math.ceil(rules.count() / band_rules))
    cores = owned_items.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(
        max((owned_items.count() + fallbacks.count()) / block_rows, cores / n_bands)
    )
    block = _hash_bucket("owner", n_blocks)
    rules = rules.withColumn("band", _hash_bucket("suggests", n_bands))

    def group_by_tile(df: DataFrame) -> GroupedData:
        tile = (col("block") * n_bands + col("band")).cast("int")
        df = df.withColumn("tile", tile).drop("block", "band")
        # Tiles are few but expensive, so give each its own partition.
        return df.repartitionById(n_blocks * n_bands, "tile").groupBy("tile")

    fallbacks = fallbacks.withColumn("band", _hash_bucket("item", n_bands))
    owner_items = union_by_name(
        _replicate_by_band(owned_items, rules), fallbacks
    ).withColumn("block", block)
    tiles = group_by_tile(owner_items).cogroup(
        group_by_tile(
            _pack_rules_by_block(rules, owned_items.withColumn("block", block))
        )
    )
    candidates = tiles.applyInArrow(
        lambda owner_items, rule_lists: _top_k_in_tile(owner_items, rule_lists, k),
        "owner long, item long, place long, score long",
    )
    ranked = top_k(candidates, ["owner"], [desc("score"), "place", "item"], k, "rank")
    return ranked.select("owner", "rank", "item")


def _hash_bucket(column: str, n_buckets: int) -> Column:
    return pmod(xxhash64(column), lit(n_buckets))


def _replicate_by_band(owned_items: DataFrame, rules: DataFrame) -> DataFrame:
    """Replicate each owned item to every ``band`` in which it is a rule's source or target."""
    item_bands = rules.select(
        explode(array("item", "suggests")).alias("item"), "band"
    ).distinct()
    bands_by_item = materialize(
        item_bands.groupBy("item").agg(collect_list("band").alias("bands"))
    )
    return enrich(owned_items, bands_by_item, ["item"], "inner").select(
        "owner", "item", explode("bands").alias("band")
    )


def _pack_rules_by_block(rules: DataFrame, owned_items: DataFrame) -> DataFrame:
    """Pack an item's rules into one row per band, for every ``block`` in which it is owned."""
    rule_lists = rules.groupBy("item", "band").agg(
        collect_list(struct("suggests", "score")).alias("rules")
    )
    item_blocks = owned_items.select("item", "block").distinct()
    return rule_lists.join(item_blocks, "item").select(
        "block", "band", "item", "rules.suggests", "rules.score"
    )


def _top_k_in_tile(owner_items: pa.Table, rule_lists: pa.Table, k: int) -> pa.Table:
    """Sum the rule scores one owner at a time, and return each owner's top ``k`` items."""
    owner_items = owner_items.sort_by("owner")
    owners, owner_starts = np.unique(owner_items["owner"].to_numpy(), return_index=True)
    is_fallback = owner_items["place"].is_valid().to_numpy()
    fallback_ranks = owner_items["place"].fill_null(MAX_RANK).to_numpy()

    # Map item ids to dense, order-preserving indices, so the totals fit in one array.
    suggested_items, scores = (
        pc.list_flatten(rule_lists[name]).to_numpy() for name in ("suggests", "score")
    )
    items = np.union1d(owner_items["item"].to_numpy(), suggested_items)
    item_indices = np.searchsorted(items, owner_items["item"].to_numpy())
    rules = np.stack([np.searchsorted(items, suggested_items), scores])

    # Each row maps to a slice of the rules array. Rows without rules map to an extra, empty slice.
    offsets = np.cumsum([0, *pc.list_value_length(rule_lists["score"]).to_pylist(), 0])
    list_indices = (
        pc.index_in(owner_items["item"], rule_lists["item"])
        .fill_null(len(rule_lists))
        .to_numpy()
    )
    spans = offsets[
        np.where(is_fallback, len(rule_lists), list_indices)[:, None] + [0, 1]
    ]

    totals, last_rule = np.zeros((2, len(items)), np.int64)
    rank_by_item = np.full(len(items), MAX_RANK)
    results = []
    for start, end in pairwise([*owner_starts.tolist(), len(owner_items)]):
        input_items = item_indices[start:end]
        targets, rule_scores = np.concatenate(
            [rules[:, a:b] for a, b in spans[start:end].tolist()], 1
        )
        np.add.at(totals, targets, rule_scores)
        rank_by_item[input_items] = fallback_ranks[start:end]

        # Deduplicate the targets, excluding the owner's owned and fallback items.
        positions = np.arange(len(targets))
        last_rule[targets], last_rule[input_items] = positions, -1
        candidates = targets.compress(last_rule[targets] == positions)
        candidates = np.concatenate([candidates, input_items[is_fallback[start:end]]])
        sums = totals[candidates]
        top_items = (
            candidates[sums >= np.partition(sums, -k)[-k]]
            if len(candidates) > k
            else candidates
        )
        sort_keys = np.array([top_items, rank_by_item[top_items], -totals[top_items]])
        results.append(sort_keys[:, np.lexsort(sort_keys)[:k]])
        totals[candidates], totals[input_items], rank_by_item[input_items] = (
            0,
            0,
            MAX_RANK,
        )

    owner = owners.repeat([result.shape[1] for result in results])
    item_index, fallback_rank, negated_score = np.concatenate(results, 1)
    return pa.table(
        {
            "owner": owner,
            "item": items[item_index],
            "place": fallback_rank,
            "score": -negated_score,
        }
    )
