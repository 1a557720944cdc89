"""Tests that tiled suggestion scoring matches a brute-force ranking regardless of tile size."""

from collections import Counter
from random import Random

import pytest

from shopmill.operators.suggestions import top_k_suggestions
from tests.support import to_multiset

ITEMS = [-(2**63), *range(-3, 35), 2**63 - 2, 2**63 - 1]


def rank_brute_force(owned, rules, fallbacks, k):
    for owner in {row[0] for row in owned + fallbacks}:
        owned_items = {item for row_owner, item in owned if row_owner == owner}
        fallback_ranks = {
            item: rank for row_owner, item, rank in fallbacks if row_owner == owner
        }
        scores = Counter(dict.fromkeys(fallback_ranks, 0))
        for item, suggested_item, score in rules:
            if item in owned_items and suggested_item not in owned_items:
                scores[suggested_item] += score
        ranked = sorted(
            (-total, fallback_ranks.get(item, len(ITEMS)), item)
            for item, total in scores.items()
        )
        yield from (
            (owner, rank, item) for rank, (*_, item) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    ("n_rules", "tile"), [(0, {}), (8, {}), (8, {"block_rows": 200, "band_rules": 60})]
)
def test_tiled_ranking_matches_brute_force(either_spark, n_rules, tile):
    rng, k = Random(5), 4
    rules = [
        (item, suggested_item, 2**54 + rng.randint(1, 2))
        for item in rng.sample(ITEMS, 30)
        for suggested_item in rng.sample(ITEMS, n_rules)
    ]
    owned, fallbacks = [], []
    for owner, n_owned in enumerate(
        [len(ITEMS), len(ITEMS) - 2, 0, *[1, 2, 3, 9] * 15], -5
    ):
        items = rng.sample(ITEMS, len(ITEMS))
        owned += [(owner, item) for item in items[:n_owned]]
        fallbacks += [
            (owner, item, rank)
            for rank, item in enumerate(items[n_owned:][: owner % 5])
        ]

    result_df = top_k_suggestions(
        either_spark.createDataFrame(owned, "owner long, item long"),
        either_spark.createDataFrame(rules, "item long, suggests long, score long"),
        either_spark.createDataFrame(fallbacks, "owner long, item long, place long"),
        k,
        **tile,
    )
    assert to_multiset(result_df) == to_multiset(
        rank_brute_force(owned, rules, fallbacks, k)
    )
