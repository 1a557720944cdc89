"""Test hierarchies, connected components, PageRank and frequent pairs against brute force."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest

from shopmill.operators.baskets import frequent_pairs
from shopmill.operators.components import connected_components
from shopmill.operators.hierarchy import find_roots, subtree_totals
from shopmill.operators.pagerank import pagerank
from tests.support import to_multiset


@pytest.fixture
def parents():
    """Return a child-to-parent mapping that covers hierarchy edge cases.

    It has a deep chain, a long cycle with a tail, a self-loop, a missing parent and random edges.
    """
    rng = Random(0)
    ids = rng.sample(range(-300, 300), 400)
    chain = ids[:70]
    cycle = ids[70:170]
    tail = ids[170:300]
    remaining = ids[302:]
    parent_by_node = dict(pairwise([*chain, None])) | dict(
        pairwise([*tail, *cycle, cycle[0]])
    )
    parent_by_node |= {ids[300]: ids[300], ids[301]: 999}
    return parent_by_node | {node: rng.choice(ids) for node in remaining}


def trace_ancestors(node, parents):
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, node in path


def test_find_roots_matches_brute_force(spark, parents):
    traversals = [trace_ancestors(node, parents) for node in parents]
    nodes = spark.createDataFrame(list(parents.items()), "node bigint, parent bigint")
    assert to_multiset(find_roots(nodes)) == to_multiset(
        (path[0], None, None) if has_cycle else (path[0], path[-1], len(path) - 1)
        for path, has_cycle in traversals
    )


def test_subtree_totals_match_brute_force(spark, parents):
    totals = Counter()
    for node in parents:
        totals.update(dict.fromkeys(trace_ancestors(node, parents)[0], node * node))
    rows = [(node, parent, node * node) for node, parent in parents.items()]
    nodes = spark.createDataFrame(rows, "node bigint, parent bigint, weight bigint")
    assert to_multiset(subtree_totals(nodes, ["weight"])) == to_multiset(totals.items())


def test_connected_components_match_brute_force(spark):
    rng = Random(0)
    edges = list(pairwise(range(100))) + list(
        pairwise(rng.sample(range(100, 200), 100))
    )
    edges += [(rng.randrange(-150, 0), rng.randrange(-150, 0)) for _ in range(90)] + [
        (7, 7)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components |= dict.fromkeys(merged, merged)
    result = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    min_ids = {node: min(component) for node, component in components.items()}
    assert to_multiset(result) == to_multiset(
        (node, min_id) for node, min_id in min_ids.items() if node > min_id
    )


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_pagerank_matches_python_power_iteration(spark, iterations):
    edges = [(1, 2, 3), (1, 3, 1), (2, 1, 1), (2, 4, 2), (5, 1, 1), (3, 3, 1)]
    scores = dict.fromkeys(range(1, 6), 1 / 5)
    for _ in range(iterations):
        contributions = dict.fromkeys(scores, scores[4] / 5)
        for source, target, weight in edges:
            contributions[target] += (
                scores[source] * weight / sum(w for s, _, w in edges if s == source)
            )
        scores = {
            node: 0.15 / 5 + 0.85 * total for node, total in contributions.items()
        }
    graph = spark.createDataFrame(edges, "source bigint, target bigint, weight bigint")
    assert dict(pagerank(graph, iterations).collect()) == pytest.approx(
        scores, rel=1e-12
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_in_large_baskets_match_brute_force(either_spark, min_baskets):
    rng = Random(0)
    baskets = [
        rng.sample(range(40), size) for size in [1, 2, 3, 4] * 9 + [5, 9, 9, 20, 30, 40]
    ]
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    items = either_spark.createDataFrame(rows, "basket bigint, item bigint")
    assert to_multiset(
        frequent_pairs(items, min_baskets, block_items=4)
    ) == to_multiset((*pair, n) for pair, n in counts.items() if n >= min_baskets)


def test_oversized_baskets_count_toward_support_without_pair_explosion(spark):
    oversized_baskets = spark.range(400_000).selectExpr(
        "id div 200000 AS basket", "id % 200000 AS item"
    )
    small_baskets = spark.createDataFrame(
        [(2, 5), (2, 6), (3, 6), (3, 777_777)], oversized_baskets.schema
    )
    assert to_multiset(
        frequent_pairs(oversized_baskets.union(small_baskets), 3)
    ) == to_multiset([(5, 6, 3)])
