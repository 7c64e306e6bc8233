"""Sliced window, graph and itemset operators match brute-force reference results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.support.datasets import create_long_df, read_rows
from tests.support.marks import parametrize_jobs, on_empty_tables
from tillhouse.operators import graphs, ordered
from tillhouse.operators.itemsets import Baskets
from tillhouse.queries.sales import cart_flow_rank


@pytest.fixture(scope="module")
def lopsided():
    """Return skewed (group, position, value) rows, with about half of them in one group."""
    rng = random.Random(1)
    return [
        (rng.choice([None, 1, 2, 3, 3, 3]), position, rng.randrange(10))
        for position in rng.sample(range(999), 200)
    ]


@pytest.mark.parametrize("slices", [None, 11])
def test_previous_row_is_correct_across_slice_boundaries(spark, lopsided, slices):
    result = ordered.with_previous_row(
        create_long_df(spark, "g place value", lopsided), ["g"], ["place"], slices
    )
    expected = [
        (
            position,
            max(
                (p for g, p, _ in lopsided if g == group and p < position), default=None
            ),
        )
        for group, position, _ in lopsided
    ]
    assert collect_sorted_tuples(
        result.selectExpr("place", "previous.place AS before")
    ) == sorted(expected)


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_running_total_is_correct_across_slice_boundaries(spark, lopsided, groups):
    result = ordered.with_exclusive_running_total(
        create_long_df(spark, "g place value", lopsided),
        groups,
        ["place"],
        "value",
        "total",
        11,
    )
    expected = [
        (
            position,
            sum(
                value
                for g, p, value in lopsided
                if (g == group or not groups) and p < position
            ),
        )
        for group, position, _ in lopsided
    ]
    assert collect_sorted_tuples(result, "place", "total") == sorted(expected)


def count_frequent_itemsets(baskets, sizes, min_count):
    counts = Counter(
        items
        for basket in baskets
        for size in sizes
        for items in combinations(sorted(set(basket)), size)
    )
    return {items: count for items, count in counts.items() if count >= min_count}


def index(spark, baskets):
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return Baskets.of(
        create_long_df(spark, "basket item", basket_items), "basket", "item"
    )


@pytest.mark.parametrize(
    ("min_count", "small_basket"), [(3, 256), (3, 4), (2, 4), (1, 4)]
)
def test_pair_counts_are_exact_for_any_basket_size_threshold(
    spark, min_count, small_basket
):
    rng = random.Random(2)
    baskets = [
        rng.choices(range(30), k=rng.choice([1, 2, 3, 4, 9, 15])) for _ in range(50)
    ] + [range(40)]
    actual = collect_sorted_tuples(
        index(spark, baskets).pairs(min_count, small_basket), "a", "b", "together"
    )
    assert actual == sorted(
        (*items, count)
        for items, count in count_frequent_itemsets(baskets, [2], min_count).items()
    )


def test_finds_frequent_itemsets_of_every_size(spark):
    rng = random.Random(3)
    baskets = [rng.sample(range(9), rng.randint(1, 6)) for _ in range(40)] + [range(12)]
    actual = {
        tuple(row["items"]): row["together"]
        for row in collect_rows(index(spark, baskets).itemsets(4, small_basket=6))
    }
    assert (
        actual == count_frequent_itemsets(baskets, range(2, 13), 4)
        and max(map(len, actual)) >= 4
    )


def test_repeated_basket_yields_all_itemsets_without_per_basket_enumeration(spark):
    basket_items_df = spark.range(12 * 50_000).selectExpr(
        "id div 12 AS basket", "id % 12 AS item"
    )
    itemsets_df = Baskets.of(basket_items_df, "basket", "item").itemsets(10)
    assert collect_sorted_tuples(itemsets_df.groupBy("together").count()) == [
        (50_000, 2**12 - 12 - 1)
    ]


def test_large_basket_is_counted_without_enumerating_its_pairs(spark):
    pairs_df = index(spark, [range(100_000), [5, 6], [5, 6, 7], [6, 7]]).pairs(3)
    assert collect_sorted_tuples(pairs_df, "a", "b", "together") == [
        (5, 6, 3),
        (6, 7, 3),
    ]


def test_connected_components_resolve_long_chains_across_arrow_batches(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    nodes = random.Random(4).sample(range(2**60, 2**60 + 600), 600)
    chain = nodes[:500]
    star = nodes[500:590]
    isolated = nodes[590:]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star)]
    result = graphs.connected_components(
        create_long_df(spark, "node", zip(nodes)), create_long_df(spark, "a b", edges)
    )
    components = [chain, star, *([node] for node in isolated)]
    assert collect_sorted_tuples(result) == sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


@parametrize_jobs(cart_flow_rank)
def test_cart_flow_rank_matches_exact_pagerank_solution(result, sf_dir):
    rows = read_rows(sf_dir, "stored_order_items")
    carts = defaultdict(list)
    node_index = {
        product_id: n
        for n, product_id in enumerate({row["product_id"] for row in rows})
    }
    for row in rows:
        if row["add_to_cart_order"] is not None:
            carts[row["order_id"]].append(
                (row["add_to_cart_order"], row["id"], node_index[row["product_id"]])
            )
    num_nodes = len(node_index)
    weights = np.zeros((num_nodes, num_nodes), int)
    for cart in carts.values():
        for (*_, source), (*_, target) in pairwise(sorted(cart)):
            weights[source, target] += source != target
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    expected = [
        {
            "product_id": product_id,
            "in_weight": int(weights[:, n].sum()),
            "out_weight": int(out_weights[n, 0]),
        }
        | {"score": float(scores[n])}
        for product_id, n in node_index.items()
    ]
    assert_same_rows(result, expected, tolerance=1e-6)


@on_empty_tables
@parametrize_jobs(cart_flow_rank)
def test_cart_flow_rank_returns_no_rows_for_empty_input(result):
    assert collect_rows(result) == []
