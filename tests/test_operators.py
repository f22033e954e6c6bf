"""Test skew-resistant operators against brute-force results, with thresholds low enough to cover every branch."""

import itertools
import random
import statistics
from collections import Counter

import pytest

from loadbay.operators.graphs import connected_components, page_rank
from loadbay.operators.medians import exact_medians
from loadbay.operators.pairs import count_repeated_pairs
from tests.brute_force import exact_page_rank
from tests.support import assert_rows, create_df, collect_rows


def test_medians_are_exact_for_high_cardinality_groups(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.gauss(0, 1) for _ in range(size)]
        for size in (1, 2, 5, 6, 7, 40_000, 40_001)
    }
    groups[None] = [1.0, 1.0, 2.0, 2.0]
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    medians_df = exact_medians(
        create_df(spark, rows, "size int, x double"), ["size"], "x", max_distinct=5
    )
    assert dict(collect_rows(medians_df)) == {
        size: statistics.median(values) for size, values in groups.items()
    }


def test_pair_counts_are_exact_for_wide_baskets(spark):
    rng = random.Random(3)
    baskets = [rng.sample(range(40), size) for size in [*[1, 2, 3, 4] * 40, 5, 9, 25]]
    counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(sorted(basket), 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = count_repeated_pairs(
        create_df(spark, basket_items, "basket int, item int"), max_width=4
    )
    assert_rows(pairs_df, [(*pair, n) for pair, n in counts.items() if n >= 2])


def test_pair_counting_avoids_quadratic_blowup_on_large_basket(spark):
    items_df = (
        spark.range(300_000)
        .selectExpr("0L AS basket", "id AS item")
        .union(spark.range(2).selectExpr("1L", "id"))
    )
    assert_rows(count_repeated_pairs(items_df), [(0, 1, 2)])


def test_connected_components_for_long_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *((leaf, 200) for leaf in range(201, 230)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    nodes_by_component = {}
    for node, component in collect_rows(
        connected_components(create_df(spark, edges, "node int, target int"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(100)),
        list(range(200, 230)),
        [300, 301],
    ]


def test_page_rank_matches_exact_solution_with_dangling_nodes_and_closed_cycles(spark):
    rng = random.Random(5)
    weights = {tuple(rng.sample(range(20), 2)): rng.randint(1, 5) for _ in range(60)}
    weights |= dict.fromkeys(
        [(0, 20), (20, 21), (21, 20), (22, 23), (23, 24), (24, 22)], 1
    )
    weights |= {(node, 25 + node % 5): 1 for node in range(20)}
    edges = [(*edge, weight) for edge, weight in weights.items()]
    ranks_df = page_rank(create_df(spark, edges, "node int, target int, weight int"))
    assert dict(collect_rows(ranks_df)) == pytest.approx(
        exact_page_rank(edges), rel=1e-7
    )
