"""Test connected components, frequent itemsets and PageRank against brute-force references."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.comparing import assert_rows_equal, to_tuples, run_duckdb
from tillwise.operators import tiles
from tillwise.operators.cooccurrence import CooccurrenceGraph, frequent_itemsets
from tillwise.operators.frames import union_by_name
from tillwise.operators.graph import connected_components, pagerank
from tillwise.queries import load_duckdb_sql
from tillwise.queries.products import product_copurchase_rank
from tillwise.scratch import materialize
from tillwise.sources.literals import create_literal_df


def make_basket_items_df(spark, baskets):
    rows = ((f"b{n}", item) for n, basket in enumerate(baskets) for item in basket)
    return materialize(
        create_literal_df(spark, rows, "basket string, item string").coalesce(2)
    )


def random_baskets(seed: int) -> list[list[str]]:
    rng = random.Random(seed)
    items = [f"i{n}" for n in range(16)]
    return [rng.sample(items, rng.choice([1, 2, 3, 4, 7, 9, 13])) for _ in range(24)]


def assert_ranks(actual: list[tuple], baskets: list[list[str]]) -> None:
    edge_weights = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    node_index = {
        node: n for n, node in enumerate(sorted({a for a, _ in edge_weights}))
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for (a, b), weight in edge_weights.items():
        adjacency[node_index[a], node_index[b]] = weight
    coefficients = np.eye(len(node_index)) - 0.85 * adjacency / adjacency.sum(axis=0)
    exact_scores = np.linalg.solve(
        coefficients, np.full(len(node_index), 0.15 / len(node_index))
    )
    assert sorted(node for node, _, _ in actual) == list(node_index)
    for node, degree, score in actual:
        assert degree == np.count_nonzero(adjacency[node_index[node]])
        assert score == pytest.approx(exact_scores[node_index[node]], rel=1e-3)


def test_connected_components_of_chain_star_cycle_and_isolated_nodes(spark):
    keys = [f"n{n:03d}" for n in range(400)]
    random.Random(3).shuffle(keys)
    chain = keys[:250]
    star = keys[250:380]
    cycle = keys[380:390]
    isolated_nodes = keys[390:]
    edges = [
        *pairwise(chain),
        *((max(star), key) for key in star),
        *pairwise(cycle + cycle),
    ]
    nodes_df = create_literal_df(spark, zip(keys), "key string")
    actual = connected_components(
        nodes_df, "key", create_literal_df(spark, edges, "a string, b string")
    )
    components = [chain, star, cycle, *zip(isolated_nodes)]
    assert_rows_equal(
        actual,
        [
            (key, min(component), len(component))
            for component in components
            for key in component
        ],
    )


@pytest.mark.parametrize(
    ("min_baskets", "bulk_size"), [(4, 3), (3, 8), (4, 100), (1, 3)]
)
def test_frequent_itemsets_are_independent_of_bulk_size(spark, min_baskets, bulk_size):
    baskets = random_baskets(bulk_size)
    support_counts = Counter(
        itemset
        for basket in baskets
        for n in (2, 3, 4)
        for itemset in combinations(sorted(basket), n)
    )
    expected = [
        (list(itemset), count)
        for itemset, count in support_counts.items()
        if count >= min_baskets
    ]
    assert_rows_equal(
        frequent_itemsets(
            make_basket_items_df(spark, baskets), min_baskets, 4, bulk_size
        ),
        expected,
    )


@pytest.mark.parametrize("bulk_size", [3, 100])
def test_pagerank_converges_on_slowly_mixing_graphs(spark, bulk_size):
    path_edges = [list(pair) for pair in pairwise("abcde")]
    baskets = [*random_baskets(1), *path_edges, ["x", "y"], ["alone"]]
    graph = CooccurrenceGraph(make_basket_items_df(spark, baskets), bulk_size)
    ranks_df = pagerank(graph.nodes(), graph.inflows).select(
        "node", "neighbours", "score"
    )
    assert_ranks(to_tuples(ranks_df), baskets)


@pytest.mark.parametrize(
    ("edges_per_tile", "lone_pairs"), [(1000, 1), (4, 1), (4, 200)]
)
def test_inflows_are_exact_regardless_of_edge_tiling(
    spark, monkeypatch, edges_per_tile, lone_pairs
):
    monkeypatch.setattr(tiles, "EDGES_PER_TILE", edges_per_tile)
    baskets = [*random_baskets(2), *([f"x{n}", f"y{n}"] for n in range(lone_pairs))]
    node_values = {item: n + 0.5 for n, item in enumerate(sorted({*sum(baskets, [])}))}
    expected = Counter()
    for dst, src in (pair for basket in baskets for pair in permutations(basket, 2)):
        expected[dst] += node_values[src]
    node_values_df = create_literal_df(
        spark, node_values.items(), "node string, value double"
    )
    inflows_df = CooccurrenceGraph(make_basket_items_df(spark, baskets)).inflows(
        node_values_df
    )
    assert_rows_equal(inflows_df.groupBy("node").sum("value"), expected.items())
    # An iteration should scan the edge list only when the graph is too sparse to tile.
    plan = inflows_df._jdf.queryExecution().executedPlan().toString()
    assert bool(re.search("ReadSchema.*partner", plan)) == (lone_pairs == 200)


def test_product_ranks_match_exact_solution(spark, awkward_store):
    baskets_sql = (
        f"SELECT list(product_id) FROM ({load_duckdb_sql('baskets')}) GROUP BY order_id"
    )
    baskets = [
        basket for (basket,) in to_tuples(run_duckdb(baskets_sql, awkward_store))
    ]
    assert_ranks(to_tuples(product_copurchase_rank(spark, awkward_store)), baskets)


def test_product_ranks_are_empty_without_baskets(spark, empty_store):
    assert product_copurchase_rank(spark, empty_store).isEmpty()


def test_computes_node_degrees_for_overlapping_large_baskets(spark):
    item_ranges = {"a": (0, 90_000), "b": (60_000, 120_000), "c": (80_000, 130_000)}
    large_baskets_df = union_by_name(
        spark.range(*item_range).select(
            lit(basket_id).alias("basket"), col("id").alias("item")
        )
        for basket_id, item_range in item_ranges.items()
    )
    nodes_df = CooccurrenceGraph(materialize(large_baskets_df)).nodes()
    expected = {
        89_999: 60_000,
        119_999: 20_000,
        129_999: 10_000,
        69_999: 30_000,
        49_999: 10_000,
    }
    assert_rows_equal(nodes_df.groupBy("neighbours").count(), expected.items())


def test_large_basket_avoids_pair_explosion(spark):
    large_basket_df = spark.range(100_000).select(
        lit("giant"), col("id").cast("string")
    )
    basket_items_df = materialize(
        make_basket_items_df(spark, [["1", "2"], ["1", "2", "new"]]).union(
            large_basket_df
        )
    )
    assert_rows_equal(frequent_itemsets(basket_items_df, 3, 3), [(["1", "2"], 3)])
    graph = CooccurrenceGraph(basket_items_df)
    nodes_df = materialize(graph.nodes())
    expected = [(99_999, 99_999, 99_998), (100_000, 100_002, 2), (2, 2, 1)]
    assert_rows_equal(nodes_df.groupBy("neighbours", "weight").count(), expected)
    inflows_df = graph.inflows(nodes_df.select("node", lit(1).alias("value")))
    assert (
        nodes_df.drop("neighbours")
        .exceptAll(inflows_df.groupBy("node").sum("value"))
        .isEmpty()
    )


def test_pagerank_avoids_pair_explosion_for_identical_large_baskets(spark):
    large_baskets_df = spark.range(8 * 20_000).selectExpr(
        "string(id % 8)", "string(id div 8)"
    )
    graph = CooccurrenceGraph(
        materialize(
            make_basket_items_df(spark, [["1", "2", "new"]]).union(large_baskets_df)
        )
    )
    ranks_df = materialize(pagerank(graph.nodes(), graph.inflows))
    assert_rows_equal(
        ranks_df.groupBy("neighbours").count(), [(19_999, 19_998), (20_000, 2), (2, 1)]
    )
    assert ranks_df.agg(F.sum("score")).first()[0] == pytest.approx(1, rel=1e-3)
