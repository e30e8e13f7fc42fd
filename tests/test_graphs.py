"""Tests for graph algorithms on difficult topologies: long chains, stars and dangling nodes."""

import pytest

from tests.support import assert_rows, settings
from tripmart.operators import graphs


@pytest.fixture
def iterations(monkeypatch):
    """Record the row count of each intermediate result that an algorithm materializes."""
    row_counts = []
    original_store_and_count = graphs._store_and_count

    def store_and_record_count(*args):
        materialized_df, row_count = original_store_and_count(*args)
        row_counts.append(row_count)
        return materialized_df, row_count

    monkeypatch.setattr(graphs, "_store_and_count", store_and_record_count)
    return row_counts


@pytest.mark.parametrize("batch_size", ["3", "10000"])
def test_connected_components_of_long_chain_and_star(spark, iterations, batch_size):
    chain_df = spark.range(1000).selectExpr("id AS src", "id + 1 AS dst")
    star_df = spark.range(2001, 5000).selectExpr("id AS src", "2000L AS dst")
    self_loop_df = spark.sql("SELECT 9000L, 9000L")

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}):
        labels = graphs.connected_components(
            chain_df.union(star_df).union(self_loop_df)
        ).collect()
    nodes_by_component = {}
    for node, component in labels:
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(1001)),
        list(range(2000, 5000)),
    ]
    assert len(iterations) < 25


def test_shortest_paths_on_chain_converge_in_few_iterations(spark, iterations):
    chain_df = spark.range(70).selectExpr("id AS src", "id + 1 AS dst", "3 AS cost")
    expected = [
        (src, dst, 3 * (dst - src), dst - src, dst - src)
        for dst in range(71)
        for src in range(dst)
    ]
    assert_rows(graphs.shortest_paths(chain_df), expected)
    assert len(iterations) < 16


def test_shortest_paths_minimize_cost_and_break_ties_by_hop_count(spark):
    edges_df = spark.sql("""VALUES
        ('a', 'z', 9), ('a', 'b', 1), ('b', 'c', 1), ('c', 'z', 1), ('b', 'z', 2), ('z', 'a', 1)
        AS edges(src, dst, cost)""")
    paths_df = graphs.shortest_paths(edges_df)
    assert_rows(
        paths_df.filter("src = 'a' AND dst IN ('a', 'z')"), [("a", "z", 3, 2, 1)]
    )


def test_page_rank_matches_power_iteration(spark):
    weights = {
        ("a", "b"): 3,
        ("a", "c"): 1,
        ("b", "c"): 2,
        ("b", "e"): 2,
        ("d", "a"): 5,
    }
    scores = dict.fromkeys("abcde", 0.2)
    for _ in range(6):
        contributions = dict.fromkeys(scores, (scores["c"] + scores["e"]) / 5)
        for (src, dst), weight in weights.items():
            out_weight = sum(w for (node, _), w in weights.items() if node == src)
            contributions[dst] += scores[src] * weight / out_weight
        scores = {
            node: 0.15 / 5 + 0.85 * value for node, value in contributions.items()
        }

    weighted_edges = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = spark.createDataFrame(weighted_edges, ["src", "dst", "weight"])
    assert dict(graphs.page_rank(edges_df, iterations=6).collect()) == pytest.approx(
        scores
    )
