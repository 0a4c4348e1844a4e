"""Tests for k-NN graph construction and nearest-neighbour search against brute-force results."""

from dataclasses import replace
from itertools import cycle, product

import numpy as np
import pytest
from pyspark.sql.functions import array

from inkledger.llm import queries
from inkledger.llm.neighbour_graph import build_graph
from inkledger.llm.neighbour_search import find_nearest_neighbours
from tests.llm.support import read_sample_rows, table, with_clashing_columns
from tests.support import sorted_rows, sample_folder

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
POINTS = np.random.default_rng(1).normal(size=(1500, 8))


def brute_force_knn(
    points: np.ndarray, query: np.ndarray, k: int, exclude_id: int | None = None
) -> dict[int, float]:
    similarities = (
        points @ query / np.linalg.norm(points, axis=1) / np.linalg.norm(query)
    )
    return {
        int(vec_id): similarities[vec_id]
        for vec_id in [
            vec_id for vec_id in np.argsort(-similarities) if vec_id != exclude_id
        ][:k]
    }


def recall(results: list[tuple], ground_truth: dict[int, dict]) -> float:
    hits = [
        (score, ground_truth[query_id][vec_id])
        for query_id, _, vec_id, score in results
        if vec_id in ground_truth[query_id]
    ]
    assert all(
        score == pytest.approx(exact_score, abs=1e-12) for score, exact_score in hits
    )
    return len(hits) / sum(map(len, ground_truth.values()))


def search_without_links(graph, queries_df, k: int) -> list[tuple]:
    """Search a copy of the graph with only self-loops, so beam search cannot move past its entry points."""
    self_loop_graph = replace(
        graph, nodes=graph.nodes.withColumn("links", array("node"))
    )
    with pytest.warns(UserWarning, match="recall is only"):
        return sorted_rows(
            find_nearest_neighbours(self_loop_graph, queries_df, k, beam=2048)
        )


@pytest.fixture(scope="module")
def graph(spark):
    return build_graph(
        table(spark, VECTOR_SCHEMA, enumerate(POINTS.tolist())), degree=10
    )


def test_nn_descent_finds_most_true_neighbours(graph):
    adjacency = dict(sorted_rows(graph.nodes, "node", "links"))
    recalls = [
        len(brute_force_knn(POINTS, POINTS[node], 5, node).keys() & adjacency[node]) / 5
        for node in range(0, 1500, 5)
    ]
    assert len(adjacency) == 1500 and max(map(len, adjacency.values())) <= 23
    assert np.mean(recalls) > 0.9


def test_retries_unindexed_queries_until_min_recall_is_met(spark, graph):
    query_vectors = dict(
        enumerate(np.random.default_rng(2).normal(size=(40, 8)).tolist(), start=5000)
    )
    actual = sorted_rows(
        find_nearest_neighbours(
            graph,
            table(spark, VECTOR_SCHEMA, query_vectors.items()),
            10,
            beam=11,
            min_recall=0.995,
        )
    )
    assert (
        recall(
            actual,
            {
                query_id: brute_force_knn(POINTS, np.array(query), 10)
                for query_id, query in query_vectors.items()
            },
        )
        >= 0.995
    )


def test_warns_when_min_recall_cannot_be_met(spark, graph):
    with pytest.warns(UserWarning, match="recall is only"):
        find_nearest_neighbours(
            graph,
            table(spark, VECTOR_SCHEMA, [(0, POINTS[0].tolist())]),
            1,
            beam=2,
            max_beam=2,
            min_recall=2,
        )


def test_all_queries_fall_back_to_exact_search_when_max_beam_misses_recall(
    spark, graph
):
    query_vectors = dict(enumerate(POINTS[:150].tolist()))
    query_vectors |= enumerate(
        np.random.default_rng(3).normal(size=(150, 8)).tolist(), start=5000
    )
    actual = search_without_links(
        graph, table(spark, VECTOR_SCHEMA, query_vectors.items()), 5
    )
    ground_truth = {
        query_id: brute_force_knn(POINTS, np.array(query), 5, query_id)
        for query_id, query in query_vectors.items()
    }
    assert recall(actual, ground_truth) == 1
    assert [row[:3] for row in actual] == [
        (query_id, *ranked)
        for query_id in query_vectors
        for ranked in enumerate(ground_truth[query_id], 1)
    ]


def test_exact_search_keeps_nearest_despite_many_ties_and_breaks_ties_by_smallest_id(
    spark,
):
    signs = cycle(product([1.0, -1.0], repeat=9))
    zeros = [0.0] * 9
    rows = [(vec_id, [1.0, 0.0, *next(signs)]) for vec_id in range(10, 700)]
    rows += [(700, [1.0, 1.0, *zeros]), (701, [2.0, 1.0, *zeros])]
    graph_with_ties = build_graph(
        table(spark, VECTOR_SCHEMA, rows), degree=2, max_rounds=1
    )
    actual = search_without_links(
        graph_with_ties, table(spark, VECTOR_SCHEMA, [(10, [1.0, 1.5, *zeros])]), 5
    )
    assert [row[2] for row in actual] == [700, 701, 11, 12, 13]


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (10, [0.0, 1e-200]),
        (10, [0.0, 1e-200]),
        (11, [-3e200, 4e200]),
    ]
    rows += [(vec_id, [1.0 + vec_id % 3, 0.0]) for vec_id in range(20, 400)]
    vectors_df = with_clashing_columns(table(spark, VECTOR_SCHEMA, rows))
    actual = sorted_rows(
        find_nearest_neighbours(
            build_graph(vectors_df), vectors_df.filter("vec_id <= 21"), 2
        )
    )
    expected = {
        10: [(11, 0.8), (20, 0)],
        11: [(10, 0.8), (20, -0.6)],
        20: [(21, 1), (22, 1)],
        21: [(20, 1), (22, 1)],
    }
    assert actual == [
        (query_id, rank, vec_id, pytest.approx(score))
        for query_id in expected
        for rank, (vec_id, score) in enumerate(expected[query_id], 1)
    ]


@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, size):
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(POINTS[:size].tolist()))
    actual = sorted_rows(
        find_nearest_neighbours(build_graph(vectors_df), vectors_df, 5),
        "query_id",
        "vec_id",
    )
    assert actual == [(a, b) for a in range(size) for b in range(size) if a != b]


def test_embedding_neighbours_meets_recall_target_on_sample(spark):
    rows = sorted(
        read_sample_rows("embeddings", "sf0.1"), key=lambda row: row["vec_id"]
    )
    points = np.array([row["embedding"] for row in rows])
    actual = sorted_rows(queries.embedding_neighbours(spark, sample_folder("sf0.1")))
    query_ids = range(0, len(points), 50)
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert (
        recall(
            actual,
            {
                query_id: brute_force_knn(points, points[query_id], 5, query_id)
                for query_id in query_ids
            },
        )
        >= 0.95
    )
