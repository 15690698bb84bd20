"""Tests for exact top-k search against brute-force results."""

import math

import numpy as np

from shelfwise.llm.voronoi_search import nearest_by_inner_product, route_to_groups
from tests.llm.corpora import table
from tests.results import values

SCHEMA = "vec_id long, embedding array<double>"
COLUMNS = "query_id rank vec_id score"
SMALL_TASK_OPTIONS = {"pivots": 48, "group_size": 6, "block_size": 100}


def brute_force_knn(queries, candidates, k):
    def quantize(vector):
        return [math.floor(1024 * component) for component in vector]

    neighbors, candidates = [], [
        (vec_id, quantize(vector)) for vec_id, vector in candidates
    ]
    for query_id, query in sorted(
        (query_id, quantize(vector)) for query_id, vector in queries
    ):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidates
            if i != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return neighbors


def generate_clustered_vectors():
    rng = np.random.default_rng(8)
    points = np.eye(8)[rng.choice(8, 600, p=[0.37] + [0.09] * 7)] + rng.normal(
        0, 0.002, (600, 8)
    )
    return list(enumerate(points.tolist()))


def test_pruning_clustered_data_preserves_exact_results(spark):
    vectors_df = table(spark, generate_clustered_vectors(), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    neighbors_df = nearest_by_inner_product(
        queries_df, vectors_df, k=5, **SMALL_TASK_OPTIONS
    )
    assert values(neighbors_df, COLUMNS) == brute_force_knn(
        generate_clustered_vectors()[::10], generate_clustered_vectors(), 5
    )

    groups = values(
        route_to_groups(queries_df, vectors_df, 5, 1024, **SMALL_TASK_OPTIONS)[1],
        "group",
    )
    assert len(set(groups)) >= 10 and len(groups) < 0.5 * 600 * len(set(groups))


def test_handles_unequal_lengths_ties_and_invalid_or_duplicate_rows(awkward_spark):
    rng = np.random.default_rng(9)
    valid_rows = list(
        enumerate(
            (rng.integers(-2, 3, (80, 3)) * rng.choice([0.1, 1, 5], (80, 1))).tolist()
        )
    )
    valid_rows += [
        (80, [0.0, 0.0, 0.0]),
        (84, [1.0]),
        (88, []),
        (92, [1e6 + 0.001] * 3),
        (93, [1e6 + 0.002] * 3),
    ]
    dirty_rows = [
        (100, None),
        (104, [1.0, None]),
        (108, [math.nan]),
        (112, [math.inf]),
        (None, [9.0]),
        valid_rows[4],
        (84, [2.0]),
    ]
    vectors_df = table(awkward_spark, valid_rows + dirty_rows, SCHEMA)
    neighbors_df = nearest_by_inner_product(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, **SMALL_TASK_OPTIONS
    )
    assert values(neighbors_df, COLUMNS) == brute_force_knn(
        [row for row in valid_rows if row[0] % 4 == 0], valid_rows, 10
    )


def test_returns_all_candidates_when_fewer_than_k_and_clamps_scores_to_long_range(
    spark,
):
    vectors_df = table(
        spark, [(0, [1e30]), (1, [1e20]), (2, [1e25]), (3, [-1e30])], SCHEMA
    )
    neighbors = values(
        nearest_by_inner_product(vectors_df.filter("vec_id = 0"), vectors_df),
        "rank vec_id score",
    )
    assert neighbors == [(1, 2, 2**63 - 1), (2, 1, 2**63 - 1), (3, 3, -(2**63))]


def test_empty_queries_or_candidates_return_no_rows(spark):
    single_row_df = table(spark, [(0, [1.0])], SCHEMA)
    empty_df = table(spark, [], SCHEMA)
    assert (
        nearest_by_inner_product(single_row_df, empty_df).collect()
        == nearest_by_inner_product(empty_df, single_row_df).collect()
        == []
    )
