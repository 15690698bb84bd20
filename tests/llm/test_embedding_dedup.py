"""Tests for embedding deduplication and the pruned graph index, compared with brute-force results."""

from collections import Counter

import numpy as np
import pytest

from shelfwise.llm.clumps import count_clump_links, find_clumps, repartition_by_clump
from shelfwise.llm.clusters import CLUSTER_KEY, normalise_rows
from shelfwise.llm.embedding_dedup import (
    GraphIndexConfig,
    LowRecallError,
    group_by_embedding,
)
from shelfwise.llm.pruned_graph import (
    NO_NEIGHBOUR,
    build_graph,
    range_search,
    robust_prune,
)
from shelfwise.llm.tiles import assign_blocks, replicate_to_tiles
from tests.llm.corpora import find_connected_components, table
from tests.results import values

SCHEMA = "vec_id long, embedding array<double>, label int"
NAN, INFINITY = float("nan"), float("inf")


def generate_near_duplicate_vectors():
    """Generate random unit vectors with known near-duplicates.

    300 pairs are just above the similarity threshold and 100 are just below it. A third of all
    vectors form one dense clump.
    """
    rng = np.random.default_rng(7)
    base = normalise_rows(rng.normal(size=(800, 32)))
    orthogonal = rng.normal(size=(400, 32))
    orthogonal = normalise_rows(
        orthogonal - (orthogonal * base[:400]).sum(axis=1, keepdims=True) * base[:400]
    )
    cosines = np.repeat([0.931, 0.92999], [300, 100])[:, None]
    neighbours = cosines * base[:400] + np.sqrt(1 - cosines**2) * orthogonal
    clump = base[-1] + rng.normal(size=(600, 32)) * rng.uniform(0.005, 0.05, (600, 1))
    return normalise_rows(np.vstack([base, neighbours, clump]))


@pytest.fixture(scope="module")
def vectors(spark):
    return table(
        spark,
        [
            (vec_id, vector, 0)
            for vec_id, vector in enumerate(generate_near_duplicate_vectors().tolist())
        ],
        SCHEMA,
    )


def test_robust_prune_drops_candidates_occluded_by_closer_neighbour():
    coordinates = np.array([0.0, 1.0, 2.0, -3.0, 20.0])
    distances = np.abs(coordinates[:, None] - coordinates)
    assert robust_prune(distances, np.tile(np.arange(5), (5, 1)), 4, alpha=1.2)[
        0
    ].tolist() == [1, 3, 4, NO_NEIGHBOUR]


def test_range_search_is_not_limited_by_beam_width():
    points = generate_near_duplicate_vectors()[::2]
    queries = generate_near_duplicate_vectors()[1::2]
    in_range = queries @ points.T >= 0.93
    matches = range_search(
        points, build_graph(points, 16, 1.2), queries, 0.93, 12, np.zeros_like(in_range)
    )
    assert not (matches & ~in_range).any()
    assert matches.sum() > 0.99 * in_range.sum() and matches.sum(axis=1).max() > 250


@pytest.mark.parametrize("crowded_from", [16, 3], ids=["tile by tile", "with a clump"])
def test_sharded_search_has_high_recall_and_no_false_positives(vectors, crowded_from):
    adjacency = (
        generate_near_duplicate_vectors() @ generate_near_duplicate_vectors().T >= 0.93
    ) & ~np.eye(1800, dtype=bool)
    result = group_by_embedding(
        vectors, index=GraphIndexConfig(shard_size=256, crowded_from=crowded_from)
    )
    ids, n_links, component_ids, recall = np.array(
        values(result, "vec_id n_links component_id audited_recall")
    ).T
    expected = np.array(
        list(
            find_connected_components(
                range(1800), np.argwhere(adjacency).tolist()
            ).values()
        )
    )

    assert (
        len(ids) == 1800
        and (n_links <= adjacency.sum(axis=1)).all()
        and n_links.sum() % 2 == 0
    )
    assert n_links[:300].mean() >= 0.9 and n_links.sum() >= 0.98 * adjacency.sum()
    assert (expected[component_ids.astype(int)] == expected).all() and (
        component_ids == expected
    ).mean() > 0.98
    assert 0.95 <= recall[0] <= n_links.sum() / adjacency.sum() + 1e-6


def test_clump_is_tiled_only_against_rest_of_cluster(spark):
    vector_expr = "array(IF(id < 5, -1D, 1D), id / 100000D) AS vector"
    members = spark.range(1005).selectExpr(
        "0L AS scope", "0L AS cluster", "id AS node", "2L AS copies", vector_expr
    )
    shards = assign_blocks(members, CLUSTER_KEY, "node", 10)
    clumps = find_clumps(shards, 0.93)
    assert (
        values(count_clump_links(clumps), "root linked_nodes linked_rows")
        == [(5, 999, 1998)] * 1000
    )
    assert (
        replicate_to_tiles(repartition_by_clump(shards, clumps, 10)).count()
        == 1000 + 5 * 101
    )


def test_audit_raises_on_low_recall(vectors):
    with pytest.raises(LowRecallError):
        group_by_embedding(
            vectors,
            index=GraphIndexConfig(
                overlap=1, shard_size=256, min_recall=0.999, attempts=1
            ),
        )


def test_handles_labels_duplicates_transitive_links_and_invalid_rows(awkward_spark):
    def make_vector(degrees, norm=1.0):
        return [
            norm * float(np.cos(np.radians(degrees))),
            norm * float(np.sin(np.radians(degrees))),
        ]

    chain = [
        (5, make_vector(0), 1),
        (3, make_vector(20, 1e200), 1),
        (4, make_vector(40, 1e-200), 1),
        (6, make_vector(0), 1),
        (6, make_vector(0), 1),
    ]
    singletons = [
        make_vector(90),
        [1.0, 0.0, 0.0],
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [INFINITY, 0.0],
    ]
    singletons = [(10 + i, vector, 1) for i, vector in enumerate(singletons)]
    singletons += [
        (20, make_vector(0), 2),
        (21, make_vector(0), None),
        (22, make_vector(0), None),
        (None, make_vector(0), 1),
    ]
    groups = values(
        group_by_embedding(table(awkward_spark, chain + singletons, SCHEMA)),
        "vec_id n_links component_id kept",
    )
    expected_linked = [
        (3, 4, 3, True),
        (4, 1, 3, False),
        (5, 3, 3, False),
        (6, 3, 3, False),
        (6, 3, 3, False),
    ]
    assert Counter(groups) == Counter(
        expected_linked + [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons]
    )


def test_empty_input_returns_no_rows(spark):
    assert group_by_embedding(table(spark, [], SCHEMA)).collect() == []
