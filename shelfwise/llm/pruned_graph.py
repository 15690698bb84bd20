"""Build a robust-pruned neighbour graph over one shard of unit vectors and run range searches on it.

Based on Subramanya et al. (2019). A graph is a matrix with one row of neighbour indices per point,
padded with -1. Pruning is vectorised across points, and search across queries.
"""

import numpy as np

NO_NEIGHBOUR = -1
PAIRS_PER_BATCH = 2**14


def build_graph(points: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Link each point to at most `degree` pruned nearest neighbours and about a quarter as many pruned random points.

    The random points provide long-range edges that let a search escape a dense cluster.
    """
    n_points = len(points)
    distances = np.sqrt(np.maximum(2 - 2 * points @ points.T, 0))
    np.fill_diagonal(distances, 0)
    n_candidates = min(3 * degree, n_points)
    nearest_ids = np.argpartition(distances, n_candidates - 1, axis=1)[:, :n_candidates]
    random_ids = np.random.default_rng(0).integers(
        n_points, size=(n_points, degree // 4 + 1)
    )
    return np.hstack(
        [
            robust_prune(distances, candidates, degree, alpha)
            for candidates in (nearest_ids, random_ids)
        ]
    )


def robust_prune(
    distances: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Repeatedly select each point's nearest candidate and prune those `alpha` times closer to it than to the point."""
    rows = np.arange(len(candidates))[:, None]
    candidates = candidates[
        rows, np.argsort(distances[rows, candidates], axis=1, kind="stable")
    ]
    candidate_distances = distances[rows, candidates]
    remaining = candidates != rows
    neighbours = np.full(
        (len(candidates), min(degree, candidates.shape[1])), NO_NEIGHBOUR
    )
    for step in range(neighbours.shape[1]):
        nearest = candidates[rows, remaining.argmax(axis=1, keepdims=True)]
        neighbours[:, step] = np.where(
            remaining.any(axis=1), nearest[:, 0], NO_NEIGHBOUR
        )
        remaining &= alpha * distances[nearest, candidates] > candidate_distances
    return neighbours


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    threshold: float,
    beam_width: int,
    known_matches: np.ndarray,
) -> np.ndarray:
    """Return a query-by-point boolean matrix of the matches found with cosine similarity of at least `threshold`.

    A greedy search from the medoid finds the initial matches, and `known_matches` may supply more. The
    search then expands from every match along edges in both directions until it finds no new matches.
    """
    matches, visited = _greedy_search(points, graph, queries, threshold, beam_width)
    adjacency = np.zeros((len(points), len(points) + 1), np.float32)
    adjacency[np.arange(len(points))[:, None], graph] = 1
    adjacency = adjacency[:, :-1] + adjacency[:, :-1].T

    matches = matches | known_matches
    visited = visited | known_matches
    frontier = matches.copy()
    while len(active := np.flatnonzero(frontier.any(axis=1))):
        rows, columns = np.nonzero(
            (frontier[active].astype(np.float32) @ adjacency > 0) & ~visited[active]
        )
        rows = active[rows]
        visited[rows, columns], frontier[:] = True, False
        for start in range(0, len(rows), PAIRS_PER_BATCH):
            pairs = (
                rows[start : start + PAIRS_PER_BATCH],
                columns[start : start + PAIRS_PER_BATCH],
            )
            frontier[pairs] = (
                np.einsum("pd,pd->p", queries[pairs[0]], points[pairs[1]]) >= threshold
            )
        matches |= frontier
    return matches


def _greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    threshold: float,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each query's best unexpanded point until its top `beam_width` points are all expanded.

    Return boolean masks of the matching points and of all visited points.
    """
    # The extra last column represents the padding index and is marked as visited.
    matches, visited = np.zeros((2, len(queries), len(points) + 1), bool)
    visited[:, NO_NEIGHBOUR] = True
    active = np.arange(len(queries))[:, None]
    candidates = np.full((len(queries), 1), (points @ points.mean(axis=0)).argmax())
    unexpanded = np.empty((len(queries), 0), int)
    cosines = np.empty((len(queries), 0), points.dtype)
    while len(active):
        is_new = ~visited[active, candidates]
        new_cosines = np.where(
            is_new,
            (points[candidates] @ queries[active[:, 0], :, None])[..., 0],
            -np.inf,
        )
        visited[active, candidates] = True
        matches[active, candidates] |= new_cosines >= threshold

        unexpanded = np.hstack([unexpanded, np.where(is_new, candidates, NO_NEIGHBOUR)])
        cosines = np.hstack([cosines, new_cosines])
        top_indices = np.argsort(-cosines, axis=1)[:, :beam_width]
        unexpanded = np.take_along_axis(unexpanded, top_indices, 1)
        cosines = np.take_along_axis(cosines, top_indices, 1)
        has_unexpanded = (unexpanded != NO_NEIGHBOUR).any(axis=1)
        active = active[has_unexpanded]
        unexpanded = unexpanded[has_unexpanded]
        cosines = cosines[has_unexpanded]
        to_expand = np.arange(len(active)), (unexpanded != NO_NEIGHBOUR).argmax(axis=1)
        candidates, unexpanded[to_expand] = graph[unexpanded[to_expand]], NO_NEIGHBOUR
    return matches[:, :-1], visited[:, :-1]
