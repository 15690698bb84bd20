"""Exact top-k search by inner product, as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

An extra coordinate maps all vectors onto a sphere, where the nearest neighbour has the highest
inner product (Bachrach et al., 2014). Queries and data are partitioned into cells by nearest pivot.
Per-cell statistics bound the distance from any query in a cell to its k-th neighbour, which prunes
the data. Only the remaining candidates are replicated to the query's group and scored in blocks.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    lit,
    size,
    sqrt,
)

from shelfwise.llm.arrays import to_matrix
from shelfwise.llm.corpus import sample_by_hash
from shelfwise.llm.vectors import is_finite, quantise
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.sources.folders import materialise

HITS_SCHEMA = "query_id long, vec_id long, score long, rounded_score double"
QUERY_BATCH_SIZE = 256
# Bounds are widened by this fraction of the sphere's radius, which far exceeds any rounding error.
DISTANCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SphericalTransform:
    """A transform that reduces maximum inner product search to Euclidean nearest-neighbour search."""

    dimensions: int
    radius: float

    def lift(self, vectors: pa.Array, as_queries: bool) -> np.ndarray:
        """Map vectors onto the sphere: data via an extra coordinate, queries by rescaling, which preserves their hits."""
        matrix = to_matrix(vectors, self.dimensions)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        if as_queries:
            return np.hstack([matrix * (self.radius / np.maximum(norms, 1)), 0 * norms])
        return np.hstack([matrix, np.sqrt(np.maximum(self.radius**2 - norms**2, 0))])


def nearest_by_inner_product(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    scale: int = 1024,
    pivots: int = 256,
    group_size: int = 4096,
    block_size: int = 4096,
) -> DataFrame:
    """Return the top `k` rows of `data` for each query, as `query_id`, `rank` (from 1), `vec_id` and `score`.

    Both inputs have `vec_id` and `embedding`. Components are quantised to floor(scale * x), and the
    score is their exact inner product, clamped to the range of a long. Ties go to the smaller vec_id,
    and a query never matches its own id. Each task scores about `group_size` queries against
    `block_size` rows. The `pivots` are sampled from the data and affect only performance.

    Rows with a null id, a null vector, or null or non-finite components are dropped. Rows are
    deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded. Other columns
    are ignored. If either input is empty, the result is empty.
    """
    routed = route_to_groups(queries, data, k, scale, pivots, group_size, block_size)
    grouped_queries, grouped_data = (df.groupBy("group", "block") for df in routed)
    hits = grouped_queries.cogroup(grouped_data).applyInArrow(
        lambda left, right: _top_k_hits(left, right, k), HITS_SCHEMA
    )
    top_hits = top_n_per_group(
        hits, k, [desc("score"), desc("rounded_score"), "vec_id"], ["query_id"]
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def route_to_groups(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    scale: int,
    pivots: int,
    group_size: int,
    block_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the queries and their candidate data, each as `id` and `vector` keyed by a task's `group` and `block`."""
    spark = data.sparkSession
    data = materialise(_prepare_vectors(data, scale))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    dimensions, radius = data.agg(
        F.max(size("vector")), sqrt(F.max(squared_norm))
    ).first()
    transform = SphericalTransform(dimensions or 0, radius or 0.0)
    centres = transform.lift(
        sample_by_hash(data, pivots, "id").toArrow()["vector"], as_queries=False
    )
    queries = _prepare_vectors(queries, scale).filter(lit(len(centres) > 0))
    queries = _assign_cells(queries, transform, centres, True)
    data = _assign_cells(data, transform, centres, False)

    # Use k + 1 because a query may be its own neighbour. Both collected summaries have at most one row per pivot.
    nearest_to_pivot = top_n_per_group(
        data.select("cell", "distance"), k + 1, ["distance"], ["cell"]
    )
    nearest_to_pivot = nearest_to_pivot.groupBy("cell").agg(
        collect_list("distance").alias("innermost")
    )
    data_cells = _summarise_cells(data).join(nearest_to_pivot, "cell").collect()
    query_routes, data_routes = _plan_routes(
        _summarise_cells(queries).collect(),
        data_cells,
        centres,
        k + 1,
        group_size,
        block_size,
    )

    route_schema = "cell int, first_group int, groups int, blocks int"
    queries = queries.join(
        broadcast(spark.createDataFrame(query_routes, route_schema)), "cell"
    )
    data = data.join(
        broadcast(
            spark.createDataFrame(data_routes, f"{route_schema}, least_distance double")
        ),
        "cell",
    )
    queries = queries.selectExpr(
        "first_group + pmod(hash(id), groups) AS group",
        "explode(sequence(0, blocks - 1)) AS block",
        "id",
        "vector",
    )
    data = data.filter("distance >= least_distance").selectExpr(
        "explode(sequence(first_group, first_group + groups - 1)) AS group",
        "pmod(hash(id), blocks) AS block",
        "id",
        "vector",
    )
    return queries, data


def _prepare_vectors(df: DataFrame, scale: int) -> DataFrame:
    df = df.select(col("vec_id").cast("long").alias("id"), "embedding")
    valid_rows = df.filter(col("id").isNotNull() & is_finite(col("embedding")))
    return valid_rows.groupBy("id").agg(
        quantise(F.min("embedding"), scale).alias("vector")
    )


def _assign_cells(
    df: DataFrame, transform: SphericalTransform, centres: np.ndarray, as_queries: bool
) -> DataFrame:
    """Add each vector's `cell` (the index of its nearest pivot) and its `distance` to that pivot."""

    @arrow_udf("cell int, distance double")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        distances = _pairwise_distances(transform.lift(vectors, as_queries), centres)
        cells = distances.argmin(axis=1).astype(np.int32)
        return pa.StructArray.from_arrays(
            [cells, distances.min(axis=1)], ["cell", "distance"]
        )

    return materialise(
        df.withColumn("place", find_nearest_pivot("vector")).select(
            "id", "vector", "place.*"
        )
    )


def _summarise_cells(df: DataFrame) -> DataFrame:
    return df.groupBy("cell").agg(
        F.count("*").alias("size"), F.max("distance").alias("radius")
    )


def _pairwise_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (centres**2).sum(axis=1)
        - 2 * points @ centres.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _plan_routes(
    query_cells: list,
    data_cells: list,
    centres: np.ndarray,
    count: int,
    group_size: int,
    block_size: int,
) -> tuple[list[tuple], list[tuple]]:
    """Build the routing tables: at most one query route per query cell, and one data route per pair of cells."""
    pivot_distances = _pairwise_distances(centres, centres)
    tolerance = DISTANCE_TOLERANCE * np.linalg.norm(centres[:1])
    get_lower_bounds = partial(
        _distance_lower_bounds, data_cells, pivot_distances, count
    )
    query_routes, data_routes, first_group = [], [], 0
    for cluster in _cluster_query_cells(query_cells, pivot_distances, group_size):
        bounds = (
            np.min([get_lower_bounds(cell) for cell in cluster], axis=0) - tolerance
        )
        candidates = [
            (cell, distance)
            for cell, distance in zip(data_cells, bounds.tolist())
            if distance <= cell.radius
        ]
        num_groups = -(-sum(cell.size for cell in cluster) // group_size)
        route = (
            first_group,
            num_groups,
            sum(cell.size for cell, _ in candidates) // block_size + 1,
        )
        query_routes += [(cell.cell, *route) for cell in cluster]
        data_routes += [(cell.cell, *route, distance) for cell, distance in candidates]
        first_group += num_groups
    return query_routes, data_routes


def _distance_lower_bounds(
    data_cells: list, between: np.ndarray, count: int, query_cell
) -> np.ndarray:
    """Return, per data cell, the minimum pivot distance at which a row can be a hit for a query in `query_cell`.

    By the triangle inequality, the distance from a query to a row differs from the distance between
    their pivots (given by `between`) by at most the sum of their distances to their own pivots.
    """
    pivot_distances = between[query_cell.cell, [cell.cell for cell in data_cells]]
    upper_bounds = np.concatenate(
        [
            distance + np.array(cell.innermost)
            for distance, cell in zip(pivot_distances, data_cells)
        ]
    )
    search_radius = (
        query_cell.radius + np.sort(upper_bounds)[count - 1]
        if len(upper_bounds) >= count
        else np.inf
    )
    return pivot_distances - query_cell.radius - search_radius


def _cluster_query_cells(
    query_cells: list, between: np.ndarray, group_size: int
) -> list[list]:
    """Cluster nearby cells, up to `group_size` queries each. A larger cell is its own cluster, spanning several groups."""
    remaining, clusters = sorted(query_cells), []
    while remaining:
        seed_distances = between[remaining[0].cell]
        remaining.sort(key=lambda cell, distances=seed_distances: distances[cell.cell])
        num_cells = max(
            np.searchsorted(
                np.cumsum([cell.size for cell in remaining]), group_size, "right"
            ),
            1,
        )
        clusters, remaining = [*clusters, remaining[:num_cells]], remaining[num_cells:]
    return clusters


def _top_k_hits(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` hits within one block."""
    data = data.sort_by("id")
    ids = data["id"].to_numpy()
    points = to_matrix(data["vector"])
    results = [(np.empty(0, np.int64),) * 3 + (np.empty(0),)]
    for start in range(0, len(queries) if len(data) else 0, QUERY_BATCH_SIZE):
        batch = queries.slice(start, QUERY_BATCH_SIZE)
        query_ids = batch["id"].to_numpy()
        scores = _exact_inner_products(
            to_matrix(batch["vector"], points.shape[1]), points
        )
        threshold_index = max(len(ids) - k - 1, 0)
        is_candidate = (
            scores
            >= np.partition(scores, threshold_index, axis=1)[:, threshold_index, None]
        )
        rows, columns = np.nonzero(is_candidate & (query_ids[:, None] != ids))
        score_order = np.argsort(-scores[rows, columns], kind="stable")
        columns = columns[score_order[np.argsort(rows[score_order], kind="stable")]]
        in_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        top_scores = scores[rows[in_top_k], columns[in_top_k]]
        clamped_scores = np.clip(top_scores, -(2**63), 2**63 - 1).astype(np.int64)
        results.append(
            (
                query_ids[rows[in_top_k]],
                ids[columns[in_top_k]],
                clamped_scores,
                top_scores.astype(float),
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))),
        ["query_id", "vec_id", "score", "rounded_score"],
    )


def _exact_inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using doubles if every partial sum stays below 2^53 and Python integers otherwise."""
    if np.abs(queries).sum(axis=1).max() * np.abs(points).max(initial=0) < 2**53:
        return queries @ points.T
    to_python_int = np.frompyfunc(int, 1, 1)
    return to_python_int(queries) @ to_python_int(points).T
