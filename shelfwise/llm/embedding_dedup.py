"""Near-duplicate detection for embeddings, using range search on a robust-pruned graph.

1. Identical vectors are deduplicated into one node, and each node is assigned to its nearest `clusters`.
2. A `pruned_graph` is built per cluster, or per shard of a large one. Each node's adjacency lists
   are then merged.
3. Every node queries the merged graph within each of its clusters, starting from the medoid. Candidate
   links are verified in double precision and counted within the task, so pairs are never shuffled.
4. Recall is measured by comparing a sample of nodes with all nodes. If it is too low, the search is
   retried with more overlap and a wider beam.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    first,
    flatten,
    lit,
    monotonically_increasing_id,
    size,
    sqrt,
    when,
    xxhash64,
)

from shelfwise.llm.arrays import label_components, to_list_array, to_matrix
from shelfwise.llm.clumps import count_clump_links, find_clumps, repartition_by_clump
from shelfwise.llm.clusters import CLUSTER_KEY, Codebooks, normalise_rows
from shelfwise.llm.corpus import sample_by_hash
from shelfwise.llm.pruned_graph import NO_NEIGHBOUR, build_graph, range_search
from shelfwise.llm.tiles import TILE_KEY, assign_blocks, replicate_to_tiles
from shelfwise.llm.vectors import is_finite
from shelfwise.operators.components import connected_components
from shelfwise.operators.joins import lookup_join
from shelfwise.sources.folders import materialise

log = logging.getLogger(__name__)

# A 128-bit hash of label and vector.
CONTENT_HASH_COLUMNS = ("high", "low")
# The search runs in single precision, so it accepts candidates within this tolerance of the threshold.
SEARCH_MARGIN = 1e-4


class LowRecallError(RuntimeError):
    """Raised when recall is still below the minimum after the last search attempt."""


@dataclass(frozen=True)
class GraphIndexConfig:
    """Settings for building and searching the graph index and for measuring its recall.

    Each node is assigned to `overlap` clusters, and a task holds at most two shards of `shard_size`
    nodes. Clusters with at least `crowded_from` shards are checked for `clumps`. The clusters are
    fitted on `fit_sample` nodes, and recall is measured on `audit_sample` nodes.
    """

    overlap: int = 4
    shard_size: int = 1024
    crowded_from: int = 16
    degree: int = 16
    alpha: float = 1.2
    beam: int = 12
    fit_sample: int = 16384
    audit_sample: int = 2048
    min_recall: float = 0.95
    attempts: int = 4


def group_by_embedding(
    vectors: DataFrame,
    threshold: float = 0.93,
    index: GraphIndexConfig = GraphIndexConfig(),
) -> DataFrame:
    """Link and group rows with the same `label` and an `embedding` cosine similarity of at least `threshold`.

    Returns one row per input row with `vec_id`, `n_links` (directly linked rows), `component_id` (the
    smallest vec_id in its connected component), `kept` (whether vec_id equals component_id) and the
    overall `audited_recall`. There are no false positives; `LowRecallError` is raised if too many
    links are missed.

    A row is kept without links if its id or label is null, or its vector is null, zero or contains a
    null or non-finite element. Vectors of different dimensions are not compared. Repeated rows are
    linked like any other duplicates. Other columns are ignored, and empty input gives empty output.
    """
    vector = col("vector")
    is_valid = (
        expr("vec_id IS NOT NULL AND label IS NOT NULL")
        & is_finite(vector)
        & exists(vector, lambda x: x != 0)
    )
    hash_columns = {
        name: when(is_valid, xxhash64(lit(name), "label", vector))
        for name in CONTENT_HASH_COLUMNS
    }
    rows = vectors.select(
        "vec_id", "label", col("embedding").alias("vector")
    ).withColumns(hash_columns)
    nodes = _build_nodes(rows.filter("high IS NOT NULL"))
    link_stats, recall = _find_links_with_recall_check(nodes, threshold, index)

    components = connected_components(
        link_stats.filter("node != root").select("node", "root").distinct()
    )
    link_counts = link_stats.groupBy("node").agg(
        F.sum("linked_rows").alias("linked_rows")
    )
    node_stats = (
        nodes.drop("vector")
        .join(link_counts, "node", "left")
        .join(components, "node", "left")
    )
    node_stats = materialise(
        node_stats.withColumn("component", coalesce("component", "node"))
    )
    component_ids = node_stats.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    groups = lookup_join(node_stats, component_ids, "component").selectExpr(
        *CONTENT_HASH_COLUMNS,
        "component_id",
        "coalesce(linked_rows, 0) + copies - 1 AS n_links",
    )
    return lookup_join(rows, groups, CONTENT_HASH_COLUMNS).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
        coalesce(col("component_id") == col("vec_id"), lit(True)).alias("kept"),
        lit(recall).alias("audited_recall"),
    )


def _build_nodes(rows: DataFrame) -> DataFrame:
    """Deduplicate to one `node` per label and vector, with its row count (`copies`) and `scope` (label and length)."""
    first_values = (first(name).alias(name) for name in ("label", "vector"))
    nodes = rows.groupBy(*CONTENT_HASH_COLUMNS).agg(
        *first_values, F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = materialise(
        nodes.withColumns(
            {"node": monotonically_increasing_id(), "length": size("vector")}
        )
    )
    scopes = nodes.groupBy("label", "length").agg(
        F.min("node").alias("scope"), F.count("*").alias("scope_size")
    )
    return lookup_join(nodes, materialise(scopes), ["label", "length"]).drop(
        "label", "length"
    )


def _find_links_with_recall_check(
    nodes: DataFrame, threshold: float, index: GraphIndexConfig
) -> tuple[DataFrame, float]:
    probes = (
        sample_by_hash(nodes, index.audit_sample, "low")
        .select("node", "scope", "vector")
        .toArrow()
    )
    true_degrees = materialise(_compute_true_degrees(nodes, probes, threshold))
    for _ in range(index.attempts):
        link_stats = materialise(_find_links(nodes, threshold, index))
        recall = _compute_recall(true_degrees, link_stats)
        log.info(
            "recall %.4f with overlap %d and beam %d", recall, index.overlap, index.beam
        )
        if recall >= index.min_recall:
            return link_stats, recall
        index = replace(index, overlap=2 * index.overlap, beam=2 * index.beam)
    raise LowRecallError(
        f"The search found less than {index.min_recall:.0%} of the audited links."
    )


def _find_links(
    nodes: DataFrame, threshold: float, index: GraphIndexConfig
) -> DataFrame:
    """Return each node's linked node and row counts and local `root`, for every tile in which it has links."""
    members = nodes.join(
        materialise(_assign_clusters(nodes, index)), "node"
    ).withColumn("cluster", explode("clusters"))
    shards = assign_blocks(members, CLUSTER_KEY, "high", index.shard_size)
    skewed_clusters = shards.filter(col("parts") >= index.crowded_from)
    if skewed_clusters.isEmpty():
        return _search_shards(shards, threshold, index)
    clumps = find_clumps(skewed_clusters, threshold)
    link_stats = _search_shards(
        repartition_by_clump(shards, clumps, index.shard_size), threshold, index
    )
    return link_stats.union(count_clump_links(clumps))


def _search_shards(
    shards: DataFrame, threshold: float, index: GraphIndexConfig
) -> DataFrame:
    adjacency = shards.select(*CLUSTER_KEY, "part", "node", "high", "vector").groupBy(
        *CLUSTER_KEY, "part"
    )
    adjacency = adjacency.applyInArrow(
        lambda shard: _build_shard(shard, index), "node long, neighbours array<long>"
    )
    graph = adjacency.groupBy("node").agg(
        array_distinct(flatten(collect_list("neighbours"))).alias("neighbours")
    )

    tiles = replicate_to_tiles(shards.join(graph, "node")).groupBy(
        *CLUSTER_KEY, *TILE_KEY
    )
    output_schema = "node long, root long, linked_nodes long, linked_rows long"
    return tiles.applyInArrow(
        lambda tile: _search_tile(tile, threshold, index.beam), output_schema
    )


def _assign_clusters(nodes: DataFrame, index: GraphIndexConfig) -> DataFrame:
    """Assign each node its `clusters`, using enough clusters per scope for each to fill about half a shard."""
    num_centroids = ceil(sqrt(col("scope_size") * 2 * index.overlap / index.shard_size))
    num_centroids = when(col("scope_size") > index.shard_size, num_centroids).otherwise(
        1
    )
    sample = normalise_rows(
        to_matrix(
            sample_by_hash(nodes, index.fit_sample, "high")
            .select("vector")
            .toArrow()["vector"]
        )
    )
    codebooks = Codebooks.fit(sample, nodes.agg(F.max(num_centroids)).first()[0] or 0)
    return nodes.select(
        "node",
        _nearest_clusters(codebooks, num_centroids, index.overlap).alias("clusters"),
    )


def _nearest_clusters(
    codebooks: Codebooks, num_centroids: Column, overlap: int
) -> Column:
    @arrow_udf("array<long>")
    def find_nearest(vectors: pa.Array, centroid_counts: pa.Array) -> pa.Array:
        points = normalise_rows(to_matrix(vectors, codebooks.dimensions))
        centroid_counts = centroid_counts.to_numpy()
        clusters = {}
        for count in np.unique(centroid_counts):
            rows = np.flatnonzero(centroid_counts == count)
            clusters.update(
                zip(rows.tolist(), codebooks.nearest(points[rows], count, overlap))
            )
        return to_list_array([clusters[row] for row in range(len(points))], np.int64)

    return find_nearest("vector", num_centroids)


def _build_shard(shard: pa.Table, index: GraphIndexConfig) -> pa.Table:
    # Row order is not guaranteed, so sort by content hash for deterministic results.
    shard = shard.sort_by("high")
    nodes = shard["node"].to_numpy()
    graph = build_graph(
        normalise_rows(to_matrix(shard["vector"])), index.degree, index.alpha
    )
    return pa.table(
        {
            "node": nodes,
            "neighbours": to_list_array(
                [nodes[row[row != NO_NEIGHBOUR]] for row in graph], np.int64
            ),
        }
    )


def _search_tile(tile: pa.Table, threshold: float, beam_width: int) -> pa.Table:
    """Query each shard of the tile with the nodes of the other, or a single shard with its own nodes."""
    tile = tile.sort_by("high")
    points_f64 = normalise_rows(to_matrix(tile["vector"]))
    shard_ids = tile["part"].to_numpy()
    points = points_f64.astype(np.float32)
    linked = np.zeros((len(tile), len(tile)), bool)
    low, high = (tile[name][0].as_py() for name in TILE_KEY)
    for query_shard, target_shard in {(low, high), (high, low)}:
        queries = np.flatnonzero(shard_ids == query_shard)
        members = np.flatnonzero(shard_ids == target_shard)
        if len(members):
            graph = _induced_subgraph(tile.take(members))
            is_self = queries[:, None] == members
            matches = range_search(
                points[members],
                graph,
                points[queries],
                threshold - SEARCH_MARGIN,
                beam_width,
                is_self,
            )
            linked[np.ix_(queries, members)] = matches & ~is_self

    linked |= linked.T
    candidates = np.flatnonzero(linked.any(axis=1))
    tile, points_f64 = tile.take(candidates), points_f64[candidates]
    linked = (
        linked[np.ix_(candidates, candidates)]
        & (points_f64 @ points_f64.T >= threshold)
        & ~_shares_earlier_cluster(tile)
    )
    nodes = tile["node"].to_numpy()
    return pa.table(
        {
            "node": nodes,
            "root": nodes[label_components(len(nodes), *np.nonzero(np.triu(linked)))],
            "linked_nodes": linked.sum(axis=1),
            "linked_rows": linked @ tile["copies"].to_numpy(),
        }
    )


def _induced_subgraph(members: pa.Table) -> np.ndarray:
    """Return the subgraph of the merged graph induced by `members`, with nodes identified by row index."""
    adjacency = members["neighbours"].combine_chunks()
    targets = (
        pc.index_in(adjacency.flatten(), members["node"])
        .fill_null(NO_NEIGHBOUR)
        .to_numpy()
    )
    edges = np.sort(
        (adjacency.value_parent_indices().to_numpy() * len(members) + targets)[
            targets != NO_NEIGHBOUR
        ]
    )
    sources, targets = np.divmod(edges, len(members))
    slots = np.arange(len(sources)) - np.searchsorted(sources, sources)
    graph = np.full((len(members), slots.max(initial=0) + 1), NO_NEIGHBOUR)
    graph[sources, slots] = targets
    return graph


def _shares_earlier_cluster(tile: pa.Table) -> np.ndarray:
    """Flag pairs that also share a cluster with a lower id. A pair is counted only in its lowest shared cluster."""
    cluster_lists = tile["clusters"].combine_chunks()
    rows = cluster_lists.value_parent_indices().to_numpy()
    clusters = cluster_lists.flatten().to_numpy()
    is_earlier = clusters < tile["cluster"].to_numpy()[rows]
    earlier_clusters, columns = np.unique(clusters[is_earlier], return_inverse=True)
    membership = np.zeros((len(tile), len(earlier_clusters)), np.float32)
    membership[rows[is_earlier], columns] = 1
    return membership @ membership.T > 0


def _compute_true_degrees(
    nodes: DataFrame, probes: pa.Table, threshold: float
) -> DataFrame:
    """Compute the `true_degree` of each probe that has links, by blockwise brute-force comparison with all nodes."""
    probe_nodes = probes["node"].to_numpy()
    probe_scopes = probes["scope"].to_numpy()
    probe_points = normalise_rows(to_matrix(probes["vector"]))

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        degrees = np.zeros(len(probe_nodes), np.int64)
        for block in (
            batch[start : start + 1024]
            for batch in batches
            for start in range(0, len(batch), 1024)
        ):
            matches = (
                probe_points
                @ normalise_rows(to_matrix(block["vector"], probe_points.shape[1])).T
                >= threshold
            )
            matches &= probe_scopes[:, None] == block["scope"].to_numpy()
            degrees += (
                matches & (probe_nodes[:, None] != block["node"].to_numpy())
            ).sum(axis=1)
        yield pa.record_batch(
            {"node": probe_nodes[degrees > 0], "degree": degrees[degrees > 0]}
        )

    partial_counts = nodes.select("node", "scope", "vector").mapInArrow(
        count_links, "node long, degree long"
    )
    return partial_counts.groupBy("node").agg(F.sum("degree").alias("true_degree"))


def _compute_recall(true_degrees: DataFrame, link_stats: DataFrame) -> float:
    """Return the lower of micro- and macro-averaged recall over the probes, or 1 if they have no links."""
    degrees = (
        lookup_join(link_stats, true_degrees, "node", "left_semi")
        .groupBy("node")
        .agg(F.sum("linked_nodes").alias("degree"))
    )
    comparison = true_degrees.join(degrees, "node", "left").fillna(0, "degree")
    recall = comparison.selectExpr(
        "least(1D, sum(degree) / sum(true_degree), avg(degree / true_degree))"
    )
    return round(recall.first()[0], 6)
