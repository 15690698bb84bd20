"""Skew handling that avoids quadratic work on very large groups of near-duplicates.

Such a group splits its clusters into many blocks, and every pair of blocks becomes a tile. However,
by the triangle inequality, all vectors within half the threshold angle of a centroid are linked and
form a clique (a "clump"). Clump members therefore get dedicated blocks, which are searched against
all other blocks but not against each other. Links within a clump are counted by aggregation.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    isnull,
    pmod,
    struct,
    when,
)

from shelfwise.llm.arrays import to_list_array, to_matrix
from shelfwise.llm.clusters import CLUSTER_KEY, normalise_rows
from shelfwise.operators.joins import lookup_join
from shelfwise.sources.folders import materialise

# Safety margin on the membership threshold, so that rounding errors cannot produce false-positive links.
CLUMP_MARGIN = 1e-9


def find_clumps(skewed_clusters: DataFrame, threshold: float) -> DataFrame:
    """Return the nodes close to the centroid of a skewed cluster, with their `copies` and `clump`.

    The centroid is the mean of the cluster's first block. A node close to several centroids is
    assigned to the clump of the largest cluster, as are its near-duplicates.
    """
    first_blocks = (
        skewed_clusters.filter("part = 0")
        .select(*CLUSTER_KEY, "vector")
        .groupBy(*CLUSTER_KEY)
    )
    centroids = materialise(
        first_blocks.applyInArrow(
            _compute_centroid, "scope long, cluster long, centre array<double>"
        )
    )

    @arrow_udf("boolean")
    def is_close(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        cosines = np.einsum(
            "nd,nd->n",
            normalise_rows(to_matrix(vectors)),
            normalise_rows(to_matrix(centroids)),
        )
        return pa.array(cosines >= np.sqrt((1 + threshold) / 2) + CLUMP_MARGIN)

    members = lookup_join(skewed_clusters, centroids, CLUSTER_KEY, "inner").filter(
        is_close("vector", "centre")
    )
    return materialise(
        members.groupBy("node", "copies").agg(
            F.max(struct("parts", *CLUSTER_KEY)).alias("clump")
        )
    )


def repartition_by_clump(
    shards: DataFrame, clumps: DataFrame, block_size: int
) -> DataFrame:
    """Reassign the output of `assign_blocks` so that each clump has dedicated blocks that skip each other."""
    members = lookup_join(
        shards.drop("part", "parts"), clumps.select("node", "clump"), "node"
    )
    members = members.withColumn("kind", struct("clump"))
    groups = members.groupBy(*CLUSTER_KEY, "kind").agg(
        ceil(count("*") / block_size).alias("own_parts")
    )
    cluster_window = Window.partitionBy(*CLUSTER_KEY)
    first_block = F.sum("own_parts").over(cluster_window.orderBy("kind")) - col(
        "own_parts"
    )
    groups = materialise(
        groups.withColumns(
            {
                "parts": F.sum("own_parts").over(cluster_window),
                "first_part": first_block,
            }
        )
    )
    block_columns = {
        "part": col("first_part") + pmod("lot", "own_parts"),
        "skip_from": col("first_part"),
        "skipped": when(isnull("clump"), 0).otherwise(col("own_parts")),
    }
    return (
        lookup_join(members, groups, [*CLUSTER_KEY, "kind"])
        .withColumns(block_columns)
        .select(*shards.columns)
    )


def count_clump_links(clumps: DataFrame) -> DataFrame:
    """Count the nodes and rows each member links to within its clump, and add the clump's `root` node."""
    totals = clumps.groupBy("clump").agg(F.min("node"), count("*"), F.sum("copies"))
    members = lookup_join(
        clumps, totals.toDF("clump", "root", "nodes", "rows"), "clump"
    )
    return members.selectExpr(
        "node", "root", "nodes - 1 AS linked_nodes", "rows - copies AS linked_rows"
    )


def _compute_centroid(part: pa.Table) -> pa.Table:
    centroid = normalise_rows(to_matrix(part["vector"])).mean(axis=0)
    return (
        part.drop_columns("vector")
        .slice(0, 1)
        .append_column("centre", to_list_array([centroid], float))
    )
