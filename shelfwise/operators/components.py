"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration merges every node into the node with the smallest hash within two hops. The graph
shrinks by a constant factor on average regardless of its shape, so a path of n nodes takes about
log n iterations and a star takes one. Adjacency lists are never collected, and each iteration is
materialised to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from shelfwise.operators.joins import lookup_join
from shelfwise.sources.folders import materialise


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` in the edge list with its `component`: the smallest node id in its connected component.

    `edge_list` has two columns, the endpoints of an undirected edge.
    """
    edges = materialise(edge_list.toDF("a", "b"))
    root_mappings = []
    while True:
        root_mappings.append(
            materialise(_merge_targets(edges, seed=len(root_mappings)))
        )
        edges = materialise(_contract_edges(edges, root_mappings[-1]))
        if edges.isEmpty():
            break

    roots = root_mappings.pop()
    while root_mappings:
        joined = lookup_join(root_mappings.pop(), roots.toDF("root", "final"), "root")
        roots = materialise(
            joined.select("node", coalesce("final", "root").alias("root"))
        )
    component_ids = roots.groupBy("root").agg(F.min("node").alias("component"))
    return lookup_join(roots, component_ids, "root").select("node", "component")


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the `root` it merges into: the node with the smallest hash within two hops, possibly itself."""
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    priorities = (
        struct(xxhash64(lit(seed), column).alias("lot"), col(column).alias("id"))
        for column in directed_edges.columns
    )
    one_hop_min = directed_edges.groupBy("neighbour").agg(
        F.min(least(*priorities)).alias("winner")
    )
    return (
        lookup_join(directed_edges, one_hop_min, "neighbour")
        .groupBy("node")
        .agg(F.min("winner")["id"].alias("root"))
    )


def _contract_edges(edges: DataFrame, root_mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its root, then drop self-loops and duplicate edges."""
    for column in "ab":
        edges = lookup_join(edges, root_mapping.toDF(column, f"root_{column}"), column)
    remaining_edges = edges.filter("root_a != root_b")
    return remaining_edges.selectExpr(
        "least(root_a, root_b) AS a", "greatest(root_a, root_b) AS b"
    ).distinct()
