"""Analysis of the product co-purchase graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    struct,
)

from shelfwise.baskets.pairs import pair_sort_order
from shelfwise.operators.components import connected_components
from shelfwise.operators.joins import lookup_join
from shelfwise.sources.folders import materialise

HUB_PAIRS = 20


def compute_anchor_products(
    links: DataFrame, shortlist: DataFrame, hub_pairs: int = HUB_PAIRS
) -> DataFrame:
    """Compute each linked product's degree and its hub strength over the top shortlist pairs."""
    endpoints = _explode_pair_items(links, "name")
    degrees = endpoints.groupBy("barcode", col("name").alias("product_name")).agg(
        count("*").alias("links"),
        count_if(col("kind") == "cross").alias("cross_links"),
        F.sum("receipts").alias("linked_receipts"),
    )
    top_pairs = shortlist.orderBy(*pair_sort_order()).limit(hub_pairs)
    hubs = (
        _explode_pair_items(top_pairs)
        .groupBy("barcode")
        .agg(F.sum("receipts").alias("hub_strength"))
    )
    return degrees.join(hubs, "barcode", "left").fillna({"hub_strength": 0})


def clusters(links: DataFrame) -> DataFrame:
    """Return each linked product's cluster (connected component) and that cluster's size metrics."""
    # Count each link only at its first endpoint to avoid double counting.
    link_count = count_if(col("barcode") == col("barcode_a")).alias("own_links")
    items = (
        _explode_pair_items(links, "category")
        .groupBy("barcode", "category")
        .agg(link_count)
    )
    components = connected_components(links.select("barcode_a", "barcode_b")).toDF(
        "barcode", "cluster"
    )
    members = materialise(items.join(components, "barcode"))
    cluster_sizes = members.groupBy("cluster").agg(
        count("*").alias("cluster_items"),
        F.sum("own_links").alias("cluster_links"),
        count_distinct("category").alias("cluster_categories"),
    )
    return lookup_join(members, cluster_sizes, "cluster").select(
        "barcode", *cluster_sizes.columns
    )


def _explode_pair_items(pairs: DataFrame, *fields: str) -> DataFrame:
    """Explode each pair into one row per item, adding that item's `barcode` and the given fields."""
    item_structs = (
        struct(*(col(f"{field}_{side}").alias(field) for field in ("barcode", *fields)))
        for side in "ab"
    )
    return pairs.select("*", inline(array(*item_structs)))
