"""Exact level-wise mining of frequent itemsets of any size.

Each pass extends itemsets by one item, in ascending frequency order, so very common items have few
candidate extensions. Each itemset occurrence carries a `tail`: the remaining basket items that form a
frequent pair with every item in the set. Identical occurrences are aggregated, and each pass is materialised
to shared storage. Unlike FP-growth, neither a basket nor an item's conditional database has to fit in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    size,
    sort_array,
    when,
)

from shelfwise.functions.numbers import sum_columns
from shelfwise.operators.cooccurrence import Baskets
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.shaping import union_by_name
from shelfwise.sources.folders import materialise


def frequent_sets(baskets: Baskets, pairs_df: DataFrame, min_count: int) -> DataFrame:
    """Return each sorted `itemset` that occurs in at least `min_count` baskets and has all its pairs in `pairs_df`.

    `pairs_df` has one row per frequent pair, with the rarer item in `item` and the more common one in `partner`.
    """
    partners_df = materialise(
        pairs_df.groupBy("item").agg(collect_list("partner").alias("partners"))
    )
    occurrences_df = _singleton_itemsets(baskets, pairs_df, partners_df)
    frequent_by_level = []
    while True:
        candidates_df = materialise(_extend_itemsets(occurrences_df, partners_df))
        support_df = candidates_df.groupBy("itemset").agg(
            *sum_columns("baskets"),
            F.sum(when(size("tail") > 0, col("baskets"))).alias("with_tail")
        )
        frequent_by_level.append(
            materialise(support_df.filter(col("baskets") >= min_count))
        )
        extensible_df = frequent_by_level[-1].filter(col("with_tail") >= min_count)
        if extensible_df.isEmpty():
            return union_by_name(frequent_by_level).select(
                sort_array("itemset").alias("itemset"), "baskets"
            )
        occurrences_df = lookup_join(
            candidates_df, extensible_df, "itemset", "left_semi"
        )


def _singleton_itemsets(
    baskets: Baskets, pairs_df: DataFrame, partners_df: DataFrame
) -> DataFrame:
    """Return the occurrences of single-item itemsets with their tails."""
    multi_item_df = baskets.short.filter("size(items) > 1")
    short_df = _extend_itemsets(
        multi_item_df.selectExpr(
            "slice(items, 1, 0) AS itemset", "items AS tail", "baskets"
        ),
        partners_df,
    )
    if baskets.long is None:
        return short_df
    items_df = baskets.long.select("basket", col("item").alias("partner"))
    matched_df = lookup_join(
        lookup_join(baskets.long, pairs_df, "item", "inner"),
        items_df,
        ["basket", "partner"],
        "left_semi",
    )
    tails_df = matched_df.groupBy("basket", "item").agg(
        sort_array(collect_list("partner")).alias("tail")
    )
    return short_df.unionByName(
        tails_df.selectExpr("array(item) AS itemset", "tail", "1 AS baskets")
    )


def _extend_itemsets(occurrences_df: DataFrame, partners_df: DataFrame) -> DataFrame:
    """Extend each occurrence with each item in its tail, and intersect the tail with that item's partners."""
    extended_df = lookup_join(
        occurrences_df.withColumn("item", explode("tail")), partners_df, "item"
    )
    itemset = array_append("itemset", col("item"))
    tail = array_intersect("tail", "partners")
    return extended_df.groupBy(itemset.alias("itemset"), tail.alias("tail")).agg(
        *sum_columns("baskets")
    )
