"""Category-level basket analysis: co-occurrence and receipt metrics.

A receipt's category set is bounded by the number of categories in the chain, regardless of its line count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    when,
)

from shelfwise.baskets.pairs import lift
from shelfwise.functions.goods import is_piece_goods
from shelfwise.functions.numbers import percent, ratio, sum_columns
from shelfwise.operators.cooccurrence import Baskets
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.sizes import dictionary_encode, decoded
from shelfwise.sales.marts import Sales
from shelfwise.sources.folders import materialise
from shelfwise.thresholds import DEFAULT_THRESHOLDS, Thresholds

MAX_PUBLISHED_PAIRS = 40


def category_pairs(
    sales: Sales, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute category co-occurrence and lift for piece goods in the assortment matrix, and flag the top pairs."""
    categories = sorted(sales.products.agg(collect_set("category")).first()[0])
    lines = dictionary_encode(
        sales.lines.filter(col("in_matrix") & is_piece_goods()), "category", categories
    )
    baskets = Baskets.of_few_items(
        lines.selectExpr("transaction_id AS basket", "category AS item")
    )
    pair_keys = ["category_a", "category_b"]
    pairs = materialise(baskets.frequent_pairs(1).toDF(*pair_keys, "receipts"))
    frequent_pairs = pairs.filter(
        col("receipts") >= thresholds.category_pair_min_receipts
    )
    top_pairs = frequent_pairs.orderBy(desc("receipts"), *pair_keys).limit(
        MAX_PUBLISHED_PAIRS
    )

    pairs = lookup_join(
        pairs, top_pairs.select(*pair_keys, lit(True).alias("published")), pair_keys
    ).fillna({"published": False})
    for side in "ab":
        pairs = lookup_join(
            pairs,
            baskets.item_counts().toDF(f"category_{side}", f"receipts_{side}"),
            f"category_{side}",
        )
        pairs = decoded(pairs, f"category_{side}", categories)
    return pairs.select(
        *pair_keys, "receipts", lift(baskets.total).alias("lift"), "published"
    )


def summarize_receipts(sales: Sales) -> DataFrame:
    """Summarize retail receipt size and value for the chain, by shop, and by each category on the receipt."""
    receipt_keys = ("store", "transaction_id")
    products = (
        sales.lines.filter("NOT wholesale")
        .groupBy(*receipt_keys, "product_name", "category")
        .agg(*sum_columns("revenue"))
    )
    receipts = products.groupBy(*receipt_keys).agg(
        count("*").alias("size"),
        F.sum("revenue").alias("total"),
        collect_set("category").alias("categories"),
    )

    members = concat(array(lit("all"), "store"), "categories")
    dimension = (
        when(col("place") == 0, "network")
        .when(col("place") == 1, "store")
        .otherwise("category")
    )
    exploded = receipts.select(
        "size", "total", posexplode(members).alias("place", "member")
    )
    receipt_count = count("*")
    metrics = materialise(
        exploded.groupBy(dimension.alias("dimension"), "member").agg(
            receipt_count.alias("receipts"),
            percent(count_if(col("size") == 1), receipt_count).alias("single_pct"),
            avg("size").alias("average_size"),
            ratio(F.sum("total"), receipt_count).alias("average_total"),
        )
    )
    chain_avg_total = (
        metrics.filter("dimension = 'network'").select("average_total").scalar()
    )
    return metrics.withColumn(
        "uplift_pct", (ratio("average_total", chain_avg_total) - 1) * 100
    )
