"""Detect site names that are spelt differently in stock and sales data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from shelfwise.functions.text import first_matching_label, folded
from shelfwise.operators.shaping import union_with_label
from shelfwise.sales.marts import Sales
from shelfwise.sources.folders import materialise


def match_store_names(idle_stock: DataFrame, sales: Sales) -> DataFrame:
    """Classify each site name in stale stock or sales, and suggest a shop for misspelt names."""
    names_by_source = {
        "stock": idle_stock.select("store"),
        "shop": sales.plain_lines.select("store"),
        "service": sales.sources.table("store_names")
        .filter("NOT in_keep")
        .selectExpr("canon AS store"),
    }
    source_counts = (
        count_if(col("list") == source).alias(source) for source in names_by_source
    )
    sites = (
        union_with_label("list", names_by_source).groupBy("store").agg(*source_counts)
    )
    in_stock = col("stock") > 0
    is_shop = col("shop") > 0
    names = materialise(
        sites.filter(in_stock | is_shop).withColumn("folded", folded("store"))
    )

    shops = (
        names.filter(is_shop)
        .groupBy("folded")
        .agg(F.min("store").alias("similar_shop"))
    )
    rules = {
        "ok": is_shop & in_stock,
        "missing": is_shop,
        "service": col("service") > 0,
        "misspelt": col("similar_shop").isNotNull(),
    }
    classified = names.join(shops, "folded", "left").withColumn(
        "status", first_matching_label(rules, "unknown")
    )
    suggested = when(col("status") == "misspelt", col("similar_shop"))
    return classified.select(
        "store", "status", suggested.alias("suggested"), col("stock").alias("positions")
    )
