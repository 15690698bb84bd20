"""Product identity resolution across inconsistent barcodes and product names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, when

from shelfwise.conform import with_goods_labels
from shelfwise.functions.numbers import sum_or_zero, sum_columns
from shelfwise.functions.text import has_text
from shelfwise.operators.components import connected_components
from shelfwise.operators.joins import lookup_join
from shelfwise.sales.labels import LABEL_COLUMNS, with_resolved_labels
from shelfwise.sales.lines import line_revenue
from shelfwise.sales.marts import Sales
from shelfwise.sources.folders import materialise
from shelfwise.sources.tables import Sources


def find_label_conflicts(sales: Sales) -> DataFrame:
    """Find product names whose barcodes have conflicting labels, with the revenue reassigned to the resolved labels."""
    barcode_sales = with_goods_labels(
        sales.totals("product_name", "barcode"), sales.sources
    )
    candidates = barcode_sales.groupBy("product_name", *LABEL_COLUMNS).agg(
        count("barcode").alias("barcodes"), *sum_columns("revenue")
    )
    label_groups = with_resolved_labels(candidates).groupBy(
        "product_name", "category", "supplier", "winner"
    )
    is_relabelled = expr("category != winner.category OR supplier != winner.supplier")
    product_totals = (
        label_groups.agg(*sum_columns("barcodes", "revenue"))
        .groupBy("product_name", "winner")
        .agg(
            count("*").alias("variants"),
            *sum_columns("barcodes", "revenue"),
            sum_or_zero("revenue", where=is_relabelled).alias("moved_revenue"),
        )
    )
    return product_totals.filter("variants > 1").select(
        "product_name",
        "variants",
        "barcodes",
        "winner.category",
        "winner.supplier",
        "revenue",
        "moved_revenue",
    )


def group_connected_barcodes(sources: Sources) -> DataFrame:
    """Group all barcodes ever sold into connected components, linked by shared product names.

    Each barcode gets an edge only to the anchor (minimum barcode) of each of its names. This yields the
    same components as linking every pair of barcodes that share a name.
    """
    lines = sources.table("receipt_lines").filter("barcode IS NOT NULL")
    barcode_sales = lines.groupBy("barcode", "product_name").agg(
        F.sum(line_revenue()).alias("revenue")
    )
    variants = materialise(
        barcode_sales.withColumn(
            "product_name", when(has_text("product_name"), col("product_name"))
        )
    )

    anchors = (
        variants.filter("product_name IS NOT NULL")
        .groupBy("product_name")
        .agg(F.min("barcode").alias("anchor"))
    )
    variants_with_anchor = lookup_join(variants, anchors, "product_name")
    edges = variants_with_anchor.filter("barcode != anchor").select("barcode", "anchor")

    # Count each product name only on its anchor barcode to avoid double counting.
    barcode_totals = variants_with_anchor.groupBy("barcode").agg(
        count_if(expr("barcode = anchor")).alias("names"), *sum_columns("revenue")
    )
    barcode_components = barcode_totals.join(
        connected_components(edges).toDF("barcode", "lead_barcode"), "barcode", "left"
    )
    members = materialise(
        barcode_components.withColumn(
            "lead_barcode", coalesce("lead_barcode", "barcode")
        )
    )
    group_totals = members.groupBy("lead_barcode").agg(
        count("*").alias("group_barcodes"),
        F.sum("names").alias("group_names"),
        F.sum("revenue").alias("group_revenue"),
    )
    return lookup_join(members, group_totals, "lead_barcode").select(
        "barcode", *group_totals.columns
    )
