"""Resolve a single category and supplier for each product name.

Products are keyed by name because barcodes change, and the new barcode is often missing from the
product matrix. All sales of a product get the highest-revenue labels among its barcodes in the matrix.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from shelfwise.conform import with_goods_labels
from shelfwise.sales.lines import MEASURES, sum_measures
from shelfwise.sources.tables import Sources

LABEL_COLUMNS = ("category", "supplier", "in_matrix")


def with_resolved_labels(candidates: DataFrame) -> DataFrame:
    """Add a `winner` struct of resolved labels to revenue aggregated by product name and `LABEL_COLUMNS`.

    Labels from the product matrix take precedence, then the highest revenue. Ties are broken by label sort order.
    """
    product_window = Window.partitionBy("product_name")
    label_window = product_window.orderBy(*LABEL_COLUMNS).rangeBetween(
        Window.currentRow, Window.currentRow
    )
    sort_key = struct(
        ~col("in_matrix"), -F.sum("revenue").over(label_window), *LABEL_COLUMNS
    )
    return candidates.withColumn("winner", sort_key).withColumn(
        "winner", F.min("winner").over(product_window)
    )


def aggregate_with_labels(
    sales_rows: DataFrame, sources: Sources, *keys: str
) -> DataFrame:
    """Aggregate by product name and `keys` and resolve each product's labels in a single pass over the input.

    All aggregates for a product are shuffled to one task, so `keys` must have low cardinality (e.g. store or month).
    """
    barcode_sales = with_goods_labels(
        sum_measures(sales_rows, "product_name", "barcode", *keys), sources
    )
    candidates = with_resolved_labels(
        sum_measures(barcode_sales, "product_name", *LABEL_COLUMNS, *keys)
    )
    relabelled = candidates.select(
        "product_name",
        *(f"winner.{label}" for label in LABEL_COLUMNS),
        *keys,
        *MEASURES,
    )
    return sum_measures(relabelled, "product_name", *LABEL_COLUMNS, *keys)
