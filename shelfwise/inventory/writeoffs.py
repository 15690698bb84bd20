"""Write-off reports. Shop and kitchen write-offs are recorded in separate ledgers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    lit,
    month,
)

from shelfwise.conform import conform_shops, with_barcode_labels
from shelfwise.functions.dates import filter_by_year
from shelfwise.functions.numbers import percent, sum_columns
from shelfwise.operators.grouping import aggregate_by_dimension, select_dimension
from shelfwise.operators.ranking import top_n
from shelfwise.slicing.filters import UNFILTERED, Slice
from shelfwise.sources.tables import Sources

TOP_PRODUCTS = 25


def read_store_writeoffs(sources: Sources) -> DataFrame:
    """Read the report year's shop ledger lines with barcode labels; `store` is null unless the sender is a shop."""
    return filter_by_year(
        _read_writeoff_book(sources, "store"), "writeoff_date", sources.year
    )


def summary(sources: Sources, selection: Slice = UNFILTERED) -> DataFrame:
    """Aggregate the year's shop write-offs by shop, category and supplier, and all-time kitchen write-offs by reason."""
    aggregations = (F.sum("amount_cost").alias("amount"), count("*").alias("lines"))
    dimensions = ["store", "category", "supplier"]
    lines = selection.of(read_store_writeoffs(sources))
    sections = aggregate_by_dimension(
        lines.groupBy(*dimensions).agg(*aggregations),
        dimensions,
        *sum_columns("amount", "lines")
    )
    shop_sections = sections.filter(col("member").isNotNull()).withColumnRenamed(
        "dimension", "section"
    )

    kitchen_totals = (
        selection.of(_read_writeoff_book(sources, "kitchen"))
        .groupBy(col("reason").alias("member"))
        .agg(*aggregations)
    )
    return shop_sections.unionByName(
        kitchen_totals.withColumn("section", lit("kitchen_reason"))
    )


def select_section_amounts(writeoffs: DataFrame, section: str) -> DataFrame:
    """Select one section of `summary`, renaming `member` to the section name and `amount` to `writeoffs`."""
    return (
        writeoffs.filter(col("section") == section)
        .select("member", "amount")
        .toDF(section, "writeoffs")
    )


def get_top_writeoffs(
    sources: Sources, selection: Slice = UNFILTERED, limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top products by shop write-off amount in the report year."""
    lines = selection.of(read_store_writeoffs(sources))
    products = lines.groupBy("product_name", "supplier").agg(
        F.sum("amount_cost").alias("amount"), *sum_columns("quantity")
    )
    sort_order = [desc_nulls_last("amount"), asc_nulls_last("product_name"), "supplier"]
    return top_n(products, limit, sort_order).select("rank", *products.columns)


def net_profit(profits: DataFrame, writeoffs: DataFrame) -> DataFrame:
    """Compute net profit and margin per category by subtracting write-offs from gross profit."""
    categories = select_dimension(profits, "category").join(
        select_section_amounts(writeoffs, "category"), "category", "left"
    )
    totals = categories.select("category", "revenue", "profit", "writeoffs").fillna(
        {"profit": 0, "writeoffs": 0}
    )
    net_amount = col("profit") - col("writeoffs")
    return totals.withColumns(
        {"net_profit": net_amount, "net_margin_pct": percent(net_amount, "revenue")}
    )


def _read_writeoff_book(sources: Sources, book: str) -> DataFrame:
    lines = (
        sources.table("writeoff_lines")
        .filter(col("book") == book)
        .withColumnRenamed("sender_store", "store")
    )
    lines_with_month = lines.withColumn("mo", month("writeoff_date"))
    return with_barcode_labels(
        conform_shops(lines_with_month, sources, keep_others=True), sources
    )
