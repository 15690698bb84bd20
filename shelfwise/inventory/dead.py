"""Reports on dead stock: items that a shop has on hand but has not sold for a quarter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    to_date,
)

from shelfwise.conform import conform_all_sites
from shelfwise.functions.goods import NO_CATEGORY
from shelfwise.functions.numbers import sum_or_zero, sum_columns
from shelfwise.functions.text import first_matching_label
from shelfwise.inventory.marts import RECENT_DAYS, Stock
from shelfwise.operators.grouping import (
    aggregate_by_grain,
    dimension_grains,
    with_dimension_member,
)
from shelfwise.operators.shaping import with_empty_groups
from shelfwise.slicing.filters import UNFILTERED, Slice


def summary(dead_stock: DataFrame) -> DataFrame:
    """Aggregate positions, barcodes and value by shop, category and supplier, always including a total row."""
    dimensions = {"store": "store", "category": "category", "supplier": "supplier"}
    aggregated_df = aggregate_by_grain(
        dead_stock,
        {"total": (), **dimension_grains(dimensions)},
        count("*").alias("positions"),
        count_distinct("barcode").alias("barcodes"),
        *sum_columns("value"),
    )
    labeled_df = with_dimension_member(
        with_empty_groups(aggregated_df, "grain", ["total"]), dimensions
    ).fillna({"member": "all"})
    totals = (
        sum_or_zero(metric).alias(metric)
        for metric in ("positions", "barcodes", "value")
    )
    return labeled_df.groupBy("dimension", "member").agg(*totals)


def summarize_uncategorized_dead_stock(dead_stock: DataFrame) -> DataFrame:
    """Aggregate dead stock across shops for each barcode that has no category in the matrix."""
    return (
        dead_stock.filter(col("category") == NO_CATEGORY)
        .groupBy("barcode")
        .agg(
            F.min("product_name").alias("product_name"),
            count("*").alias("stores"),
            *sum_columns("quantity", "value"),
        )
    )


def with_delivery_age(stock: Stock, selection: Slice = UNFILTERED) -> DataFrame:
    """Add each dead stock position's age since first delivery, and flag those too recent to be considered dead.

    Goods supplied through the depot have no shop-level delivery, so they fall back to the first chain-wide delivery.
    """
    dead_stock = stock.dead_in(selection)
    as_of = lit(stock.as_of).cast("date")
    lines = stock.sources.table("purchase_lines").withColumn(
        "day", to_date("incoming_datetime")
    )
    deliveries = conform_all_sites(
        lines.filter((col("quantity") > 0) & (col("day") <= as_of)), stock.sources
    )
    first_by_shop = deliveries.groupBy("barcode", "store").agg(
        F.min("day").alias("shop")
    )
    first_by_barcode = first_by_shop.groupBy("barcode").agg(
        F.min("shop").alias("chain")
    )

    first_delivery = coalesce("shop", "chain")
    age_days = datediff(as_of, first_delivery)
    joined = dead_stock.join(first_by_shop, ["barcode", "store"], "left").join(
        first_by_barcode, "barcode", "left"
    )
    return joined.select(
        "barcode",
        "store",
        "value",
        first_delivery.alias("first_delivery"),
        first_matching_label(
            {basis: col(basis).isNotNull() for basis in ("shop", "chain")}, "none"
        ).alias("basis"),
        age_days.alias("age_days"),
        coalesce(age_days < RECENT_DAYS, lit(False)).alias("fresh"),
    )
