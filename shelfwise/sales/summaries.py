"""Headline metrics and summaries of the year's sales.

The window functions here run over rows already aggregated by shop, category, supplier or
time bucket, so their partitions do not grow with the number of receipts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    desc,
    lit,
    row_number,
    substring_index,
    when,
)

from shelfwise.functions.numbers import Ratio, percent, sum_or_zero, sum_columns
from shelfwise.functions.text import first_matching_label
from shelfwise.operators.grouping import (
    aggregate_by_dimension,
    aggregate_by_grain,
    dimension_grains,
    with_dimension_member,
)
from shelfwise.sales.labels import LABEL_COLUMNS
from shelfwise.sales.lines import MEASURES, margin_pct
from shelfwise.sales.marts import Sales

SALES_DIMENSIONS = {"category": "category", "store": "store", "supplier": "supplier"}

TOP_CATEGORY_COUNT = 12
TOP_STORE_COUNT = 20
# Lower bounds of the margin and share bands.
MARGIN_BANDS = {"high": 0.23, "good": 0.15, "mid": 0.09, "low": 0.05}
SHARE_BANDS = {"high": 0.10, "mid": 0.03}


def headline_metrics(sales: Sales) -> DataFrame:
    """Return one row of totals, margin and distinct counts for the whole period."""
    period = sales.period
    receipt_count = sales.receipts({"total": ()}).agg(sum_or_zero("receipts"))
    sku_count = sales.facts.agg(count_distinct("barcode"))
    totals = sales.totals("store", *LABEL_COLUMNS).agg(
        *sum_columns(*MEASURES),
        count_distinct("category").alias("categories"),
        count_distinct("supplier").alias("suppliers"),
        count_distinct("store").alias("stores"),
        sum_or_zero("revenue", where=~col("in_matrix")).alias("off_matrix_revenue"),
    )
    return totals.select(
        lit(period.start).cast("date").alias("period_start"),
        lit(period.end).cast("date").alias("period_end"),
        lit(len(period.days)).cast("bigint").alias("days"),
        *MEASURES,
        margin_pct(),
        receipt_count.scalar().alias("receipts"),
        sku_count.scalar().alias("skus"),
        "categories",
        "suppliers",
        "stores",
        "off_matrix_revenue",
    )


def summarise_by_month(sales: Sales) -> DataFrame:
    """Return the chain's monthly revenue and receipt counts, with the period end date."""
    period_end = lit(sales.period.end).cast("date").alias("period_end")
    return sales.receipts({"month": ("mo",)}).select(
        "mo", "revenue", "receipts", period_end
    )


def by_dimensions(sales: Sales) -> DataFrame:
    """Return totals, margin, share and distinct counts by month, category, shop and supplier."""
    dimensions = {"month": "mo", **SALES_DIMENSIONS}
    summary = sales.summary(
        dimension_grains(dimensions),
        count_distinct("category").alias("categories"),
        count_distinct("store").alias("stores"),
    )
    share = percent("revenue", _dimension_revenue()).alias("share_pct")
    return with_dimension_member(summary, dimensions).select(
        "dimension",
        "member",
        *MEASURES,
        margin_pct(),
        share,
        "receipts",
        "skus",
        "categories",
        "stores",
    )


def dimension_totals(sales: Sales, *dimensions: str) -> DataFrame:
    """Return only the additive measures of `by_dimensions`, skipping its far more expensive distinct counts."""
    return aggregate_by_dimension(
        sales.totals(*dimensions), dimensions, *sum_columns(*MEASURES)
    )


def store_cubes(sales: Sales) -> DataFrame:
    """Summarise each shop's sales by category and by supplier, per month and for the year (null `mo`)."""
    dimensions = {"category": "category", "supplier": "supplier"}
    yearly_grains = dimension_grains(dimensions, "store")
    monthly_grains = {
        f"{name}+mo": (*keys, "mo") for name, keys in yearly_grains.items()
    }
    summary = sales.summary({**yearly_grains, **monthly_grains}).withColumn(
        "grain", substring_index("grain", "+", 1)
    )
    cubes = with_dimension_member(summary, dimensions).fillna({"profit": 0})
    return cubes.select(
        "dimension", "member", "store", "mo", *MEASURES, "receipts", "skus"
    )


def build_heatmap(sales: Sales) -> DataFrame:
    """Return revenue and receipt counts by weekday and hour, per shop and for the chain (null `store`)."""
    shop_grain = {"shop": ("store", "dow", "hr")}
    hourly_totals = aggregate_by_grain(
        sales.receipts(shop_grain),
        {**shop_grain, "chain": ("dow", "hr")},
        *sum_columns("revenue", "receipts"),
    )
    rank_window = Window.partitionBy("store").orderBy(desc("revenue"), "dow", "hr")
    is_peak = row_number().over(rank_window) == 1
    return hourly_totals.select(
        "store", "dow", "hr", "revenue", "receipts", is_peak.alias("peak")
    )


def build_leaderboards(
    sales: Sales,
    max_categories: int = TOP_CATEGORY_COUNT,
    max_stores: int = TOP_STORE_COUNT,
) -> DataFrame:
    """Return the top categories and shops by revenue, with margin and share bands."""
    margin = Ratio.of("profit", "revenue")
    share = Ratio.of("revenue", "total")
    rank_window = Window.partitionBy("dimension").orderBy(desc("revenue"), "member")
    max_rank = when(col("dimension") == "category", max_categories).otherwise(
        max_stores
    )
    member_totals = dimension_totals(sales, "category", "store")
    ranked = member_totals.withColumns(
        {"rank": row_number().over(rank_window), "total": _dimension_revenue()}
    )
    return ranked.filter(col("rank") <= max_rank).select(
        "dimension",
        "member",
        "rank",
        "revenue",
        margin_pct(),
        share.percent().alias("share_pct"),
        first_matching_label(
            {band: margin >= threshold for band, threshold in MARGIN_BANDS.items()},
            "bad",
        ).alias("margin_band"),
        first_matching_label(
            {band: share >= threshold for band, threshold in SHARE_BANDS.items()}, "low"
        ).alias("share_band"),
    )


def shops(sales: Sales) -> DataFrame:
    """Return the shops with sales in the year, with their wholesale flag and trading dates."""
    return sales.plain_lines.groupBy("store").agg(
        bool_or("wholesale").alias("wholesale"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        count_distinct("sale_date").alias("days"),
    )


def _dimension_revenue() -> Column:
    return F.sum("revenue").over(Window.partitionBy("dimension"))
