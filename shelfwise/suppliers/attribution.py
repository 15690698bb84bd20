"""Attribution of sales to the suppliers that delivered the goods.

Receipts do not identify the supplier, so each barcode's sales are allocated to its suppliers in
proportion to the year's purchase amounts. The shares sum to one, and sales with no matching purchase
are assigned to `NO_PURCHASE`, so totals are preserved.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shelfwise.functions.numbers import percent, ratio, sum_or_zero, sum_columns
from shelfwise.operators.grouping import aggregate_by_dimension
from shelfwise.operators.shaping import union_by_name, union_with_label
from shelfwise.sales.lines import MEASURES
from shelfwise.sales.marts import Sales
from shelfwise.sales.summaries import dimension_totals
from shelfwise.suppliers.purchases import DIMENSIONS

NO_PURCHASE = "(no purchase in year)"
PARTY_COLUMNS = ("counterparty", "entity")
# Sales below one cent are too small to use as the denominator of a coverage ratio.
MIN_DIVISOR = 0.01


def attributed_sales(sales: Sales, purchases_df: DataFrame, party: str) -> DataFrame:
    """Attribute monthly sales by the `party` column, either "counterparty" or "entity".

    Two measures indicate attribution confidence. `exact_revenue` is revenue that needed no allocation;
    `purity_revenue` weights revenue by the squared share, so it approaches revenue when one supplier dominates.
    """
    amounts_df = (
        purchases_df.filter("amount > 0 AND barcode IS NOT NULL")
        .groupBy("barcode", party)
        .agg(*sum_columns("amount"))
    )
    barcode_window = Window.partitionBy("barcode")
    shares_df = amounts_df.select(
        "barcode",
        party,
        ratio("amount", F.sum("amount").over(barcode_window)).alias("share"),
        count("*").over(barcode_window).alias("parties"),
    )
    # Aggregate before the join so each barcode has at most twelve rows, regardless of sales volume.
    monthly_sales_df = sales.totals("barcode", "mo")
    joined_df = monthly_sales_df.join(shares_df, "barcode", "left").fillna(
        {party: NO_PURCHASE, "share": 1.0, "parties": 1}
    )
    share = col("share")
    return joined_df.groupBy(party, "mo").agg(
        *(F.sum(col(measure) * share).alias(measure) for measure in MEASURES),
        sum_or_zero("revenue", where=col("parties") == 1).alias("exact_revenue"),
        F.sum(col("revenue") * share * share).alias("purity_revenue"),
    )


def monthly_supplier_totals(sales: Sales, purchases_df: DataFrame) -> DataFrame:
    """Return monthly sales and purchases for each supplier dimension: brand, counterparty and legal entity."""
    brands_df = sales.totals("supplier", "mo")
    sales_df = _union_dimensions(
        {
            "supplier": brands_df,
            **{
                party: attributed_sales(sales, purchases_df, party)
                for party in PARTY_COLUMNS
            },
        }
    )
    return _combine_sales_and_purchases(
        sales_df,
        _aggregate_purchases(purchases_df, ("supplier", *PARTY_COLUMNS), "mo"),
        "mo",
    )


def purchases_to_sales_ratios(sales: Sales, purchases_df: DataFrame) -> DataFrame:
    """Compute the year's purchases as a percentage of revenue and of cost of goods sold."""
    attributed_df = _union_dimensions(
        {party: attributed_sales(sales, purchases_df, party) for party in PARTY_COLUMNS}
    )
    sales_df = union_by_name(
        [dimension_totals(sales, "category", "supplier"), attributed_df]
    )
    return _combine_sales_and_purchases(
        sales_df, _aggregate_purchases(purchases_df, DIMENSIONS)
    ).withColumns(
        {
            "cover_pct": _coverage_pct(col("revenue")),
            "cost_cover_pct": _coverage_pct(col("revenue") - col("profit")),
        }
    )


def _union_dimensions(reports: dict[str, DataFrame]) -> DataFrame:
    return union_with_label(
        "dimension",
        {name: df.withColumnRenamed(name, "member") for name, df in reports.items()},
    )


def _aggregate_purchases(
    purchases_df: DataFrame, dimensions: tuple[str, ...], *group_keys: str
) -> DataFrame:
    preaggregated_df = purchases_df.groupBy(*dimensions, *group_keys).agg(
        F.sum("amount").alias("purchases")
    )
    return aggregate_by_dimension(
        preaggregated_df, dimensions, *sum_columns("purchases"), per=group_keys
    )


def _combine_sales_and_purchases(
    sales_df: DataFrame, purchases_df: DataFrame, *group_keys: str
) -> DataFrame:
    agg_exprs = (
        sum_or_zero(measure).alias(measure)
        for measure in ("purchases", "revenue", "profit")
    )
    return (
        union_by_name([sales_df, purchases_df])
        .groupBy("dimension", "member", *group_keys)
        .agg(*agg_exprs)
    )


def _coverage_pct(denominator: Column) -> Column:
    # Attributed sums are doubles; round so floating-point error does not affect the threshold check.
    return when(
        F.round(denominator, 6) >= MIN_DIVISOR, percent("purchases", denominator)
    )
