"""Per-brand negotiation scorecards for buyers, built from the other reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shelfwise.concurrency import run_concurrently
from shelfwise.functions.numbers import null_to_zero, percent, sum_or_zero
from shelfwise.inventory.marts import Stock
from shelfwise.inventory.turnover import compute_stock_turns
from shelfwise.operators.grouping import select_dimension
from shelfwise.operators.shaping import union_by_name
from shelfwise.sales.lines import margin_pct
from shelfwise.sales.marts import Sales
from shelfwise.suppliers import returns
from shelfwise.suppliers.directory import parse_terms
from shelfwise.suppliers.purchases import purchase_lines

AMOUNT_COLUMNS = (
    "revenue",
    "profit",
    "purchases",
    "returned",
    "exchanged",
    "dead_value",
)


def build_negotiation_cards(sales: Sales, stock: Stock) -> DataFrame:
    """Return each brand's `AMOUNT_COLUMNS`, shelf days, and margin before and after its retro bonus (rebate).

    The bonus is paid on purchases net of returns; in-kind exchanges do not reduce it.
    """
    sources = sales.sources
    sales_df, dead_stock_df, period = run_concurrently(
        lambda: sales.totals("supplier"), lambda: stock.dead, lambda: sales.period
    )
    amount_dfs = [
        sales_df.drop("quantity"),
        purchase_lines(sources).selectExpr("supplier", "amount AS purchases"),
        returns.cube(sources).selectExpr(
            "supplier",
            "IF(exchange, 0, amount) AS returned",
            "IF(exchange, amount, 0) AS exchanged",
        ),
        dead_stock_df.selectExpr("supplier", "value AS dead_value"),
    ]
    totals_df = (
        union_by_name(amount_dfs)
        .groupBy("supplier")
        .agg(*(sum_or_zero(column).alias(column) for column in AMOUNT_COLUMNS))
    )
    bonus_rates_df = (
        parse_terms(sources)
        .groupBy("matrix_supplier")
        .agg(F.min("bonus_pct"))
        .toDF("supplier", "bonus_pct")
    )
    turnover_df = select_dimension(compute_stock_turns(sources, period), "supplier")

    bonus = null_to_zero(expr("greatest(purchases - returned, 0) * bonus_pct / 100"))
    margin_with_bonus = percent(col("profit") + bonus, "revenue").alias(
        "real_margin_pct"
    )
    cards_df = totals_df.join(bonus_rates_df, "supplier", "left").join(
        turnover_df, "supplier", "left"
    )
    bonus_columns = ("bonus_pct", bonus.alias("bonus"))
    return cards_df.select(
        "supplier",
        *AMOUNT_COLUMNS,
        *bonus_columns,
        margin_pct(),
        margin_with_bonus,
        "shelf_days"
    )
