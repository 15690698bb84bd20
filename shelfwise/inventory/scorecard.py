"""Scorecard with one row per shop, derived from the other reports to stay consistent with them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_distinct

from shelfwise.concurrency import run_concurrently
from shelfwise.functions.numbers import ratio, sum_columns
from shelfwise.inventory import shortages, turnover, writeoffs
from shelfwise.inventory.marts import Stock, dead_stock
from shelfwise.operators.grouping import select_dimension
from shelfwise.operators.shaping import merge_on_keys
from shelfwise.sales.lines import margin_pct
from shelfwise.sales.marts import Sales
from shelfwise.slicing.filters import UNFILTERED, Slice
from shelfwise.slicing.sliced import filter_sales
from shelfwise.sources.folders import materialise

LOSS_COLUMNS = ("dead_value", "lost_revenue", "writeoffs")


def build_shop_scorecard(
    sales: Sales, stock: Stock, selection: Slice = UNFILTERED
) -> DataFrame:
    """Combine sales, stock turns, dead stock, lost sales and write-offs for each shop with sales."""
    positions, product_totals, period = run_concurrently(
        lambda: materialise(stock.positions),
        lambda: materialise(sales.totals("product_name")),
        lambda: sales.period,
    )
    sources = sales.sources
    dead_positions, stockouts = (
        selection.of(report(positions), sources)
        for report in (dead_stock, shortages.out_of_stock)
    )
    metric_dfs = [
        filter_sales(sales, selection)
        .plain_lines.groupBy("store")
        .agg(
            bool_or("wholesale").alias("wholesale"),
            *sum_columns("revenue", "profit"),
            count_distinct("transaction_id").alias("receipts"),
        ),
        select_dimension(
            turnover.compute_stock_turns(sources, period, selection), "store"
        ),
        dead_positions.groupBy("store").agg(F.sum("value").alias("dead_value")),
        shortages.priced(stockouts, product_totals)
        .groupBy("store")
        .agg(*sum_columns("lost_revenue")),
        writeoffs.select_section_amounts(
            writeoffs.summary(sources, selection), "store"
        ),
    ]
    shop_metrics = (
        merge_on_keys(metric_dfs, ["store"])
        .filter("receipts IS NOT NULL")
        .fillna(0, LOSS_COLUMNS)
    )
    return shop_metrics.select(
        "store",
        "wholesale",
        "revenue",
        "profit",
        margin_pct(),
        "receipts",
        ratio("revenue", "receipts").alias("average_receipt"),
        "shelf_days",
        ratio("profit", turnover.average_stock(period)).alias("gmroi"),
        *LOSS_COLUMNS,
    )
