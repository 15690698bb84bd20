"""Inventory report entry points. Each takes a Spark session and the source data directory.

A `selection` filters positions and lines before aggregation. It does not affect dead stock or shortage classification.
"""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfwise.ingest.current import open_sources_and_warehouse
from shelfwise.inventory import (
    dead,
    moves,
    scorecard,
    shortages,
    stale,
    turnover,
    worklist,
    writeoffs,
)
from shelfwise.inventory.marts import Stock, latest_snapshot_date
from shelfwise.operators.shaping import cast_decimals_to_double
from shelfwise.sales.marts import Sales, PreaggregatedSales
from shelfwise.sales.summaries import dimension_totals
from shelfwise.slicing.filters import UNFILTERED, Slice
from shelfwise.slicing.sliced import load_filtered_sales
from shelfwise.sources.folders import materialise
from shelfwise.sources.tables import REPORT_YEAR, Sources
from shelfwise.thresholds import DEFAULT_THRESHOLDS, Thresholds


def stock_position_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest stock and the units sold in the last 90 days for each barcode and shop.

    `stock` sums all snapshot rows, including negative ones; `stock_positive`, `unit_cost` and `stock_name` come
    only from in-stock rows.
    """
    return cast_decimals_to_double(
        Stock(*open_sources_and_warehouse(spark, data_dir, output_dir)).positions
    )


def dead_stock_items(
    spark: SparkSession, data_dir: str, selection: Slice = UNFILTERED
) -> DataFrame:
    """List in-stock positions with no net sales in the last 90 days, valued at cost."""
    return cast_decimals_to_double(Stock(Sources(spark, data_dir)).dead_in(selection))


def dead_stock_summary(
    spark: SparkSession, data_dir: str, selection: Slice = UNFILTERED
) -> DataFrame:
    """Aggregate dead stock by shop, category and supplier."""
    return cast_decimals_to_double(
        dead.summary(Stock(Sources(spark, data_dir)).dead_in(selection))
    )


def off_matrix_dead_stock(
    spark: SparkSession, data_dir: str, selection: Slice = UNFILTERED
) -> DataFrame:
    """List dead stock barcodes with no category in the assortment matrix, for buyers to add or clear out."""
    return cast_decimals_to_double(
        dead.summarize_uncategorized_dead_stock(
            Stock(Sources(spark, data_dir)).dead_in(selection)
        )
    )


def dead_stock_delivery_age(
    spark: SparkSession, data_dir: str, selection: Slice = UNFILTERED
) -> DataFrame:
    """List dead stock with its first delivery date, to identify new arrivals.

    `basis` indicates whether that delivery went to the shop itself or to any site in the chain. Goods first
    delivered less than 90 days ago are marked `fresh`.
    """
    return cast_decimals_to_double(
        dead.with_delivery_age(Stock(Sources(spark, data_dir)), selection)
    )


def move_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List candidate transfers from shops with unsold stock of a barcode to shops running low on it.

    A transfer replenishes the receiver up to one month of demand, capped by the donor's stock. The same stock is
    offered to every receiver; `move_plan` allocates it. Wholesale is excluded.
    """
    return moves.candidates(Stock(Sources(spark, data_dir)).positions)


def move_plan(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build a transfer plan that stays within donor stock and receiver demand.

    Receivers with the highest sales take priority. If the remaining budgets reduce a transfer below the minimum
    value, it is skipped and consumes no budget.
    """
    return moves.plan(materialise(move_candidates(spark, data_dir)), thresholds)


def move_plan_audit(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Report transfer totals and budget violations before and after allocation."""
    offers = materialise(move_candidates(spark, data_dir))
    return moves.audit(offers, moves.plan(offers, thresholds))


def shortage_list(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    selection: Slice = UNFILTERED,
) -> DataFrame:
    """List each shop's out-of-stock fast sellers and whether another shop could supply them.

    Only `piece_goods` are true shortages, since poured or cooked goods are never stocked under their own
    barcode. `daily_zero_ok` flags goods that are expected to sell out.
    """
    sources = Sources(spark, data_dir)
    return cast_decimals_to_double(
        selection.of(
            shortages.out_of_stock(Stock(sources).positions, thresholds), sources
        )
    )


def lost_sales(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    selection: Slice = UNFILTERED,
) -> DataFrame:
    """Estimate the monthly revenue and profit lost to each shortage.

    Monthly demand is valued at the product's average price and margin. If no average is available for the year,
    `priced` is false and the losses are 0.
    """
    sources = Sources(spark, data_dir, year)
    stockouts = selection.of(
        shortages.out_of_stock(Stock(sources).positions, thresholds), sources
    )
    return shortages.priced(stockouts, Sales(sources).totals("product_name"))


def assortment_gaps(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    min_stores: int = shortages.GAP_MIN_STORES,
) -> DataFrame:
    """List widely sold products that each shop does not sell, ranked by potential revenue.

    A product qualifies if at least `min_stores` shops sell it. Its potential is the median revenue of those shops.
    """
    product_shop_sales = Sales(Sources(spark, data_dir, year)).by_product_and_shop()
    return cast_decimals_to_double(
        shortages.find_assortment_gaps(
            materialise(product_shop_sales.drop("profit", "quantity")), min_stores
        )
    )


def technical_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each site's stale stock is packaging, consumables or ingredients rather than merchandise.

    Returns one row per site and matching classification `rule`; merchandise is listed under "none".
    """
    return cast_decimals_to_double(
        stale.summarize_by_technical_rule(stale.idle_stock(Sources(spark, data_dir)))
    )


def stale_stock_worklist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lists: Mapping[str, worklist.StaleSlice] | None = None,
) -> DataFrame:
    """Publish buyers' stale stock work lists with categories, ranked by descending value. Defaults to six presets.

    Unless its filters specify otherwise, a list contains shop stock that has not sold for 90 days.
    """
    sources, warehouse = open_sources_and_warehouse(spark, data_dir, output_dir)
    as_of = latest_snapshot_date(sources)
    reports = warehouse.report_set("worklist")
    stale_stock = materialise(
        worklist.with_categories(stale.idle_stock(sources, as_of, min_days=0), sources)
    )
    lists = lists or worklist.build_default_slices(stale_stock)
    work_items = worklist.build_work_lists(stale_stock, lists, sources)

    reports.stamp(None)
    reports.publish("stale_stock_worklist", work_items)
    reports.publish("worklist_totals", worklist.summarize_work_lists(work_items, lists))
    reports.stamp(datetime.now(UTC), as_of=lit(as_of).cast("date"))
    return cast_decimals_to_double(work_items)


def stock_turnover(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    selection: Slice = UNFILTERED,
) -> DataFrame:
    """Compute inventory turnover and days on hand.

    Returns one row for each category, shop and supplier with stock. Turns cover the months with sales
    to date and are not annualised.
    """
    sources = Sources(spark, data_dir, year)
    return cast_decimals_to_double(
        turnover.compute_stock_turns(
            sources, Sales(sources).period.within(selection.months), selection
        )
    )


def gmroi(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    selection: Slice = UNFILTERED,
) -> DataFrame:
    """Compute gross margin return on inventory (GMROI) for each shop and category.

    GMROI is the period's gross profit divided by average inventory value; it is null where there is no stock
    data.
    """
    sales = load_filtered_sales(
        Sources(spark, data_dir, year), selection, PreaggregatedSales
    )
    period = sales.period.within(selection.months)
    turns = turnover.compute_stock_turns(sales.sources, period, selection)
    return cast_decimals_to_double(
        turnover.compute_gmroi(
            dimension_totals(sales, "store", "category"), turns, period
        )
    )


def stock_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inventory value by site and snapshot date.

    Every site has a row for every date, so a site missing from a load shows as a drop to 0. Rows with a null `store`
    are totals across all sites.
    """
    return cast_decimals_to_double(
        turnover.compute_value_history(Sources(spark, data_dir))
    )


def writeoff_summary(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    selection: Slice = UNFILTERED,
) -> DataFrame:
    """Aggregate shop write-offs by shop, category and supplier, and kitchen write-offs by reason.

    The shop sections cover the report year; the kitchen section covers all years.
    """
    return cast_decimals_to_double(
        writeoffs.summary(Sources(spark, data_dir, year), selection)
    )


def writeoff_top_products(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    selection: Slice = UNFILTERED,
) -> DataFrame:
    """List the top 25 products by write-off amount."""
    return cast_decimals_to_double(
        writeoffs.get_top_writeoffs(Sources(spark, data_dir, year), selection)
    )


def category_net_profit(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    selection: Slice = UNFILTERED,
) -> DataFrame:
    """Compute each category's gross profit net of write-offs."""
    sources = Sources(spark, data_dir, year)
    writeoff_totals = writeoffs.summary(sources, selection)
    return cast_decimals_to_double(
        writeoffs.net_profit(
            dimension_totals(load_filtered_sales(sources, selection), "category"),
            writeoff_totals,
        )
    )


def store_scorecard(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    selection: Slice = UNFILTERED,
) -> DataFrame:
    """Compare shops by sales, average receipt, inventory efficiency and losses."""
    sources = Sources(spark, data_dir, year)
    return cast_decimals_to_double(
        scorecard.build_shop_scorecard(
            PreaggregatedSales(sources), Stock(sources), selection
        )
    )
