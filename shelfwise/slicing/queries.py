"""Entry points for slice and pivot queries. Each takes a SparkSession and the source data directory."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwise.concurrency import run_concurrently
from shelfwise.functions.goods import OWN_PRODUCTION
from shelfwise.ingest.current import open_sources_and_warehouse
from shelfwise.inventory.marts import Stock
from shelfwise.operators.shaping import cast_decimals_to_double
from shelfwise.sales.marts import Sales, PreaggregatedSales
from shelfwise.slicing import builder, controls, pivots, stock, views
from shelfwise.slicing.filters import UNFILTERED, Slice
from shelfwise.slicing.presets import (
    DEFAULT_REQUESTS,
    default_slices,
    default_stock_slices,
)
from shelfwise.slicing.sliced import load_filtered_sales
from shelfwise.sources.folders import materialise
from shelfwise.sources.tables import REPORT_YEAR, Sources

OWN_PRODUCTION_COLUMNS = {
    category: category.lower().replace("-", "_") for category in OWN_PRODUCTION
}


def slice_kpis(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    slices: Mapping[str, Slice] | None = None,
) -> DataFrame:
    """Return the KPIs for each named slice, defaulting to nine presets.

    Receipt counts are exact for any filter combination. The average receipt excludes wholesale unless the
    slice is wholesale-only; `basis` indicates which case applies.
    """
    sales = PreaggregatedSales(Sources(spark, data_dir, year))
    return cast_decimals_to_double(
        views.summarise_slices(sales, slices or default_slices(sales))
    )


def slice_tables(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    slices: Mapping[str, Slice] | None = None,
) -> DataFrame:
    """Return month, category, store and product breakdowns for each named slice, defaulting to nine presets."""
    sales = PreaggregatedSales(Sources(spark, data_dir, year))
    return cast_decimals_to_double(
        views.build_breakdowns(sales, slices or default_slices(sales))
    )


def slice_stock_report(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    slices: Mapping[str, Slice] | None = None,
) -> DataFrame:
    """Return dead stock, shortages and write-offs per named slice, in total and by store, category and supplier.

    Defaults to six presets. A filter that does not apply to stock, such as months, raises `UnsupportedFilterError`.
    """
    sales = PreaggregatedSales(Sources(spark, data_dir, year))
    resolved_slices, positions_df = run_concurrently(
        lambda: slices or default_stock_slices(sales),
        lambda: materialise(Stock(sales.sources).positions),
    )
    return cast_decimals_to_double(
        stock.summarise_losses(sales, positions_df, resolved_slices)
    )


def slice_stock_efficiency(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    slices: Mapping[str, Slice] | None = None,
) -> DataFrame:
    """Return stock turnover, days on hand and GMROI per named slice, in total and by store, category and supplier.

    Uses the same default slices as `slice_stock_report`. Stock-based metrics are null when there is no stock.
    """
    sales = PreaggregatedSales(Sources(spark, data_dir, year))
    return cast_decimals_to_double(
        stock.summarise_efficiency(sales, slices or default_stock_slices(sales))
    )


def slice_control_totals(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    output_dir: str | None = None,
    period_end: date | None = None,
) -> DataFrame:
    """Publish revenue totals aggregated directly from receipt lines, for reconciling filtered reports.

    Pass the `period_end` of the reports being validated; it defaults to the day before the latest sale.
    """
    sources, warehouse = open_sources_and_warehouse(spark, data_dir, output_dir, year)
    totals_df = controls.control_totals(Sales(sources), period_end)
    return cast_decimals_to_double(
        warehouse.report_set("controls").publish("slice_control_totals", totals_df)
    )


def filter_options(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the cascading filter options available once a category, supplier or store is selected."""
    return views.available_filter_options(Sales(Sources(spark, data_dir, year)))


def month_pivot(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    selection: Slice = UNFILTERED,
    measure: str = "revenue",
) -> DataFrame:
    """Pivot revenue, profit or quantity by month for each product, category, store and supplier.

    `trend` compares the last two complete months with the first two; a change within 5% is classified as flat.
    """
    return cast_decimals_to_double(
        pivots.pivot_sales_by_month(
            load_filtered_sales(
                Sources(spark, data_dir, year), selection, PreaggregatedSales
            ),
            measure,
        )
    )


def purchase_month_pivot(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    selection: Slice = UNFILTERED,
    measure: str = "amount",
) -> DataFrame:
    """Pivot purchase amount, markup or quantity by month for each product, category, site and brand."""
    return cast_decimals_to_double(
        pivots.pivot_purchases_by_month(
            Sources(spark, data_dir, year), selection, measure
        )
    )


def report_builder(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    output_dir: str | None = None,
    requests: Mapping[str, builder.Request] | None = None,
) -> DataFrame:
    """Publish each requested report as a table and return them all in long format. Defaults to six examples.

    Each row holds the `value` for one `member` and `heading`. Members are ranked by their `total`.
    """
    sources, warehouse = open_sources_and_warehouse(spark, data_dir, output_dir, year)
    report_set = warehouse.report_set("requested")
    return cast_decimals_to_double(
        builder.build_reports(
            PreaggregatedSales(sources), requests or DEFAULT_REQUESTS, report_set
        )
    )


def cross_pivot(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    row_dimension: str = "store",
    column_dimension: str = "category",
    columns: Mapping[object, str] = OWN_PRODUCTION_COLUMNS,
    measure: str = "revenue",
    selection: Slice = UNFILTERED,
) -> DataFrame:
    """Cross-tabulate sales by two dimensions, defaulting to stores as rows and own-production categories as columns.

    `columns` maps the pivot values of `column_dimension` to output column names.
    `measure` is "revenue", "profit" or "quantity".
    """
    totals_df = load_filtered_sales(Sources(spark, data_dir, year), selection).totals(
        row_dimension, column_dimension
    )
    return cast_decimals_to_double(
        pivots.build_crosstab(
            totals_df, row_dimension, column_dimension, columns, measure
        )
    )
