"""Entry points for sales marts and summaries. Each takes a Spark session and the source data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfwise.ingest.current import open_sources_and_warehouse
from shelfwise.operators.shaping import cast_decimals_to_double
from shelfwise.sales import discounts, estimates, segments, summaries, trends
from shelfwise.sales.marts import (
    CUBE_MART,
    Sales,
    PreaggregatedSales,
    month_mart_sales,
    write_line_mart,
)
from shelfwise.sales.receipts import build_receipt_cube
from shelfwise.slicing.filters import UNFILTERED, Slice
from shelfwise.slicing.sliced import load_filtered_sales
from shelfwise.sources.tables import REPORT_YEAR, Sources


def sales_line_mart(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the year's receipt lines with canonical shop names, revenue, profit and product labels.

    Lines with no product name or from non-shop sites are dropped. Duplicates and refunds are kept;
    `profit` is null where the cost is unknown.
    """
    return cast_decimals_to_double(
        write_line_mart(*open_sources_and_warehouse(spark, data_dir, output_dir, year))
    )


def sales_month_mart(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Write sales by month, shop, barcode and product name, from which every additive report can be rolled up."""
    return cast_decimals_to_double(
        month_mart_sales(
            *open_sources_and_warehouse(spark, data_dir, output_dir, year)
        ).months
    )


def receipt_count_cube(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Write exact receipt counts at thirteen grains, since the counts are not additive across products.

    `grain` names a row's grouping columns; the other key columns are null.
    """
    sources, warehouse = open_sources_and_warehouse(spark, data_dir, output_dir, year)
    return cast_decimals_to_double(
        warehouse.replace(CUBE_MART, build_receipt_cube(Sales(sources).lines))
    )


def sales_by_dimension(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    selection: Slice = UNFILTERED,
) -> DataFrame:
    """Return revenue, margin, share and distinct counts for each month, category, shop and supplier.

    There is one row per `dimension` and `member`. Each dimension's revenue sums to the chain total.
    """
    return cast_decimals_to_double(
        summaries.by_dimensions(
            load_filtered_sales(
                Sources(spark, data_dir, year), selection, PreaggregatedSales
            )
        )
    )


def dimension_month_trends(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    selection: Slice = UNFILTERED,
) -> DataFrame:
    """Return monthly sales and trend direction for the chain and each category, shop and supplier.

    A change of up to 2% either way is flat. `partial` flags an incomplete last month, where a decline
    is not yet meaningful.
    """
    return cast_decimals_to_double(
        trends.month_trends(
            load_filtered_sales(
                Sources(spark, data_dir, year), selection, PreaggregatedSales
            )
        )
    )


def month_comparison(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    month: int | None = None,
    base_month: int | None = None,
    selection: Slice = UNFILTERED,
) -> DataFrame:
    """Compare revenue between two months, by default the latest complete month and the one before it."""
    sales = load_filtered_sales(
        Sources(spark, data_dir, year), selection, PreaggregatedSales
    )
    return cast_decimals_to_double(trends.compare_months(sales, month, base_month))


def store_trend_cubes(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    selection: Slice = UNFILTERED,
) -> DataFrame:
    """Return each shop's monthly and yearly sales by category and by supplier.

    Yearly rows have a null `mo`. Their distinct receipt and barcode counts are recomputed, since these are not
    additive across months.
    """
    return cast_decimals_to_double(
        summaries.store_cubes(
            load_filtered_sales(
                Sources(spark, data_dir, year), selection, PreaggregatedSales
            )
        )
    )


def weekday_hour_heatmap(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    selection: Slice = UNFILTERED,
) -> DataFrame:
    """Return revenue and receipt counts by weekday and hour, for each shop and for the chain.

    `dow` starts at 1 for Sunday. Chain totals have a null `store`; `peak` flags the top hour by revenue per `store`.
    """
    return cast_decimals_to_double(
        summaries.build_heatmap(
            load_filtered_sales(Sources(spark, data_dir, year), selection)
        )
    )


def revenue_leaderboards(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    selection: Slice = UNFILTERED,
) -> DataFrame:
    """Return the top 12 categories and top 20 shops by revenue, with margin and share bands."""
    return cast_decimals_to_double(
        summaries.build_leaderboards(
            load_filtered_sales(Sources(spark, data_dir, year), selection)
        )
    )


def trading_shops(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the year's active shops with their wholesale flag, first and last sale dates, and trading day count."""
    return summaries.shops(Sales(Sources(spark, data_dir, year)))


def year_over_year(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare each shop's monthly sales with the same calendar days of the prior year.

    The prior year is cut off at the calendar day of the latest sale, so a partial month is compared like for like.
    Chain totals have a null `store`.
    """
    return cast_decimals_to_double(
        trends.compare_to_prior_year(Sources(spark, data_dir, year))
    )


def sales_net_of_discounts(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare list-price revenue with revenue net of ledger discounts, by month, shop and category.

    Discounts apply only to `covered_revenue`, from receipts found in the ledger; none are estimated for the rest.
    The row with null keys holds the discounts that match no lines.
    """
    return cast_decimals_to_double(
        discounts.net_revenue(PreaggregatedSales(Sources(spark, data_dir, year)))
    )


def kitchen_report(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    selection: Slice = UNFILTERED,
) -> DataFrame:
    """Return retail sales of in-house deli and bakery products by group, month, shop and product.

    `section` identifies a row's grain. ABC classes are based on kitchen revenue rather than chain
    revenue.
    """
    return cast_decimals_to_double(
        segments.kitchen(load_filtered_sales(Sources(spark, data_dir, year), selection))
    )


def focus_group_report(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    output_dir: str | None = None,
    groups: Mapping[str, str] = segments.FOCUS_GROUPS,
) -> DataFrame:
    """Publish totals, monthly and shop breakdowns, and top products for named groups of sales.

    `groups` maps each group's name to a SQL condition on the columns of the line mart.
    """
    sources, warehouse = open_sources_and_warehouse(spark, data_dir, output_dir, year)
    report = segments.summarise_focus_groups(Sales(sources), groups)
    return cast_decimals_to_double(
        warehouse.report_set("focus").publish("focus_group_report", report)
    )


def approx_receipt_counts(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Store receipt sketches, and estimate from them the receipts of any one or two categories.

    There is a row for each selection and month, and one with a null `mo` for the year. The error is typically
    below 1%.
    """
    sources, warehouse = open_sources_and_warehouse(spark, data_dir, output_dir, year)
    sketches = warehouse.replace(
        "receipt_sketches", estimates.receipt_sketches(Sales(sources))
    )
    return estimates.category_pair_receipts(sketches)


def approx_receipt_quantiles(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the approximate median and upper quantiles of receipt size for each shop and month.

    Unlike the mean, the median is robust to a few bulk purchases. Rows with a null `mo` cover the year.
    """
    return estimates.receipt_quantiles(Sales(Sources(spark, data_dir, year)))
