"""Entry points for the scheduled jobs. Each takes a SparkSession and the source data directory.

Jobs write to `output_dir`, or to a temporary directory if it is not set, and return a summary of what they published.
With `reuse_marts`, sales and stock marts completed there by a previous run are reused instead of rebuilt.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfwise.ingest import stock
from shelfwise.ingest.current import open_sources_and_warehouse, with_loaded_tables
from shelfwise.inventory import stale
from shelfwise.inventory.marts import Stock, latest_snapshot_date
from shelfwise.operators.shaping import cast_decimals_to_double
from shelfwise.plans import catalogue, daily, overview
from shelfwise.plans.build import Build
from shelfwise.plans.release import promote_to_live
from shelfwise.sales.marts import PreaggregatedSales, month_mart_sales, stored_sales
from shelfwise.slicing.filters import UNFILTERED, Slice
from shelfwise.sources.tables import REPORT_YEAR, Sources
from shelfwise.sources.warehouse import Warehouse
from shelfwise.thresholds import DEFAULT_THRESHOLDS, Thresholds


def daily_build(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    output_dir: str | None = None,
    reuse_marts: bool = False,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    live_dir: str | None = None,
) -> DataFrame:
    """Sync the product matrix, rebuild the marts, publish all reports and return the build manifest.

    A product sheet that fails to sync is skipped, but any report failure aborts the build. The manifest has
    a row count and a control total for the twelve main reports, read back from the published files. If
    `live_dir` is set, the output is promoted to live once it passes completeness, freshness and reconciliation checks.
    """
    sources, warehouse = open_sources_and_warehouse(spark, data_dir, output_dir, year)
    manifest = daily.run_full_build(sources, warehouse, reuse_marts, thresholds)
    if live_dir:
        promote_to_live(warehouse.root, live_dir)
    return manifest


def full_update(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    live_dir: str | None = None,
) -> DataFrame:
    """Load pending stock snapshots and, on success, run the daily build on the updated stock.

    Returns the daily build's manifest with the latest snapshot date in `stock_as_of`.
    """
    sources = Sources(spark, data_dir, year)
    warehouse = Warehouse(spark, output_dir)
    stock.load_snapshots(sources, warehouse)
    manifest = daily_build(
        spark,
        data_dir,
        year,
        warehouse.root.path,
        thresholds=thresholds,
        live_dir=live_dir,
    )
    as_of = latest_snapshot_date(with_loaded_tables(sources, warehouse))
    return manifest.withColumn("stock_as_of", lit(as_of).cast("date"))


def sales_report_job(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    output_dir: str | None = None,
    reuse_marts: bool = False,
) -> DataFrame:
    """Write the three sales marts, publish the sales reports and return the year's headline metrics.

    The result is a single row with the period, its totals and margin, distinct counts, and the revenue of
    products missing from the product matrix.
    """
    build = Build(
        *open_sources_and_warehouse(spark, data_dir, output_dir, year),
        stored_sales,
        reuse_marts
    )
    build.publish(catalogue.SALES_REPORTS)
    return cast_decimals_to_double(build.report("sales_headline"))


def inventory_report_job(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    output_dir: str | None = None,
    reuse_marts: bool = False,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write the stock marts, publish the stock, basket and write-off reports, and return their totals.

    The job fails rather than publish a transfer plan that exceeds a budget, or shortage lists with missing rows.
    """
    build = Build(
        *open_sources_and_warehouse(spark, data_dir, output_dir, year),
        reuse_marts=reuse_marts,
        thresholds=thresholds
    )
    build.publish(catalogue.INVENTORY_REPORTS)
    return cast_decimals_to_double(build.report("inventory_totals"))


def purchase_report_job(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    output_dir: str | None = None,
    reuse_marts: bool = False,
) -> DataFrame:
    """Store the purchase mart and publish purchases and attributed sales; return how well they are covered.

    The single row shows what share of purchases has a brand in the matrix, how far their total is from the
    ledger's, and how much revenue could be attributed without splitting.
    """
    build = Build(
        *open_sources_and_warehouse(spark, data_dir, output_dir, year),
        month_mart_sales,
        reuse_marts
    )
    build.publish(catalogue.PURCHASE_REPORTS)
    return cast_decimals_to_double(build.report("purchase_coverage"))


def returns_report_job(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the returns reports and return their totals by site class alongside the ledger total.

    `unmapped_amount` is the amount with no known brand. Only the "all" row is reconciled against the ledger.
    """
    build = Build(*open_sources_and_warehouse(spark, data_dir, output_dir, year))
    build.publish(catalogue.RETURN_REPORTS)
    return cast_decimals_to_double(build.report("returns_totals"))


def stale_stock_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
    window_months: int = stale.WINDOW_MONTHS,
    min_idle_days: int = stale.MIN_IDLE_DAYS,
) -> DataFrame:
    """Publish each site's stock that has not sold for `min_idle_days`, with its most recent supplier.

    `as_of` is the snapshot date and defaults to the latest. `window_months` is the sales lookback from that date.
    """
    return cast_decimals_to_double(
        daily.publish_stale(
            *open_sources_and_warehouse(spark, data_dir, output_dir),
            as_of,
            window_months,
            min_idle_days
        )
    )


def overview_alerts(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    output_dir: str | None = None,
    selection: Slice = UNFILTERED,
) -> DataFrame:
    """Publish the reports that the alert rules depend on and return the triggered alerts.

    Returns one row per alert, with its severity, case count, amount at risk, worst case and recommended action.
    If `selection` is set, alerts are evaluated for that slice of the chain only and nothing is published.
    """
    sources, warehouse = open_sources_and_warehouse(spark, data_dir, output_dir, year)
    if selection.in_use():
        reports = overview.build_alert_reports(
            PreaggregatedSales(sources), Stock(sources), selection
        )
        return cast_decimals_to_double(overview.evaluate_alerts(reports.get))
    build = Build(sources, warehouse, month_mart_sales)
    build.publish({rule.report for rule in overview.ALERT_RULES.values()})
    return cast_decimals_to_double(build.report("overview_alerts"))
