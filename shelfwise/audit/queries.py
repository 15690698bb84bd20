"""Reconciliation and validation queries. Each takes a Spark session and the source data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.audit import checks, frozen, invariants, reconciliation, spellings
from shelfwise.concurrency import run_concurrently
from shelfwise.ingest.current import open_sources_and_warehouse
from shelfwise.inventory.marts import Stock
from shelfwise.inventory.stale import idle_stock
from shelfwise.operators.shaping import cast_decimals_to_double
from shelfwise.plans.daily import run_full_build
from shelfwise.plans.release import Edition
from shelfwise.sales.marts import Sales, PreaggregatedSales
from shelfwise.sources.folders import materialise
from shelfwise.sources.tables import REPORT_YEAR, Sources
from shelfwise.suppliers.purchases import purchase_lines


def ledger_reconciliation(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish all ledger reconciliation reports and return the graded monthly results.

    This runs on demand rather than daily because the ledger is exported manually.
    """
    sources, warehouse = open_sources_and_warehouse(spark, data_dir, output_dir, year)
    reports = warehouse.report_set("reconciliation")
    monthly_results, *_ = run_concurrently(
        lambda: reports.publish(
            "ledger_reconciliation", reconciliation.reconcile_by_month(sources)
        ),
        lambda: reports.publish(
            "reconcile_documents", reconciliation.summarize_document_matches(sources)
        ),
        lambda: reports.publish(
            "reconcile_store_months", reconciliation.get_worst_store_months(sources)
        ),
        lambda: reports.publish_figures("scope", reconciliation.scope(sources)),
    )
    return cast_decimals_to_double(monthly_results)


def reconcile_documents(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Summarize purchase and return documents that match the ledger or are missing from either side.

    Documents are matched on document number only. `matched_delta` is the line amount minus the ledger amount,
    summed over matched documents.
    """
    return cast_decimals_to_double(
        reconciliation.summarize_document_matches(Sources(spark, data_dir, year))
    )


def reconcile_store_months(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the 40 site-months with the largest discrepancies between point-of-sale data and the ledger.

    Site names are not normalized, so a site named differently in each source appears as two unmatched rows.
    """
    return cast_decimals_to_double(
        reconciliation.get_worst_store_months(Sources(spark, data_dir, year))
    )


def frozen_capital_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the difference in value between dead stock and 90-day stale stock, by site and cause.

    A position in both reports has the cause "agree" or "valuation". Otherwise it is "dead_only", "other_site"
    (not a shop), "sold" (since the snapshot) or "stale_only". Rows with a null `store` are totals across all sites.
    """
    sources = Sources(spark, data_dir)
    positions, idle_positions = run_concurrently(
        lambda: materialise(Stock(sources).positions), lambda: idle_stock(sources)
    )
    return cast_decimals_to_double(
        frozen.summarize_differences_by_cause(positions, idle_positions, sources)
    )


def store_name_audit(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Check for site name mismatches between stock and sales, which would make a shop's stock look unsold.

    Each name's status is "ok", "missing" (from the stale stock report), "service" (a service site), "misspelt"
    (with a `suggested` shop) or "unknown".
    """
    sources = Sources(spark, data_dir, year)
    return spellings.match_store_names(idle_stock(sources), Sales(sources))


def report_checks(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Run eight checks that report totals match their marts and fall within plausible ranges.

    A failed check returns a row with `passed` set to false rather than raising an error.
    """
    sources = Sources(spark, data_dir, year)
    sales = PreaggregatedSales(sources)
    _, purchases, positions = run_concurrently(
        lambda: sales.products,
        lambda: materialise(purchase_lines(sources)),
        lambda: materialise(Stock(sources).positions),
    )
    return checks.check_report_totals(sales, purchases, positions)


def report_invariants(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the cells where published reports are inconsistent with each other or with the source lines.

    Existing reports in `output_dir` are read without being modified. The daily build for `year` runs
    first only if the directory has no reports.
    """
    sources, warehouse = open_sources_and_warehouse(spark, data_dir, output_dir, year)
    edition = Edition.at(warehouse.root)
    if not edition.reports.folder.exists():
        run_full_build(sources, warehouse)
    return invariants.violations(edition, sources)
