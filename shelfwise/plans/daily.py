"""Daily build: sync the product matrix, build marts and reports, then write the metadata that marks the set complete."""

import json
import logging
from collections.abc import Iterable, Mapping
from dataclasses import asdict
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from shelfwise.concurrency import run_concurrently
from shelfwise.functions.dates import timestamp_ntz_literal
from shelfwise.functions.numbers import sum_or_zero
from shelfwise.ingest import matrix
from shelfwise.ingest.current import with_loaded_tables
from shelfwise.inventory import stale
from shelfwise.inventory.marts import latest_snapshot_date
from shelfwise.operators.shaping import union_with_label, with_empty_groups
from shelfwise.plans.build import Build
from shelfwise.plans.catalogue import JOBS, REPORTS
from shelfwise.sales.marts import loaded_through, stored_sales
from shelfwise.sources.folders import scratch_scope
from shelfwise.sources.tables import Sources
from shelfwise.sources.warehouse import ReportSet, Warehouse
from shelfwise.thresholds import DEFAULT_THRESHOLDS, Thresholds

log = logging.getLogger(__name__)

STALE_REPORT = "stale_stock_report"
# Increment whenever a column in a published report is removed or changes meaning.
SCHEMA_VERSION = 1
# Reports whose row counts are recorded in each build's manifest, mapped to the column to sum.
MANIFEST_TOTAL_COLUMNS = {
    "sales_by_dimension": "revenue",
    "product_abc": "revenue",
    "dead_stock_items": "value",
    "move_plan": "value",
    "shortage_list": "month_need",
    "cross_sell_shortlist": "receipts",
    "writeoff_summary": "amount",
    "matrix_sheet_mirror": None,
    "purchases_by_dimension": "amount",
    "sales_by_counterparty": "revenue",
    "returns_cube": "amount",
    STALE_REPORT: "value",
}


class MissingReportError(RuntimeError):
    """Raised when a report required by downstream consumers is missing from the report set."""


def run_full_build(
    sources: Sources,
    warehouse: Warehouse,
    reuse_marts: bool = False,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    built_at: datetime | None = None,
) -> DataFrame:
    """Sync the matrix, rebuild the marts, publish all reports, and return the manifest.

    The report set and the stale stock report are timestamped with `built_at`, which defaults to the build start time.
    """
    built_at = built_at or datetime.now(UTC)
    try:
        matrix.sync_matrix(sources, warehouse)
    except Exception:
        # No error in the manually maintained sheet should block the daily reports.
        log.exception("The matrix sync failed; going on with the stored matrix.")
    sources = with_loaded_tables(sources, warehouse)
    build = Build(sources, warehouse, stored_sales, reuse_marts, thresholds)
    build.report_set.stamp(None)
    jobs = (partial(build.publish, job) for job in JOBS)
    with scratch_scope(sources.spark):
        stale_df, *_ = run_concurrently(
            partial(publish_stale, sources, warehouse, built_at=built_at), *jobs
        )
    require_reports(build.report_set, REPORTS)

    published_dfs = {
        name: stale_df if name == STALE_REPORT else build.report(name)
        for name in MANIFEST_TOTAL_COLUMNS
    }
    manifest_df = build.report_set.publish("manifest", _build_manifest(published_dfs))
    _write_build_metadata(build, built_at)
    return manifest_df


def publish_stale(
    sources: Sources,
    warehouse: Warehouse,
    as_of: date | None = None,
    window_months: int = stale.WINDOW_MONTHS,
    min_days: int = stale.MIN_IDLE_DAYS,
    built_at: datetime | None = None,
) -> DataFrame:
    """Publish the stale stock report to a separate report set, since it is larger than all the other reports."""
    report_set = warehouse.report_set("stale")
    as_of, _ = run_concurrently(
        lambda: as_of or latest_snapshot_date(sources), lambda: report_set.stamp(None)
    )
    stale_df = report_set.publish(
        STALE_REPORT, stale.idle_stock(sources, as_of, window_months, min_days)
    )
    report_set.publish_figures("stale_totals", stale.totals(stale_df))
    report_set.stamp(built_at or datetime.now(UTC), as_of=lit(as_of).cast("date"))
    return stale_df


def require_reports(report_set: ReportSet, names: Iterable[str]) -> None:
    """Raise `MissingReportError` if any of the named reports is missing or only partially written."""
    if missing := [name for name in names if name not in report_set]:
        raise MissingReportError(f"Not published: {', '.join(missing)}")


def _build_manifest(published_dfs: Mapping[str, DataFrame]) -> DataFrame:
    amount_dfs = {}
    for name, column in MANIFEST_TOTAL_COLUMNS.items():
        amount = col(column) if column else lit(0)
        amount_dfs[name] = published_dfs[name].select(
            lit(1).alias("row"), amount.cast("decimal(38,12)").alias("amount")
        )
    grouped = with_empty_groups(
        union_with_label("report", amount_dfs), "report", MANIFEST_TOTAL_COLUMNS
    ).groupBy("report")
    return grouped.agg(
        count("row").alias("row_count"),
        sum_or_zero("amount").cast("double").alias("total"),
    )


def _write_build_metadata(build: Build, built_at: datetime) -> None:
    """Record the report set's contents for consumers, and its load watermark and thresholds for auditing."""
    build.report_set.stamp(
        built_at,
        year=lit(build.sources.year),
        schema_version=lit(SCHEMA_VERSION),
        reports=lit(sorted(REPORTS)),
        period_end=lit(build.sales.period.end).cast("date"),
        loaded_through=timestamp_ntz_literal(loaded_through(build.warehouse)).cast(
            "string"
        ),
        thresholds=lit(json.dumps(asdict(build.thresholds))),
    )
