"""Tests for ledger reconciliation and report data quality checks."""

import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest

from shelfwise.audit import queries
from shelfwise.plans.daily import MissingReportError
from shelfwise.plans.queries import daily_build
from shelfwise.sources.warehouse import Warehouse
from shelfwise.thresholds import Thresholds
from tests.damage import roughened
from tests.results import collect_by_key, published, values
from tests.rows import append_table_file, booked, purchase, sale, supplier_return, stock


def test_monthly_status_uses_rounded_percentage_difference(spark, tables, output_dir):
    monthly_amounts = {1: 100_494, 2: 100_495, 3: 98_006, 4: 98_005}
    data_dir = tables(
        purchase_lines=[
            purchase(amount=amount, at=f"2026-{month:02}-01")
            for month, amount in monthly_amounts.items()
        ],
        control_docs=[
            booked("purchase", 100_000, on=f"2026-{month:02}-01")
            for month in range(1, 6)
        ],
        receipt_lines=[sale()],
        return_lines=[supplier_return()],
    )
    monthly_df = queries.ledger_reconciliation(spark, data_dir, output_dir=output_dir)
    statuses = {
        ("purchase", month): status
        for month, status in enumerate(["ok", "warn", "warn", "bad", "bad"], 1)
    }
    assert collect_by_key(monthly_df, "flow mo", "status") == statuses | {
        ("sale", 3): "no ledger",
        ("return", 2): "n/a",
    }
    assert published(output_dir, "reconciliation/scope")[0]["warn_below_pct"] == 2
    assert len(published(output_dir, "reconciliation/reconcile_documents")) == 2


def test_matches_documents_by_number_and_excludes_warehouse_purchases(spark, tables):
    lines = [
        purchase(amount=60),
        purchase(amount=45),
        purchase(amount=None, number=2),
        purchase(store="Depot"),
    ]
    ledger = [
        booked("purchase", 100, on="2026-07-01"),
        booked("purchase", 8, number=3),
        booked("sale", 1, number=2),
    ]
    flows_df = queries.reconcile_documents(
        spark, tables(purchase_lines=lines, control_docs=ledger)
    )
    assert collect_by_key(
        flows_df,
        "flow",
        "matched only_ours only_ledger only_ledger_amount matched_delta",
    ) == {
        "purchase": (1, 1, 1, 8, 5),
        "return": (0, 0, 0, 0, 0),
    }


def test_store_month_discrepancies_are_limited_to_ledger_months(spark, tables):
    lines = [
        sale(price=1005),
        sale(price=1006, store="South"),
        sale(price=50, store="Old North"),
    ]
    lines += [sale(at="2026-04-01")]
    ledger = [
        booked("sale", 1000, on="2026-03-01", store=store)
        for store in ("North", "South")
    ]
    discrepancies_df = queries.reconcile_store_months(
        spark, tables(receipt_lines=lines, control_docs=ledger)
    )
    assert collect_by_key(discrepancies_df, "rank", "store diff_pct") == {
        1: ("Old North", None),
        2: ("South", 0.6),
    }


def test_store_name_audit_classifies_names_and_suggests_corrections(spark, tables):
    stock_rows = [
        stock("Nut", store=store) for store in ("North", "SOUTH.", "Depot", "Pier")
    ]
    audit_df = queries.store_name_audit(
        spark,
        tables(receipt_lines=[sale(), sale(store="South")], stock_snapshots=stock_rows),
    )
    assert collect_by_key(audit_df, "store", "status suggested") == {
        "North": ("ok", None),
        "South": ("missing", None),
        "SOUTH.": ("misspelt", "South"),
        "Depot": ("service", None),
        "Pier": ("unknown", None),
    }


def test_implausible_totals_are_returned_as_failed_checks(spark, tables):
    checks_df = queries.report_checks(
        spark,
        tables(receipt_lines=[sale(cost=10)], purchase_lines=[purchase(amount=14)]),
    )
    results = collect_by_key(checks_df, "check_name", "passed ratio")
    assert len(results) == 8
    failed = {name: ratio for name, (passed, ratio) in results.items() if not passed}
    assert failed == {"purchases_to_cost": 1.4, "store_gmroi": 0}


def test_frozen_capital_reconciliation_assigns_first_matching_cause(spark, tables):
    stock_rows = [
        stock(name, 1) for name in ("agree", "valuation", "refunded", "sold later")
    ]
    stock_rows += [stock("valuation", 1, cost=30), stock("agree", 1, store="Depot")]
    lines = [
        sale("refunded"),
        sale("refunded", quantity=-1),
        sale("sold later", at="2026-04-02"),
    ]
    causes_df = queries.frozen_capital_reconciliation(
        spark, tables(stock_snapshots=stock_rows, receipt_lines=lines)
    )
    assert collect_by_key(
        causes_df.filter("store IS NULL"),
        "cause",
        "positions dead_value stale_value gap",
    ) == {
        "agree": (1, 10, 10, 0),
        "valuation": (1, 60, 40, -20),
        "dead_only": (1, 10, 0, -10),
        "other_site": (1, 0, 10, 10),
        "sold": (1, 0, 10, 10),
    }


@pytest.fixture(scope="module")
def built(spark, sample_data, tmp_path_factory):
    """Run a daily build on dirty input with custom thresholds, then append a late-arriving receipt line."""
    data_dir = roughened(sample_data / "sf0.01", tmp_path_factory.mktemp("roughened"))
    output_dir = tmp_path_factory.mktemp("built")
    daily_build(
        spark,
        data_dir,
        output_dir=str(output_dir),
        thresholds=Thresholds(pair_min_receipts=10),
    )
    store = published(output_dir, "reports/trading_shops")[0]["store"]
    append_table_file(
        data_dir, "receipt_lines", [sale(store=store, loaded_at="2027-01-01")]
    )
    return data_dir, output_dir


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_published_reports_satisfy_invariants_and_audit_is_read_only(spark, built):
    data_dir, output_dir = built
    mtimes_before = get_file_mtimes(output_dir)
    results = values(
        queries.report_invariants(spark, data_dir, output_dir=str(output_dir)),
        "checked violations",
    )
    assert len(results) == 18
    assert all(checked > 0 and violations == 0 for checked, violations in results)
    assert get_file_mtimes(output_dir) == mtimes_before


def test_corrupted_reports_violate_invariants(spark, built, output_dir):
    data_dir, original_dir = built
    shutil.copytree(original_dir, output_dir)
    original_reports = Warehouse(spark, str(original_dir)).report_set()
    warehouse = Warehouse(spark, output_dir)
    # Deliberately corrupt the reports with synthetic errors.
    corruptions = {
        "sales_by_counterparty": lambda df: df.filter("mo != 3"),
        "sales_by_legal_entity": lambda df: df.withColumns(
            {"entity": df.revenue, "exact_revenue": 0 * df.mo}
        ),
        "returns_cube": lambda df: df.union(df),
        "lost_sales": lambda _: spark.sql("SELECT 1e12 AS lost_revenue"),
    }
    for name, corrupt in corruptions.items():
        warehouse.report_set().publish(name, corrupt(original_reports.read(name)))
    warehouse.report_set("stale").stamp(datetime(2020, 1, 1, tzinfo=UTC))

    invariants_df = queries.report_invariants(spark, data_dir, output_dir=output_dir)
    violations = collect_by_key(
        invariants_df.filter("violations > 0"), "invariant", "violations"
    )
    assert violations.pop("counterparties_lose_nothing") == 1
    assert violations.keys() == {
        "entities_are_no_more_numerous",
        "entities_are_no_less_exact",
        "returns_cube_holds_every_line",
        "return_scopes_match_cube",
        "return_categories_match_cube",
        "return_classes_match_cube",
        "lost_revenue_is_below_a_month",
        "stale_list_is_fresh",
    }


def test_incomplete_report_set_raises_instead_of_rebuilding(spark, tables, output_dir):
    Warehouse(spark, output_dir).report_set().stamp(None)
    with pytest.raises(MissingReportError, match="no finished set"):
        queries.report_invariants(spark, tables(), output_dir=output_dir)
