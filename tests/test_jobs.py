"""Tests for scheduled job outputs and failure handling."""

from pathlib import Path
from unittest import mock

import pytest

from shelfwise.ingest import queries as loads
from shelfwise.ingest import stock as stock_load
from shelfwise.inventory.marts import Stock
from shelfwise.inventory.queries import stock_position_mart
from shelfwise.plans import catalogue, daily, overview, queries
from shelfwise.plans.build import Build
from shelfwise.sales import queries as sales
from shelfwise.sales.marts import month_mart_sales, write_line_mart, stored_sales
from shelfwise.sources.tables import Sources
from shelfwise.sources.warehouse import Warehouse
from shelfwise.streaming.queries import sales_mart_catch_up
from shelfwise.suppliers.queries import purchase_line_mart
from tests.results import collect_by_key, published, values
from tests.rows import (
    booked,
    listing,
    product_sheet,
    purchase,
    sale,
    supplier_return,
    stock,
    stock_sheet,
    writeoff,
)

NEW_STOCK = stock_sheet(
    "1.4.2026", ["barcode", "store", "qty", "cost"], ["123456", "North", "2", "7"]
)


@pytest.fixture(scope="module")
def update(spark, tables, tmp_path_factory):
    """Run a full update whose product sheet fails to sync, and return its manifest and output directory."""
    data_dir = tables(
        receipt_lines=[sale()],
        assortment_matrix=[listing("Tea")],
        stock_snapshots=[stock()],
        stock_reports=NEW_STOCK,
    )
    Path(data_dir, "matrix_sheet.csv").write_text("status\nNew\n")
    output_dir = str(tmp_path_factory.mktemp("update"))
    return queries.full_update(spark, data_dir, output_dir=output_dir), output_dir


def test_full_update_builds_reports_from_newly_loaded_stock(update):
    manifest, _ = update
    stats = collect_by_key(manifest, "report", "row_count total")
    assert stats.keys() == daily.MANIFEST_TOTAL_COLUMNS.keys()
    assert (
        stats["dead_stock_items"],
        stats["stale_stock_report"],
        stats["move_plan"],
    ) == ((1, 14), (1, 14), (0, 0))
    assert {str(day) for day in values(manifest, "stock_as_of")} == {"2026-04-01"}


def test_build_falls_back_to_stored_matrix_when_sync_fails(update):
    _, output_dir = update
    assert [
        product["category"] for product in published(output_dir, "reports/product_abc")
    ] == ["Drinks"]


def test_build_record_lists_all_reports_and_stale_stock_is_published_separately(update):
    _, output_dir = update
    (record,) = published(output_dir, "reports/build")
    assert (record["year"], record["reports"]) == (2026, sorted(catalogue.REPORTS))
    assert record["built_at"]
    assert {path.name for path in Path(output_dir, "reports").iterdir()} == {
        *catalogue.REPORTS,
        "build",
        "manifest",
    }
    assert published(output_dir, "stale/stale_totals")[0]["rows_without_supplier"] == 1
    assert Path(output_dir, "tables/sales_line_mart/sale_date=2026-03-10").is_dir()


def test_report_failure_aborts_build_and_leaves_report_set_incomplete(
    spark, tables, output_dir
):
    failing = mock.Mock(side_effect=ArithmeticError)
    with mock.patch.dict(
        catalogue.REPORTS, dict.fromkeys(catalogue.REPORTS, failing)
    ), pytest.raises(ArithmeticError):
        queries.daily_build(spark, tables(), output_dir=output_dir)
    assert published(output_dir, "reports/build")[0]["built_at"] is None


def test_missing_report_raises(spark, output_dir):
    with pytest.raises(daily.MissingReportError, match="product_abc"):
        daily.require_reports(
            Warehouse(spark, output_dir).report_set(), ["product_abc"]
        )


def test_no_reports_are_built_when_stock_load_fails(spark, tables, output_dir):
    with mock.patch.object(stock_load, "parse", side_effect=OSError), pytest.raises(
        OSError
    ):
        queries.full_update(spark, tables(), output_dir=output_dir)
    assert not Path(output_dir, "reports").exists()


def test_downstream_jobs_use_loaded_matrix_and_stock(spark, tables, output_dir):
    sheet = product_sheet(dict(barcode="Tea", supplier="Synced"))
    documents = dict(
        return_lines=[supplier_return()],
        receipt_lines=[sale()],
        purchase_lines=[purchase()],
    )
    data_dir = tables(matrix_sheet=sheet, stock_reports=NEW_STOCK, **documents)
    loads.matrix_sync(spark, data_dir, output_dir, min_barcodes=1)
    loads.stock_snapshot_load(spark, data_dir, output_dir)
    assert values(
        queries.stale_stock_report(spark, data_dir, output_dir), "barcode"
    ) == ["123456"]
    assert set(
        values(
            queries.returns_report_job(spark, data_dir, output_dir=output_dir),
            "unmapped_amount",
        )
    ) == {0}
    assert collect_by_key(
        stock_position_mart(spark, data_dir, output_dir), "barcode", "stock"
    ) == {"123456": 2, "Tea": 0}
    sales_marts = (
        sales.sales_line_mart,
        sales.sales_month_mart,
        sales.receipt_count_cube,
        sales_mart_catch_up,
    )
    for mart in (*sales_marts, purchase_line_mart):
        assert set(values(mart(spark, data_dir, output_dir=output_dir), "supplier")) - {
            None
        } == {"Synced"}


def test_reused_stock_marts_keep_original_snapshot_date(spark, tables, output_dir):
    warehouse = Warehouse(spark, output_dir)
    new_data_dir = tables(stock_snapshots=[stock(quantity=9, on="2026-04-30")])
    assert (
        Stock(Sources(spark, tables(stock_snapshots=[stock()])), warehouse).dead.count()
        == 1
    )
    reused = Stock(Sources(spark, new_data_dir), warehouse, reuse=True)
    assert (str(reused.as_of), values(reused.dead, "quantity")) == ("2026-03-31", [5])


def test_reused_marts_need_no_receipt_lines_and_rebuild_fully_overwrites_them(
    spark, tables, output_dir, tmp_path
):
    warehouse = Warehouse(spark, output_dir)
    stored_sales(
        Sources(spark, tables(receipt_lines=[sale(price=1, at="2026-01-01")])),
        warehouse,
    )
    reused = stored_sales(
        Sources(spark, str(tmp_path / "nowhere")), warehouse, reuse=True
    )
    assert values(reused.lines, "revenue") == values(reused.months, "revenue") == [1]
    rebuilt = stored_sales(
        Sources(spark, tables(receipt_lines=[sale(price=2)])), warehouse
    )
    assert values(rebuilt.lines, "revenue") == values(rebuilt.months, "revenue") == [2]


def test_partially_rebuilt_marts_are_not_reused(spark, tables, output_dir):
    warehouse = Warehouse(spark, output_dir)
    new_sources = Sources(spark, tables(receipt_lines=[sale(price=2)]))
    stored_sales(Sources(spark, tables(receipt_lines=[sale(price=1)])), warehouse)
    write_line_mart(new_sources, warehouse)
    assert values(
        stored_sales(new_sources, warehouse, reuse=True).months, "revenue"
    ) == [2]


@pytest.mark.parametrize("store_sales", [stored_sales, month_mart_sales])
def test_marts_from_another_year_are_not_reused(spark, tables, output_dir, store_sales):
    data_dir = tables(receipt_lines=[sale(price=25, at="2025-03-10"), sale(price=26)])
    for year, revenue in {2026: 26, 2025: 25}.items():
        stored = store_sales(
            Sources(spark, data_dir, year), Warehouse(spark, output_dir), reuse=True
        )
        assert values(stored.months, "revenue") == [revenue]


def test_inventory_totals_raise_when_shortage_split_drops_rows(spark, tables):
    build = Build(
        Sources(spark, tables(receipt_lines=[sale(quantity=30)])), Warehouse(spark)
    )
    build.publish(catalogue.INVENTORY_REPORTS)
    assert values(build.report("inventory_totals"), "shortages nonpiece_shortages") == [
        (1, 0)
    ]

    def get_report(name):
        return (
            build.report(name).limit(0)
            if name == "piece_shortages"
            else build.report(name)
        )

    with pytest.raises(Exception, match="lost rows"):
        overview.inventory_totals(get_report, None).collect()


def test_purchase_job_reports_coverage(spark, tables):
    data_dir = tables(
        receipt_lines=[sale()],
        assortment_matrix=[listing("Tea")],
        purchase_lines=[purchase("Tea", 75), purchase("Nut", 25)],
        control_docs=[booked("purchase", 80)],
    )
    coverage = queries.purchase_report_job(spark, data_dir)
    assert values(coverage, "lines matched_pct diff_pct attributed_revenue") == [
        (2, 75, 25, 10)
    ]


def test_returns_job_reconciles_only_grand_total_with_ledger(spark, tables):
    data_dir = tables(
        return_lines=[supplier_return(amount=110)], control_docs=[booked("return", 100)]
    )
    totals = collect_by_key(
        queries.returns_report_job(spark, data_dir),
        "site_class",
        "amount ledger_amount diff_pct",
    )
    assert totals == {"retail": (110, None, None), "all": (110, 100, 10)}


def test_alerts_report_worst_case_and_amount(spark, tables):
    data_dir = tables(
        receipt_lines=[sale("Tea", 10, 30), sale("Cheap", 5), sale("Cheaper", 1)],
        assortment_matrix=[listing(name) for name in ("Tea", "Cheap", "Cheaper")],
        stock_snapshots=[stock("Nut")],
        writeoff_lines=[writeoff(120)],
    )
    assert collect_by_key(
        queries.overview_alerts(spark, data_dir), "alert", "cases amount worst_case"
    ) == {
        "sold_below_cost": (2, 6, "Cheaper"),
        "shortages": (1, 100, "Tea"),
        "dead_stock": (1, 50, "Nut"),
        "writeoffs_exceed_profit": (1, 6, "Drinks"),
    }
