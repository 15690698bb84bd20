"""Tests for physical plan properties that affect performance at scale."""

import re
from unittest import mock

import pytest

from shelfwise.cli import discover_queries
from shelfwise.inventory.marts import Stock
from shelfwise.inventory.stale import idle_stock
from shelfwise.products import classes, rankings
from shelfwise.sales.marts import Sales
from shelfwise.sales.receipts import build_receipt_cube
from shelfwise.sources.tables import Sources
from shelfwise.suppliers import returns
from shelfwise.suppliers.attribution import attributed_sales
from shelfwise.suppliers.purchases import purchase_lines

SITE_COLUMNS = {"store", "exact", "canon", "wholesale", "kind", "in_keep"}
DIRECTORY_COLUMNS = {
    "counterparty",
    "entity",
    "usual_brand",
    "supplier",
    "anywhere",
    "sites",
}
EXPECTED_SCAN_COUNTS = {
    "sales_by_dimension": 2,
    "store_trend_cubes": 2,
    "dimension_month_trends": 2,
    "slice_kpis": 2,
    "cross_sell_shortlist": 2,
    "purchase_cover": 1,
    "supplier_month_views": 1,
}
REPORTS = {
    "sales lines": lambda sources: Sales(sources).lines,
    "abc classes": lambda sources: classes.abc(Sales(sources).by_product_and_shop()),
    "dead stock": lambda sources: Stock(sources).dead,
    "stale stock": idle_stock,
    "returns": returns.cube,
    "attributed sales": lambda sources: attributed_sales(
        Sales(sources), purchase_lines(sources), "entity"
    ),
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def sales(spark, sample_data):
    return Sales(Sources(spark, str(sample_data / "sf0.001")))


def find_receipt_scans(plan):
    return re.findall(
        r"receipt_lines\.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    )


def test_year_filter_is_pushed_down_and_unused_columns_are_pruned(sales, plan_of):
    ((pushed_filters, read_schema),) = find_receipt_scans(
        plan_of(sales.totals("store").select("store", "revenue"))
    )
    assert "GreaterThanOrEqual(transaction_datetime,2026-01-01" in pushed_filters
    assert "LessThan(transaction_datetime,2027-01-01" in pushed_filters
    assert not re.search("barcode|transaction_id|price_purchase|loaded_at", read_schema)


def test_ninety_day_filter_is_pushed_down(sales, plan_of):
    ((pushed_filters, _),) = find_receipt_scans(plan_of(Stock(sales.sources).positions))
    assert "GreaterThanOrEqual(transaction_datetime,2026-05" in pushed_filters


def test_product_totals_and_receipt_cube_each_scan_receipt_lines_once(sales, plan_of):
    assert len(find_receipt_scans(plan_of(sales.by_product_and_shop()))) == 1
    assert len(find_receipt_scans(plan_of(build_receipt_cube(sales.lines)))) == 1


@pytest.mark.parametrize("name, scans", EXPECTED_SCAN_COUNTS.items())
def test_report_scans_receipt_lines_expected_number_of_times(spark, sales, name, scans):
    """An accumulator counts rows read, so scans triggered by staging tables or collecting results are included."""
    lines_df = sales.sources.table("receipt_lines")
    rows_read = spark.sparkContext.accumulator(0)
    original_table = Sources.table

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_table(sources, table_name):
        return (
            lines_df.mapInArrow(count_rows, lines_df.schema)
            if table_name == "receipt_lines"
            else original_table(sources, table_name)
        )

    with mock.patch.object(Sources, "table", read_table):
        discover_queries()[name](spark, sales.sources.data_dir).collect()
    assert rows_read.value == scans * lines_df.count()


def test_sales_lines_join_small_lookups_without_shuffle(sales, plan_of):
    assert not re.search(r"\bExchange\b", plan_of(sales.lines))


def test_top_products_per_store_applies_partial_limit_before_shuffle(sales, plan_of):
    assert "row_number(), 30, Partial" in plan_of(
        rankings.top_products_per_store(sales.by_product_and_shop())
    )


@pytest.mark.parametrize("report", REPORTS)
def test_only_manually_maintained_lookups_are_broadcast_at_scale(
    awkward_spark, sample_data, plan_of, report
):
    plan = plan_of(
        REPORTS[report](Sources(awkward_spark, str(sample_data / "sf0.001")))
    )
    assert not re.search(
        "BroadcastNestedLoop|CartesianProduct|SinglePartition|EvalPython", plan
    )
    broadcast_inputs = " ".join(
        re.findall(r"BroadcastExchange\nInput \[\d+\]: (.*)", plan)
    )
    assert (
        set(re.findall(r"(\w+)#", broadcast_inputs)) <= SITE_COLUMNS | DIRECTORY_COLUMNS
    )
