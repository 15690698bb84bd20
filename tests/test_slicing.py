"""Tests for slice filters and pivots."""

from datetime import date

import pytest

from shelfwise.sales.marts import Sales, stored_sales
from shelfwise.sales.summaries import by_dimensions
from shelfwise.slicing import queries
from shelfwise.slicing.filters import Slice
from shelfwise.slicing.sliced import SlicedSales
from shelfwise.sources.tables import Sources
from shelfwise.sources.warehouse import Warehouse
from tests.results import collect_by_key, values
from tests.rows import listing, monthly_sales, purchase, sale


@pytest.fixture(scope="module")
def data_dir(tables):
    return tables(
        receipt_lines=[
            sale("Pale Lager", 10),
            sale("Nut", 30),
            sale("Nut", 20, store="South", receipt=2, at="2026-04-01"),
            sale("100% Oil", 240, store="Hall", receipt=3, at="2026-04-02"),
        ],
        assortment_matrix=[listing("Pale Lager", "Beer"), listing("Nut", "Snacks")],
    )


def test_slice_keeps_only_rows_matching_all_filters(spark, data_dir):
    slices = {
        "unfiltered": Slice(stores=[]),
        "two categories": Slice(categories=["Beer", "Snacks"]),
        "month and shop": Slice(months=[4], stores=["North", "South"]),
        "search": Slice(search="LAGER"),
        "literal search": Slice(search="0%"),
        "class A": Slice(abc_classes=["A"]),
        "nothing": Slice(stores=[None]),
    }
    kpis_df = queries.slice_kpis(spark, data_dir, slices=slices)
    assert collect_by_key(
        kpis_df, "slice", "revenue receipts average_receipt basis"
    ) == {
        "unfiltered": (300, 3, 30, "retail"),
        "two categories": (60, 2, 30, "retail"),
        "month and shop": (20, 1, 20, "retail"),
        "search": (10, 1, 10, "retail"),
        "literal search": (240, 1, 240, "wholesale"),
        "class A": (240, 1, 240, "wholesale"),
        "nothing": (0, 0, None, None),
    }


def test_each_dimension_sums_to_slice_total(spark, data_dir):
    breakdown_df = queries.slice_tables(
        spark, data_dir, slices={"listed": Slice(in_matrix=True)}
    )
    totals_df = (
        breakdown_df.groupBy("dimension")
        .sum("revenue", "share_pct")
        .toDF("dimension", "revenue", "share")
    )
    assert values(totals_df, "revenue share") == [(60, pytest.approx(100))] * 4


def test_sliced_sales_preserve_network_wide_labels(spark, tables):
    lines = [
        sale(barcode="minor", price=1),
        sale(barcode="major", price=9, store="South"),
        sale("Nut"),
    ]
    matrix = [listing("minor", "Minor"), listing("major", "Major")]
    sources = Sources(spark, tables(receipt_lines=lines, assortment_matrix=matrix))
    for all_sales in (Sales(sources), stored_sales(sources, Warehouse(spark))):
        north_sales = SlicedSales(
            all_sales, Slice(stores=["North"], categories=["Major"])
        )
        categories_df = by_dimensions(north_sales).filter("dimension = 'category'")
        assert values(categories_df, "member revenue share_pct receipts") == [
            ("Major", 1, 100, 1)
        ]


def test_sales_and_purchase_pivots_apply_slice_filters(spark, data_dir, tables):
    sales_df = queries.month_pivot(
        spark, data_dir, selection=Slice(abc_classes=["C"], search="nut")
    )
    assert collect_by_key(
        sales_df.filter("dimension = 'store'"), "member", "m03 m04"
    ) == {"North": (30, 0), "South": (0, 20)}
    purchases_dir = tables(
        purchase_lines=[purchase(amount_retail=130), purchase(store="Depot")]
    )
    purchases_df = queries.purchase_month_pivot(
        spark, purchases_dir, selection=Slice(stores=["North"])
    )
    assert set(values(purchases_df, "m02 share_pct markup_pct")) == {(100, 100, 30)}


def test_control_totals_exclude_sales_after_period_end(spark, data_dir):
    default_totals_df = queries.slice_control_totals(spark, data_dir)
    selected_filters = set(
        values(default_totals_df, "store supplier category period_end")
    )
    assert selected_filters == {("Hall", "Brand", "Snacks", date(2026, 4, 1))}
    assert collect_by_key(
        default_totals_df.filter("revenue > 0"), "control", "revenue"
    ) == {
        "network": 60,
        "supplier": 60,
        "category_supplier": 50,
    }
    march_totals_df = queries.slice_control_totals(
        spark, data_dir, period_end=date(2026, 3, 31)
    )
    assert collect_by_key(march_totals_df, "control", "revenue")["network"] == 40


def test_filter_options_cascade_from_selected_member(spark, data_dir):
    options = collect_by_key(
        queries.filter_options(spark, data_dir),
        "chosen_member option_dimension",
        "options",
    )
    assert (options["Snacks", "store"], options["South", "category"]) == (
        ["North", "South"],
        ["Snacks"],
    )


def test_pivot_trend_excludes_incomplete_month(spark, tables):
    revenues = {
        "up": [10, 10, 12, 0],
        "flat": [10, 10, 11, 99],
        "down": [10, 10, 8, 99],
        "new": [0, 0, 50, 50],
    }
    lines = [line for name in revenues for line in monthly_sales(name, revenues[name])]
    products_df = queries.month_pivot(spark, tables(receipt_lines=lines)).filter(
        "dimension = 'product'"
    )
    assert collect_by_key(products_df, "member", "m03 m12 total trend") == {
        "up": (12, 0, 32, "up"),
        "flat": (11, 0, 130, "flat"),
        "down": (8, 0, 127, "down"),
        "new": (50, 0, 100, "flat"),
    }


def test_cross_pivot_supports_arbitrary_dimension_pairs(spark, data_dir):
    store_columns = {"North": "north", "South": "south"}
    pivot_df = queries.cross_pivot(
        spark,
        data_dir,
        row_dimension="product_name",
        column_dimension="store",
        columns=store_columns,
    )
    assert collect_by_key(pivot_df, "product_name", "north south total") == {
        "Pale Lager": (10, 0, 10),
        "Nut": (30, 20, 50),
    }
