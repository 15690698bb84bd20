"""Tests for sales marts and summaries, using inputs small enough to verify by hand."""

from datetime import date

import pytest

from shelfwise.functions.goods import NO_BRAND, NO_CATEGORY
from shelfwise.sales import queries
from shelfwise.sales.marts import Sales, month_mart_sales, stored_sales
from shelfwise.sales.period import Period
from shelfwise.slicing.filters import Slice
from shelfwise.sources.tables import Sources
from shelfwise.sources.warehouse import Warehouse
from tests.results import collect_by_key, values
from tests.rows import listing, sale


def test_line_mart_keeps_only_named_products_in_reporting_year_at_listed_stores(
    spark, tables
):
    included = [
        sale(store="Old North", at="2026-01-04 08:30"),
        sale(quantity=-2, cost=None, store="Hall", receipt=2),
    ]
    excluded = [
        sale(store=" North"),
        sale(store="Depot"),
        sale(product_name=None),
        sale(at="2025-12-31 23:59"),
    ]
    lines_df = queries.sales_line_mart(spark, tables(receipt_lines=included + excluded))
    assert values(lines_df, "store wholesale sale_date dow hr revenue profit") == [
        ("Hall", True, date(2026, 3, 10), 3, 12, -20, None),
        ("North", False, date(2026, 1, 4), 1, 8, 10, 4),
    ]


def test_product_labels_come_from_best_selling_listed_barcodes(either_spark, tables):
    units_sold = {
        "Recoded": {"a1": 1, "unlisted": 100},
        "Refunded": {"b1": -5, "unlisted": 100},
        "Pooled": {"a1": 5, "b1": 3, "b2": 3},
        "Tied": {"b1": 2, "a1": 2},
        "Unlisted": {"unlisted": 1, None: 1},
        " Deli soup": {"b1": 1},
    }
    data_dir = tables(
        receipt_lines=[
            sale(name, 1, units, barcode=code)
            for name in units_sold
            for code, units in units_sold[name].items()
        ],
        assortment_matrix=[
            listing("a1", "A", "Ace"),
            listing("b1", "B", "Bee"),
            listing("b2", "B", "Bee"),
        ],
    )
    labels_df = Sales(Sources(either_spark, data_dir)).lines.select(
        "product_name", "category", "supplier", "in_matrix"
    )
    assert collect_by_key(
        labels_df.distinct(), "product_name", "category supplier in_matrix"
    ) == {
        "Recoded": ("A", "Ace", True),
        "Refunded": ("B", "Bee", True),
        "Pooled": ("B", "Bee", True),
        "Tied": ("A", "Ace", True),
        "Unlisted": (NO_CATEGORY, NO_BRAND, False),
        " Deli soup": ("Deli", "Bee", True),
    }


def test_duplicate_matrix_barcodes_do_not_cause_join_fanout(spark, tables):
    matrix = [
        listing("Tea", "B", None),
        listing("Tea", None, "Y"),
        listing("Tea", "A", "Z"),
    ]
    monthly_df = queries.sales_month_mart(
        spark, tables(receipt_lines=[sale(), sale()], assortment_matrix=matrix)
    )
    assert values(monthly_df, "category supplier revenue") == [("A", "Y", 20)]


def test_totals_and_receipt_counts_match_between_source_tables_and_marts(
    spark, tables, output_dir
):
    lines = [
        sale(barcode="a", price=9),
        sale(barcode="b", price=5, store="South", receipt=2),
    ]
    lines += [sale(barcode="b", price=5, store="East", at="2026-04-01", receipt=3)]
    sources = Sources(
        spark,
        tables(
            receipt_lines=lines,
            assortment_matrix=[listing("a", "A"), listing("b", "B")],
        ),
    )
    month_mart = Warehouse(spark)
    all_marts = Warehouse(spark, output_dir)
    for sales in (
        Sales(sources),
        month_mart_sales(sources, month_mart),
        stored_sales(sources, all_marts),
    ):
        totals_df = sales.totals("category", "store")
        assert values(totals_df, "category store revenue") == [
            ("B", "East", 5),
            ("B", "North", 9),
            ("B", "South", 5),
        ]
        receipts_df = sales.receipts(
            {"in the cube": ("category",), "not in it": ("dow",)}
        )
        assert values(receipts_df, "grain receipts") == [
            ("in the cube", 3),
            ("not in it", 1),
            ("not in it", 2),
        ]
        assert sales.period == Period(frozenset({date(2026, 3, 10), date(2026, 4, 1)}))


def test_receipt_cube_counts_distinct_receipts_at_each_grain(spark, tables):
    lines = [
        sale("Tea"),
        sale("Tea"),
        sale("Deli soup"),
        sale("Deli soup", receipt=2, store="Hall"),
    ]
    cube_df = queries.receipt_count_cube(
        spark, tables(receipt_lines=lines, assortment_matrix=[listing("Tea")])
    )
    assert len(set(values(cube_df, "grain"))) == 13
    assert values(cube_df.filter("grain = 'total'"), "receipts revenue") == [(2, 40)]
    assert collect_by_key(
        cube_df.filter("grain = 'category'"), "category", "receipts"
    ) == {"Drinks": 1, "Deli": 2}
    assert collect_by_key(
        cube_df.filter("grain = 'kitchen'"), "kitchen", "receipts revenue"
    ) == {True: (1, 10), False: (2, 30)}


def test_dimension_summaries_ignore_null_costs_and_barcodes(spark, tables):
    lines = [
        sale(price=30, cost=15),
        sale("Nut", barcode=None, cost=None, store="South", receipt=2),
    ]
    stores_df = queries.sales_by_dimension(spark, tables(receipt_lines=lines)).filter(
        "dimension = 'store'"
    )
    assert collect_by_key(stores_df, "member", "profit margin_pct share_pct skus") == {
        "North": (15, 50, 75, 1),
        "South": (None, None, 25, 0),
    }


@pytest.mark.parametrize(
    ("last_day", "complete"), [(date(2028, 2, 28), [1]), (date(2028, 2, 29), [1, 2])]
)
def test_month_is_complete_when_last_day_has_sales(last_day, complete):
    assert Period(frozenset({date(2028, 1, 5), last_day})).complete_months == complete


def test_trends_compare_with_previous_calendar_month(spark, tables):
    revenue_by_month = {1: 100, 2: 102, 3: 51, 5: -10, 6: 10}
    lines = [
        sale(price=1, quantity=units, at=f"2026-{month:02}-15")
        for month, units in revenue_by_month.items()
    ]
    trends_df = queries.dimension_month_trends(
        spark, tables(receipt_lines=lines)
    ).filter("dimension = 'network'")
    assert collect_by_key(trends_df, "mo", "change_pct direction partial") == {
        1: (None, None, False),
        2: (2, "flat", False),
        3: (-50, "down", False),
        5: (None, None, False),
        6: (200, "up", True),
    }


def test_month_comparison_supports_non_consecutive_months(spark, tables):
    lines = [
        sale(at="2026-01-05"),
        sale(at="2026-01-05", store="South"),
        sale(price=15, at="2026-04-05"),
    ]
    comparison_df = queries.month_comparison(
        spark, tables(receipt_lines=lines), month=4, base_month=1
    )
    assert collect_by_key(
        comparison_df.filter("dimension = 'store'"), "member", "change_pct"
    ) == {"North": 50, "South": -100}


def test_heatmap_flags_one_peak_per_store_and_aggregates_selected_stores(spark, tables):
    lines = [
        sale(at="2026-03-09 09:00"),
        sale(at="2026-03-08 18:00"),
        sale(at="2026-03-09 09:59", store="South"),
    ]
    lines += [sale(price=99, store="East")]
    heatmap_df = queries.weekday_hour_heatmap(
        spark, tables(receipt_lines=lines), selection=Slice(stores=["North", "South"])
    )
    peaks = collect_by_key(heatmap_df.filter("peak"), "store", "dow hr receipts")
    assert peaks == {"North": (1, 18, 1), "South": (2, 9, 1), None: (2, 9, 2)}


def test_leaderboard_bands_include_their_lower_bounds(spark, tables):
    lines = [sale(price=100, cost=77), sale(price=870, cost=869, store="South")]
    lines += [sale(price=30, cost=None, store="East")]
    stores_df = queries.revenue_leaderboards(spark, tables(receipt_lines=lines)).filter(
        "dimension = 'store'"
    )
    assert collect_by_key(stores_df, "rank", "member margin_band share_band") == {
        1: ("South", "bad", "high"),
        2: ("North", "high", "high"),
        3: ("East", "bad", "mid"),
    }


def test_year_over_year_uses_same_cutoff_day_for_prior_year(spark, tables):
    days = [
        "2025-02-01",
        "2025-03-10 23:00",
        "2025-03-11",
        "2025-04-01",
        "2026-03-01",
        "2026-03-10 08:00",
    ]
    monthly_df = queries.year_over_year(
        spark, tables(receipt_lines=[sale(at=day) for day in days])
    )
    network_totals = collect_by_key(
        monthly_df.filter("store IS NULL"), "mo", "revenue prior_revenue change_pct"
    )
    assert network_totals == {2: (0, 10, -100), 3: (20, 10, 100)}


def test_kitchen_report_covers_retail_deli_and_bakery_with_separate_abc_classes(
    spark, tables
):
    lines = [
        sale("Deli soup", 80),
        sale("Bakery bun", 20),
        sale("Hot-Dog", 500),
        sale("Deli soup", 500, store="Hall"),
    ]
    report_df = queries.kitchen_report(spark, tables(receipt_lines=lines))
    assert values(
        report_df.filter("section = 'total'"), "revenue receipts skus abc"
    ) == [(100, 1, 2, None)]
    assert collect_by_key(
        report_df.filter("section = 'product'"), "product_name", "abc"
    ) == {"Deli soup": "A", "Bakery bun": "C"}


def test_focus_group_report_supports_custom_overlapping_groups(spark, tables):
    data_dir = tables(
        receipt_lines=[sale("Tea", 10), sale("Nut", 30, at="2026-03-10 21:00")]
    )
    report_df = queries.focus_group_report(
        spark, data_dir, groups={"late": "hr >= 20", "north": "store = 'North'"}
    )
    assert collect_by_key(
        report_df.filter("section = 'total'"), "focus_group", "revenue"
    ) == {"late": 30, "north": 40}
