"""Tests for product classification, ranking and entity resolution."""

import pytest

from shelfwise.products import queries
from tests.results import collect_by_key, values
from tests.rows import listing, monthly_sales, purchase, sale, stock


def sold(revenues):
    """Return one receipt line per product with the given revenue."""
    return [sale(name, 1, revenue) for name, revenue in revenues.items()]


@pytest.mark.parametrize(
    ("revenues", "classes"),
    [
        pytest.param({"a": 80, "b": 15, "c": 5}, "ABC", id="bounds are included"),
        pytest.param(
            {"a": 81, "b": 19},
            "BC",
            id="the product that crosses a bound is outside it",
        ),
        pytest.param(
            {"a": 70, "b": 10, "c": 10, "d": 6, "e": 4},
            "ABBCC",
            id="ties share a class",
        ),
        pytest.param({"a": 5, "b": -5}, "CC", id="a zero total leaves only class C"),
    ],
)
def test_abc_classes(spark, tables, revenues, classes):
    products_df = queries.product_abc(spark, tables(receipt_lines=sold(revenues)))
    assert collect_by_key(products_df, "product_name", "abc") == dict(
        zip(revenues, classes)
    )


def test_xyz_classes_use_complete_months_with_sales(spark, tables):
    revenues = {
        "steady": [10, 10, 10, None, None, 999],
        "on the bound": [6, 14, 6, 14],
        "varying": [4, 16, 4, 16],
        "erratic": [1, 1, 1, 100],
        "rare": [10, 10],
        "netted out": [5, -5, 0],
        "new": [None] * 5 + [10],
    }
    lines = [line for name in revenues for line in monthly_sales(name, revenues[name])]
    products_df = queries.product_xyz(spark, tables(receipt_lines=lines))
    assert collect_by_key(products_df, "product_name", "xyz") == dict(
        zip(revenues, "XXYZZZ-")
    )


def test_abc_xyz_summary_includes_subtotal_per_abc_class(spark, tables):
    lines = (
        monthly_sales("a", [25, 25])
        + monthly_sales("b", [None, 30])
        + monthly_sales("c", [20])
    )
    summary_df = queries.abc_xyz_summary(spark, tables(receipt_lines=lines)).filter(
        "abc = 'A'"
    )
    assert collect_by_key(summary_df, "xyz", "products share_pct") == {
        "X": (1, 50),
        "-": (1, 30),
        "all": (2, 80),
    }


def test_pareto_curve_downsamples_ranks_and_gives_ties_equal_cumulative_share(
    either_spark, tables
):
    revenues = {"leader": 400} | {f"tied {i}": 1 for i in range(400)}
    curve_df = queries.pareto_curve(either_spark, tables(receipt_lines=sold(revenues)))
    assert collect_by_key(curve_df, "rank", "cum_pct products") == {
        1: (50, 401)
    } | dict.fromkeys(range(3, 401, 3), (100, 401))


def test_store_abc_class_can_differ_from_network_class(spark, tables):
    lines = [
        sale("Tea", 1000),
        sale("Tea", 2, store="South"),
        sale("Nut", 8, store="South"),
    ]
    classes_df = queries.abc_within_slices(spark, tables(receipt_lines=lines)).filter(
        "member = 'South'"
    )
    assert collect_by_key(classes_df, "product_name", "abc network_abc") == {
        "Nut": ("A", "C"),
        "Tea": ("C", "C"),
    }


def test_store_top_products_returns_top_thirty_with_ties_broken_by_name(spark, tables):
    names = [f"product {i:02}" for i in range(32)]
    top_products_df = queries.store_top_products(
        spark, tables(receipt_lines=sold(dict.fromkeys(names, 1) | {"z": 2}))
    )
    assert collect_by_key(top_products_df, "rank", "product_name") == dict(
        enumerate(["z", *names[:29]], 1)
    )


def test_purchased_products_with_null_amount_rank_last(spark, tables):
    purchases = [
        purchase("Air", None),
        purchase("Nut", -1),
        purchase("Tea", 5),
        purchase(None, 9),
    ]
    monthly_df = queries.top_product_months(spark, tables(purchase_lines=purchases))
    assert collect_by_key(monthly_df, "product_name", "rank amount") == {
        "Tea": (1, 5),
        "Nut": (2, -1),
        "Air": (3, None),
    }


def test_cube_coverage_reports_unpublished_revenue(spark, tables):
    lines = [sale("Tea", 90), sale("Nut", 10), sale("Nut", 5, store="South")]
    coverage_df = queries.product_cube_coverage(
        spark, tables(receipt_lines=lines), published=1
    )
    assert collect_by_key(coverage_df, "store", "unpublished_revenue covered_pct") == {
        "North": (10, 90),
        "South": (5, 0),
    }


def test_loss_making_products_use_total_profit_across_stores(spark, tables):
    lines = [
        sale("Tea", 1),
        sale("Tea", 7, store="South"),
        sale("Nut", 5),
        sale("Nut", 7),
        sale("Air", cost=None),
    ]
    products_df = queries.loss_making_products(spark, tables(receipt_lines=lines))
    assert values(products_df, "product_name profit stores losing_stores") == [
        ("Tea", -4, 2, 1)
    ]


def test_product_card_compares_last_two_months_with_sales(spark, tables):
    lines = [*monthly_sales("Tea", [10]), sale("Tea", 15, store="South")]
    cards_df = queries.product_cards(
        spark, tables(receipt_lines=lines, stock_snapshots=[stock(store="East")])
    )
    assert values(cards_df, "last_mo change_pct top_stores dead_value dead_stores") == [
        (3, 50, ["South", "North"], 50, 1)
    ]


def test_attribution_conflicts_report_reassigned_revenue(spark, tables):
    lines = [
        sale(price=10),
        sale(price=3, barcode="new"),
        sale(price=4, barcode=None),
        sale("Nut"),
    ]
    conflicts_df = queries.attribution_conflicts(
        spark, tables(receipt_lines=lines, assortment_matrix=[listing("Tea")])
    )
    assert values(
        conflicts_df, "product_name variants barcodes category moved_revenue"
    ) == [("Tea", 2, 2, "Drinks", 7)]


def test_barcodes_are_grouped_transitively_by_non_blank_names(spark, tables):
    pairs = [
        ("3", "Tea"),
        ("2", "Tea"),
        ("2", "Chai"),
        ("1", "Chai"),
        ("1", " "),
        ("8", " "),
        ("9", None),
    ]
    lines = [sale(name, barcode=barcode) for barcode, name in pairs]
    groups_df = queries.product_code_groups(spark, tables(receipt_lines=lines))
    expected = dict.fromkeys("123", ("1", 3, 2, 50)) | {
        "8": ("8", 1, 0, 10),
        "9": ("9", 1, 0, 10),
    }
    assert (
        collect_by_key(
            groups_df,
            "barcode",
            "lead_barcode group_barcodes group_names group_revenue",
        )
        == expected
    )
