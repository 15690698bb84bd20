"""Summary reports checked against hand-computed values, covering nulls, ties, duplicates and cutoff boundaries."""

from datetime import date

import pytest

from shelfwise.inventory import queries as inventory
from shelfwise.plans.queries import sales_report_job
from shelfwise.sales import queries as sales
from shelfwise.suppliers import queries as suppliers
from tests.results import collect_by_key, values
from tests.rows import booked, firm, listing, purchase, sale, stock, writeoff


def test_trend_cubes_recompute_distinct_counts_for_yearly_totals(spark, tables):
    lines = [
        sale(),
        sale(),
        sale(at="2026-04-01"),
        sale("Cola", 5, at="2026-04-01", receipt=2, cost=None),
    ]
    lines += [sale("Cola", 7, store="South", receipt=3, cost=None, barcode=None)]
    data_dir = tables(
        receipt_lines=lines, assortment_matrix=[listing("Tea"), listing("Cola")]
    )
    cubes = sales.store_trend_cubes(spark, data_dir).filter("dimension = 'category'")
    assert collect_by_key(cubes, "store mo", "revenue profit receipts skus") == {
        ("North", 3): (20, 8, 1, 1),
        ("North", 4): (15, 4, 2, 2),
        ("North", None): (35, 12, 2, 2),
        ("South", 3): (7, 0, 1, 0),
        ("South", None): (7, 0, 1, 0),
    }


def test_sales_summary_excludes_unnamed_products_depots_and_other_years(spark, tables):
    lines = [
        sale(),
        sale(store="Old North"),
        sale("Oil", 40, -1, at="2026-01-02", receipt=2, store="Hall", cost=None),
    ]
    lines += [sale("Oil", 100, at="2026-01-02 09:00", receipt=3, barcode=None, cost=92)]
    excluded = [
        sale(None, receipt=4),
        sale(store="Depot", receipt=5),
        sale(at="2025-12-31 23:59", receipt=6),
    ]
    summary = sales_report_job(
        spark,
        tables(receipt_lines=lines + excluded, assortment_matrix=[listing("Tea")] * 2),
    )
    assert values(summary, "period_start period_end days") == [
        (date(2026, 1, 2), date(2026, 3, 10), 2)
    ]
    assert values(summary, "revenue profit quantity margin_pct off_matrix_revenue") == [
        (80, 16, 2, 20, 60)
    ]
    assert values(summary, "receipts skus categories suppliers stores") == [
        (3, 2, 2, 2, 2)
    ]


def test_month_comparison_has_no_base_month_for_january(spark, tables):
    months = sales.month_comparison(
        spark, tables(receipt_lines=[sale(at="2026-01-31")])
    )
    assert set(values(months, "mo base_mo direction")) == {(1, None, None)}


def test_discounts_are_allocated_by_signed_revenue_or_left_unallocated(spark, tables):
    lines = [sale(price=30), sale("Nut", 10, -1), sale(price=50, receipt=2)]
    lines += [sale(price=4, receipt=3), sale("Nut", 4, -1, receipt=3)]
    ledger = [
        booked("sale", 0, number=number, discount=value)
        for number, value in [(1, 1), (1, 1), (3, 5), (9, 70)]
    ]
    ledger += [
        booked("sale", 0, number=1),
        booked("purchase", 0, number=2, discount=99),
    ]
    matrix = [listing("Tea"), listing("Nut", "Nuts")]
    data_dir = tables(
        receipt_lines=lines, control_docs=ledger, assortment_matrix=matrix
    )
    net_sales = sales.sales_net_of_discounts(spark, data_dir)
    assert collect_by_key(
        net_sales, "category", "revenue covered_revenue discount net_revenue"
    ) == {
        "Drinks": (84, 34, 3, 81),
        "Nuts": (-14, -14, -1, -13),
        None: (0, 0, 75, -75),
    }


def test_dead_stock_summary_counts_positions_and_distinct_barcodes(spark, tables):
    rows = [
        stock("Nut", 1),
        stock("Nut", 1),
        stock("Nut", 3, store="South"),
        stock("Oil", cost=None),
        stock("Tea"),
    ]
    data_dir = tables(
        stock_snapshots=rows,
        receipt_lines=[sale()],
        assortment_matrix=[listing("Nut", "Snacks")],
    )
    assert collect_by_key(
        inventory.dead_stock_summary(spark, data_dir),
        "member",
        "positions barcodes value",
    ) == {
        "all": (3, 2, 50),
        "North": (2, 2, 20),
        "South": (1, 1, 30),
        "Snacks": (2, 1, 50),
        "Brand": (2, 1, 50),
        "Other (not in matrix)": (1, 1, 0),
        "(not in matrix)": (1, 1, 0),
    }


def test_technical_goods_are_aggregated_by_first_matching_rule(spark, tables):
    rows = [
        stock("Paper cup bag", 1),
        stock("TAPE", 2),
        stock("TAPE", 2),
        stock("Paper cup", 8, cost=None),
    ]
    rows += [
        stock("Malt bag", 16),
        stock("Tea", 32, product_name=None),
        stock("TAPE", 64, store="Depot"),
    ]
    data_dir = tables(
        stock_snapshots=rows,
        purchase_lines=[purchase("Malt bag", supplier="BrewMat Ltd")],
    )
    assert collect_by_key(
        inventory.technical_goods(spark, data_dir), "store rule", "positions value"
    ) == {
        ("North", "consumable"): (2, 50),
        ("North", "machine"): (1, 0),
        ("North", "supplier"): (1, 160),
        ("North", "none"): (1, 320),
        ("Depot", "consumable"): (1, 640),
    }


def test_top_writeoffs_break_ties_at_cutoff_by_name_with_nulls_last(spark, tables):
    amounts = {f"big {number}": 100 + number for number in range(24)} | {
        None: 9,
        "b": 9,
        "a": 4.5,
        "0": None,
    }
    lines = [
        writeoff(amount) | {"product_name": name}
        for name, amount in [*amounts.items(), ("a", 4.5)]
    ]
    excluded = [writeoff(999, book="kitchen"), writeoff(999, on="2025-12-31")]
    top_products = inventory.writeoff_top_products(
        spark, tables(writeoff_lines=lines + excluded)
    )
    ranked = values(top_products, "rank product_name amount")
    assert (ranked[0], ranked[-1]) == ((1, "big 23", 123), (25, "a", 9))


@pytest.fixture(scope="module")
def renamed_firm(tables):
    purchases = [
        ("Tea", 10, "Old"),
        ("Tea", 10, "Old"),
        ("Tea", 60, "New"),
        (None, 5, "Old"),
        ("Oil", None, None),
    ]
    return tables(
        purchase_lines=[purchase(*line) for line in purchases],
        receipt_lines=[sale(price=100), sale("Nut", 7)],
        assortment_matrix=[listing("Tea")],
        supplier_directory=[
            firm("Old", "Brand", renamed_to="New", rename_confirmed=True)
        ]
        * 2,
    )


def test_supplier_bridge_sums_duplicates_and_does_not_count_null_barcodes(
    spark, renamed_firm
):
    assert values(
        suppliers.supplier_bridge(spark, renamed_firm),
        "counterparty entity supplier amount skus",
    ) == [
        (None, None, "(not in matrix)", None, 1),
        ("New", "New", "Brand", 60, 1),
        ("Old", "New", "Brand", 25, 1),
    ]


def test_supplier_views_allocate_monthly_sales_by_yearly_purchase_share(
    spark, renamed_firm
):
    views = suppliers.supplier_month_views(spark, renamed_firm).filter(
        "purchases + revenue > 0"
    )
    assert collect_by_key(views, "dimension member mo", "purchases revenue") == {
        ("supplier", "Brand", 2): (85, 0),
        ("supplier", "Brand", 3): (0, 100),
        ("supplier", "(not in matrix)", 3): (0, 7),
        ("counterparty", "Old", 2): (25, 0),
        ("counterparty", "Old", 3): (0, 25),
        ("counterparty", "New", 2): (60, 0),
        ("counterparty", "New", 3): (0, 75),
        ("counterparty", "(no purchase in year)", 3): (0, 7),
        ("entity", "New", 2): (85, 0),
        ("entity", "New", 3): (0, 100),
        ("entity", "(no purchase in year)", 3): (0, 7),
    }
