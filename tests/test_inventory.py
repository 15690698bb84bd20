"""Tests for stock positions, dead and stale stock, shortages, turnover and write-offs."""

from datetime import date

import pytest

from shelfwise.inventory import queries
from shelfwise.inventory.marts import Stock
from shelfwise.inventory.stale import idle_stock
from shelfwise.sources.tables import Sources
from shelfwise.thresholds import Thresholds
from tests.results import collect_by_key, get_shuffle_columns, values
from tests.rows import listing, purchase, sale, stock, turnover, writeoff


def test_90_day_window_ends_at_latest_sale_across_all_sites(spark, tables):
    lines = [
        sale(at="2026-04-01 12:00", store="Depot"),
        sale(at="2026-01-01 12:00"),
        sale(at="2026-01-01 11:59"),
    ]
    positions = queries.stock_position_mart(spark, tables(receipt_lines=lines))
    assert values(positions, "store sold90 stock unit_cost") == [("North", 1, 0, None)]


def test_renamed_store_has_single_position_costed_from_positive_stock(spark, tables):
    rows = [
        stock(quantity=5, cost=10),
        stock(quantity=2, cost=None, store="Old North"),
        stock(quantity=-3, cost=99),
    ]
    positions = queries.stock_position_mart(
        spark, tables(stock_snapshots=[*rows, stock(on="2026-02-28")])
    )
    assert values(positions, "store stock stock_positive unit_cost") == [
        ("North", 4, 7, 10)
    ]


def test_dead_stock_requires_exactly_zero_net_sales(spark, tables):
    lines = [
        sale("Sold"),
        sale("Cancelled"),
        sale("Cancelled", quantity=-1),
        sale("Refunded", quantity=-1),
    ]
    stock_rows = [
        stock("Sold"),
        stock("Cancelled"),
        stock("Refunded"),
        stock("Costless", cost=None),
        stock("Empty", 0),
    ]
    dead_stock = queries.dead_stock_items(
        spark, tables(receipt_lines=lines, stock_snapshots=stock_rows)
    )
    assert collect_by_key(dead_stock, "barcode", "value") == {
        "Cancelled": 50,
        "Costless": 0,
    }


def test_uncategorized_dead_stock_is_grouped_by_barcode(spark, tables):
    stock_rows = [
        stock("Tea"),
        stock("Nut"),
        stock("Nut", store="Hall"),
        stock("Blank"),
    ]
    data_dir = tables(
        stock_snapshots=stock_rows,
        assortment_matrix=[listing("Tea"), listing("Blank", category=None)],
    )
    off_matrix = queries.off_matrix_dead_stock(spark, data_dir)
    assert collect_by_key(off_matrix, "barcode", "stores value") == {
        "Nut": (2, 100),
        "Blank": (1, 50),
    }


def test_dead_stock_age_uses_first_store_delivery_with_chain_fallback(spark, tables):
    purchases = [
        purchase(at="2025-12-31", store="Depot"),
        purchase(at="2026-01-01", store="\tOld North"),
    ]
    purchases += [purchase("Nut", at="2026-04-01"), purchase("Nut", quantity=0)]
    stock_rows = [stock(), stock(store="South"), stock("Nut")]
    ages = queries.dead_stock_delivery_age(
        spark, tables(stock_snapshots=stock_rows, purchase_lines=purchases)
    )
    assert collect_by_key(ages, "basis", "age_days fresh") == {
        "shop": (89, True),
        "chain": (90, False),
        "none": (None, False),
    }


def test_shortages_count_only_other_retail_stores_as_donors(spark, tables):
    lines = [
        sale(quantity=31),
        sale("Nut", quantity=29),
        sale("Bulk", quantity=99, store="Hall"),
    ]
    units_by_store = {"South": 3, "East": 2, "West": -7, "Hall": 50}
    stock_rows = [
        stock(quantity=units, store=store) for store, units in units_by_store.items()
    ]
    data_dir = tables(receipt_lines=lines, stock_snapshots=stock_rows)
    shortages = queries.shortage_list(spark, data_dir)
    assert values(shortages, "barcode month_need donor_stores network_stock") == [
        ("Tea", 11, 1, 5)
    ]
    custom_shortages = queries.shortage_list(
        spark, data_dir, Thresholds(shortage_min_sold=29, elsewhere_min_stock=2)
    )
    assert collect_by_key(custom_shortages, "barcode", "donor_stores") == {
        "Tea": 2,
        "Nut": 0,
    }


def test_lost_sales_use_yearly_average_price_for_piece_goods(spark, tables):
    lines = [
        sale("Tea", 10, 30),
        sale("Tea", 20, 10, store="Hall"),
        sale("Old", 5, 30, at="2025-12-31"),
    ]
    data_dir = tables(
        receipt_lines=[*lines, sale("Bag", 1, 30)],
        assortment_matrix=[listing("Bag", "Packaging")],
    )
    losses = collect_by_key(
        queries.lost_sales(spark, data_dir),
        "barcode",
        "priced unit_price lost_revenue lost_profit",
    )
    assert losses == {"Tea": (True, 12.5, 125, 65), "Old": (False, None, 0, 0)}


def test_assortment_gaps_are_ranked_by_median_revenue_of_selling_stores(
    either_spark, tables
):
    lines = [
        sale("Tea", 1),
        sale("Tea", 2, store="South"),
        sale("Tea", 90, store="East"),
    ]
    lines += [
        sale("Nut", 2),
        sale("Nut", 5, store="South"),
        sale("Nut", 5, -1, store="West"),
        sale("Rare"),
    ]
    gaps = queries.assortment_gaps(
        either_spark, tables(receipt_lines=lines), min_stores=2
    )
    assert values(gaps, "store rank product_name median_revenue") == [
        ("East", 1, "Nut", 3.5),
        ("West", 1, "Nut", 3.5),
        ("West", 2, "Tea", 2),
    ]


def test_stale_stock_uses_one_year_lookback_from_snapshot_date(spark, tables):
    last_sales = {
        "Busy": "2026-03-29",
        "Idle": "2026-03-28",
        "Old": "2025-03-31",
        "Older": "2025-03-30",
    }
    lines = [sale(name, at=day, store="Depot ") for name, day in last_sales.items()]
    lines += [sale("Idle", at="2026-04-01", store="Depot")]
    sources = Sources(
        spark,
        tables(
            receipt_lines=lines,
            stock_snapshots=[stock(n, store="Depot") for n in last_sales],
        ),
    )
    assert collect_by_key(idle_stock(sources), "barcode", "idle_days") == {
        "Idle": 3,
        "Old": 365,
        "Older": 999,
    }
    assert collect_by_key(
        idle_stock(sources, window_months=1, min_days=4), "barcode", "idle_days"
    ) == {"Old": 999, "Older": 999}


def test_stale_stock_resolves_column_aliases_and_latest_non_blank_supplier(
    spark, tables
):
    deliveries = {
        "Zed": "2026-02-01 18:00",
        "Brewmat": "2026-02-01 09:00",
        "Ace": "2026-01-01",
        " ": "2026-03-01",
    }
    purchases = [
        purchase(supplier=supplier, at=ts) for supplier, ts in deliveries.items()
    ]
    sources = Sources(
        spark, tables(stock_snapshots=[stock(), stock("Nut")], purchase_lines=purchases)
    )
    column_aliases = {"supplier": "Vendor", "incoming_datetime": "doc_date"}
    renamed = sources.table("purchase_lines").withColumnsRenamed(column_aliases)
    stale_stock = idle_stock(sources.with_table("purchase_lines", renamed))
    assert collect_by_key(
        stale_stock, "barcode", "supplier last_delivery technical"
    ) == {
        "Tea": ("Brewmat", date(2026, 2, 1), True),
        "Nut": ("(no supplier)", None, False),
    }


@pytest.fixture(scope="module")
def two_months(tables):
    """Create tables where North has three sales days over two months, each month with average stock 100, COGS 150."""
    lines = [
        sale(price=106, at=day, receipt=n)
        for n, day in enumerate(["2026-01-05", "2026-01-06", "2026-02-05"])
    ]
    return tables(
        receipt_lines=[*lines, sale(store="South", at="2026-02-05")],
        turnover_months=[
            turnover(1, 150, 80, 120),
            turnover(2, 150, 120, 80),
            turnover(2, None, 500, None),
        ],
        stock_snapshots=[stock("Nut"), stock("Nut", store="East")],
        writeoff_lines=[writeoff(7)],
    )


def test_turnover_covers_full_period(spark, two_months):
    turns = queries.stock_turnover(spark, two_months).filter("dimension = 'store'")
    assert values(turns, "stock_sum monthly_rate period_turns shelf_days") == [
        (200, 1.5, 3, 1)
    ]


def test_gmroi_is_null_without_stock(spark, two_months):
    stores = queries.gmroi(spark, two_months).filter("dimension = 'store'")
    assert collect_by_key(stores, "member", "average_stock gmroi") == {
        "North": (100, 3),
        "South": (None, None),
    }


def test_scorecard_has_one_row_per_store_with_sales(spark, two_months):
    scorecard = queries.store_scorecard(spark, two_months)
    assert collect_by_key(
        scorecard, "store", "average_receipt shelf_days gmroi dead_value writeoffs"
    ) == {
        "North": (106, 1, 3, 50, 7),
        "South": (10, None, None, 0, 0),
    }


def test_stock_history_zero_fills_site_missing_from_snapshot(spark, tables):
    stock_rows = [
        stock(on="2026-01-31"),
        stock(on="2026-02-28", store="South"),
        stock(on="2026-03-31"),
    ]
    history = queries.stock_value_history(
        spark, tables(stock_snapshots=stock_rows)
    ).filter("store = 'North'")
    assert [row[1:] for row in values(history, "snapshot_date value change_pct")] == [
        (50, None),
        (0, -100),
        (50, None),
    ]


def test_writeoff_books_are_aggregated_separately(spark, tables):
    lines = [
        writeoff(10),
        writeoff(-3),
        writeoff(5, store="Depot"),
        writeoff(99, on="2025-06-01"),
    ]
    lines += [writeoff(2, book="kitchen", on="2025-06-01"), writeoff(99, book="other")]
    data_dir = tables(
        writeoff_lines=lines,
        assortment_matrix=[listing("Tea")],
        receipt_lines=[sale(price=20)],
    )
    assert collect_by_key(
        queries.writeoff_summary(spark, data_dir), "section member", "amount lines"
    ) == {
        ("store", "North"): (7, 2),
        ("category", "Drinks"): (12, 3),
        ("supplier", "Brand"): (12, 3),
        ("kitchen_reason", None): (2, 1),
    }
    assert values(
        queries.category_net_profit(spark, data_dir), "profit net_profit net_margin_pct"
    ) == [(14, 2, 10)]


def test_stock_and_sales_are_combined_in_single_shuffle_by_barcode(spark, tables):
    data_dir = tables(
        stock_snapshots=[stock(), stock(store="East")],
        receipt_lines=[sale(), sale(store="West")],
    )
    positions = Stock(Sources(spark, data_dir)).positions
    shuffle_keys = [
        keys for columns, keys in get_shuffle_columns(positions) if "store" in columns
    ]
    assert shuffle_keys == [{"barcode", "store", "product_name"}, {"barcode"}]
    assert collect_by_key(positions, "store", "stock sold90") == {
        "North": (5, 1),
        "East": (5, 0),
        "West": (0, 1),
    }
