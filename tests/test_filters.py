"""Reports either apply a filter or raise an error that names it as unsupported."""

import pytest

from shelfwise.inventory import queries as inventory
from shelfwise.inventory.worklist import StaleSlice
from shelfwise.plans.queries import overview_alerts
from shelfwise.sales.queries import sales_by_dimension
from shelfwise.slicing import queries as slicing
from shelfwise.slicing.builder import Request
from shelfwise.slicing.filters import Slice, UnsupportedFilterError
from shelfwise.suppliers.queries import returns_by_dimension
from tests.results import collect_by_key, published, values
from tests.rows import (
    listing,
    purchase,
    sale,
    supplier_return,
    stock,
    turnover,
    writeoff,
)

NORTH_SLICE = Slice(stores=["North"])


@pytest.fixture(scope="module")
def data_dir(tables):
    """Create tables where both stores have a Tea shortage and dead Nut stock, and North has dead off-matrix Oil."""
    documents = [("Tea", 1, "North"), ("Nut", 10, "Hall"), ("Oil", 100, "Depot")]
    stock_rows = [
        stock("Nut", 1),
        stock("Nut", 2, store="South"),
        stock("Oil", 4),
        stock("Oil", 8, store="Depot"),
    ]
    return tables(
        receipt_lines=[
            sale(quantity=30),
            sale(price=20, quantity=60, store="South", at="2026-02-10", receipt=2),
        ],
        assortment_matrix=[
            listing("Tea"),
            listing("Nut", "Snacks", "Nutty"),
            listing("Nut", "Tidbits", "Nutty"),
        ],
        stock_snapshots=stock_rows,
        turnover_months=[
            turnover(3, 180, 100, 20),
            turnover(2, 360, 10, 10) | {"store": "South"},
        ],
        writeoff_lines=[
            writeoff(5),
            writeoff(7, store="South", on="2026-03-01"),
            writeoff(9, store="Depot"),
        ],
        purchase_lines=[
            purchase(name, amount, store=site) for name, amount, site in documents
        ],
        return_lines=[
            supplier_return(name, amount, store=site)
            for name, amount, site in documents
        ],
    )


@pytest.mark.parametrize(
    "selection, amount",
    [
        (Slice(search="TE"), 1),
        (Slice(in_matrix=False), 100),
        (Slice(wholesale=False, in_matrix=True), 1),
    ],
)
def test_documents_are_filtered_before_aggregation(spark, data_dir, selection, amount):
    returns = returns_by_dimension(spark, data_dir, selection=selection)
    assert values(
        returns.filter("scope = 'all' AND dimension = 'network'"), "amount"
    ) == [amount]
    assert set(
        values(
            slicing.purchase_month_pivot(spark, data_dir, selection=selection), "total"
        )
    ) == {amount}


@pytest.mark.parametrize(
    "query, name, value",
    [
        (returns_by_dimension, "abc_classes", ["A"]),
        (slicing.purchase_month_pivot, "abc_classes", ["A"]),
        (sales_by_dimension, "site_classes", ["retail"]),
        (inventory.dead_stock_summary, "months", [3]),
        (inventory.stock_turnover, "search", "tea"),
    ],
)
def test_unsupported_filter_raises_with_filter_name(
    spark, data_dir, query, name, value
):
    with pytest.raises(UnsupportedFilterError, match=name):
        query(spark, data_dir, selection=Slice(**{name: value}))


@pytest.mark.parametrize(
    "query, where, columns, expected",
    [
        (inventory.dead_stock_summary, "dimension = 'supplier'", "value", [10, 40]),
        (inventory.dead_stock_delivery_age, "true", "barcode", ["Nut", "Oil"]),
        (inventory.shortage_list, "true", "store month_need", [("North", 10)]),
        (
            inventory.gmroi,
            "dimension = 'category'",
            "profit average_stock gmroi",
            [(120, 30, 4)],
        ),
        (inventory.writeoff_top_products, "true", "amount", [5]),
        (inventory.category_net_profit, "true", "net_profit", [115]),
        (
            inventory.store_scorecard,
            "true",
            "store dead_value writeoffs",
            [("North", 50, 5)],
        ),
        (overview_alerts, "alert = 'dead_stock'", "cases amount", [(2, 50)]),
    ],
)
def test_stock_reports_can_be_filtered_by_store(
    spark, data_dir, query, where, columns, expected
):
    assert (
        values(query(spark, data_dir, selection=NORTH_SLICE).filter(where), columns)
        == expected
    )


def test_turnover_uses_only_selected_months(spark, data_dir):
    turns = inventory.stock_turnover(spark, data_dir, selection=Slice(months=[3]))
    assert set(values(turns, "stock_sum period_turns")) == {(60, 3)}


def test_sliced_losses_use_chain_wide_prices_and_every_slice_has_a_total(
    spark, data_dir
):
    slices = {
        "north": NORTH_SLICE,
        "unlisted": Slice(in_matrix=False),
        "none": Slice(stores=[None]),
    }
    totals = slicing.slice_stock_report(spark, data_dir, slices=slices).filter(
        "dimension = 'total'"
    )
    assert collect_by_key(
        totals,
        "slice",
        "dead_positions dead_value shortages lost_revenue writeoff_count writeoffs",
    ) == {
        "north": (2, 50, 1, pytest.approx(10 * 1500 / 90), 1, 5),
        "unlisted": (1, 40, 0, 0, 0, 0),
        "none": (0, 0, 0, 0, 0, 0),
    }


def test_sliced_efficiency_covers_full_period(spark, data_dir):
    df = slicing.slice_stock_efficiency(
        spark, data_dir, slices={"north": NORTH_SLICE, "none": Slice(stores=[None])}
    )
    metrics = collect_by_key(
        df.filter("dimension = 'total'"),
        "slice",
        "stock_sum average_stock period_turns shelf_days gmroi",
    )
    assert metrics == {
        "north": (60, 30, 6, pytest.approx(2 / 6), 4),
        "none": (None,) * 5,
    }


def test_worklists_include_categories_ranks_and_as_of_date(spark, data_dir, output_dir):
    slices = {
        "shops": StaleSlice(),
        "oil": StaleSlice(search="oil", shops_only=False),
        "no": StaleSlice(technical=True),
    }
    df = inventory.stale_stock_worklist(spark, data_dir, output_dir, slices)
    assert collect_by_key(
        df.filter("barcode = 'Nut' OR slice = 'oil'"),
        "slice rank",
        "store category supplier",
    ) == {
        ("shops", 2): ("South", "Snacks", "Firm"),
        ("shops", 3): ("North", "Snacks", "Firm"),
        ("oil", 1): ("Depot", "Other (not in matrix)", "Firm"),
        ("oil", 2): ("North", "Other (not in matrix)", "Firm"),
    }
    totals = {
        row["slice"]: row["value"]
        for row in published(output_dir, "worklist/worklist_totals")
    }
    [record] = published(output_dir, "worklist/build")
    assert (
        totals == {"shops": 70, "oil": 120, "no": 0}
        and record["as_of"] == "2026-03-31"
        and record["built_at"]
    )


def test_month_pivot_measure_does_not_affect_margin(spark, data_dir):
    products = slicing.month_pivot(spark, data_dir, measure="quantity").filter(
        "dimension = 'product'"
    )
    assert values(products, "m02 m03 total margin_pct") == [(60, 30, 90, 64)]


def test_requested_report_is_ranked_and_published_as_pivot(spark, tables, output_dir):
    purchases = [
        ("Tea", 5, "North"),
        ("Tea", -5, "north"),
        (None, 20, "St. 1"),
        ("Nut", 20, "North"),
    ]
    lines = [purchase(name, amount, store=site) for name, amount, site in purchases] + [
        purchase(at="2026-03-01")
    ]
    requests = {
        "mine": Request("purchases", "amount", "product_name", "store", last_month=2)
    }
    cells = slicing.report_builder(
        spark, tables(purchase_lines=lines), output_dir=output_dir, requests=requests
    )
    assert values(cells, "rank member heading value share_pct") == [
        (1, "Nut", "North", 20, 50),
        (2, None, "St. 1", 20, 50),
        (3, "Tea", "North", 5, 0),
        (3, "Tea", "north", -5, 0),
    ]
    tea_row = {
        "rank": 3,
        "member": "Tea",
        "total": 0,
        "share_pct": 0,
        "North": 5,
        "St. 1": None,
        "north_": -5,
    }
    assert tea_row in published(output_dir, "requested/mine")


def test_report_request_rejects_metric_unsupported_by_source():
    with pytest.raises(ValueError, match="metric"):
        Request("sales", "markup", "store")
