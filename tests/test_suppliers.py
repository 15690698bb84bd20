"""Purchases, attributed sales, returns and the supplier directory."""

import pytest

from shelfwise.functions.goods import NO_BRAND
from shelfwise.slicing.filters import Slice
from shelfwise.suppliers import queries
from shelfwise.suppliers.attribution import NO_PURCHASE
from tests.results import collect_by_key, values
from tests.rows import booked, firm, listing, purchase, sale, supplier_return


def test_purchase_lines_are_enriched_with_entity_and_brand_without_join_fanout(
    spark, tables
):
    directory = [
        firm("Old", "Usual", renamed_to="New", rename_confirmed=True),
        firm("Old", "Zed", renamed_to="Alias", rename_confirmed=False),
        firm("New", renamed_to="Newer", rename_confirmed=True),
    ]
    lines = [
        purchase("Tea", supplier="Old", number=1, store=" Old North"),
        purchase("Nut", supplier="Old", number=2, store="Pier\xa0"),
        purchase("Nut", supplier="Old ", number=3),
    ]
    data_dir = tables(
        purchase_lines=lines,
        supplier_directory=directory,
        assortment_matrix=[listing("Tea")],
    )
    assert collect_by_key(
        queries.purchase_line_mart(spark, data_dir),
        "doc_number",
        "store entity supplier",
    ) == {
        1: ("North", "New", "Brand"),
        2: ("Pier", "New", "Usual"),
        3: ("North", "Old ", NO_BRAND),
    }


def test_purchases_by_site_are_sourced_from_ledger(spark, tables):
    ledger = [
        booked("purchase", 70, store="Depot", amount_retail=100),
        booked("return", 5),
    ]
    data_dir = tables(purchase_lines=[purchase(supplier=None)], control_docs=ledger)
    monthly_df = queries.purchases_by_dimension(spark, data_dir)
    metrics = collect_by_key(monthly_df, "dimension member", "amount markup quantity")
    assert (metrics["store", "Depot"], metrics["counterparty", None]) == (
        (70, 30, 0),
        (100, None, 1),
    )


@pytest.fixture(scope="module")
def shared_barcode(tables):
    """Create Tea purchases split 25/75 between a supplier's old and new names; Nut has no positive purchases."""
    return tables(
        receipt_lines=[sale("Tea", 160, cost=80), sale("Nut", 7)],
        purchase_lines=[
            purchase("Tea", 10, "Old"),
            purchase("Tea", 30, "New"),
            purchase("Nut", -5, "Credit"),
        ],
        supplier_directory=[firm("Old", renamed_to="New", rename_confirmed=True)],
    )


def test_sales_are_attributed_by_purchase_share_and_preserve_total_revenue(
    spark, shared_barcode
):
    attributed_df = queries.sales_by_counterparty(spark, shared_barcode)
    assert collect_by_key(
        attributed_df, "counterparty", "revenue exact_revenue purity_revenue"
    ) == {
        "Old": (40, 0, 10),
        "New": (120, 0, 90),
        NO_PURCHASE: (7, 7, 7),
    }


def test_renamed_supplier_resolves_to_one_entity_with_exact_attribution(
    spark, shared_barcode
):
    attributed_df = queries.sales_by_legal_entity(spark, shared_barcode)
    assert collect_by_key(attributed_df, "entity", "revenue exact_revenue") == {
        "New": (160, 160),
        NO_PURCHASE: (7, 7),
    }


def test_purchase_cover_is_null_without_sales(spark, shared_barcode):
    entities_df = queries.purchase_cover(spark, shared_barcode).filter(
        "dimension = 'entity'"
    )
    cover_by_entity = collect_by_key(entities_df, "member", "cover_pct cost_cover_pct")
    assert cover_by_entity == {
        "New": (25, 50),
        "Credit": (None, None),
        NO_PURCHASE: (0, 0),
    }


def test_rename_candidates_require_non_overlapping_purchase_periods(spark, tables):
    lines = [
        purchase("Tea", supplier="Old ", at="2025-12-01"),
        purchase("Nut", supplier="Old", at="2026-01-31 08:00"),
        purchase("Tea", supplier="New", at="2026-02-01"),
        purchase("Nut", supplier="Rival", at="2026-01-31 18:00"),
    ]
    directory = [firm("Old", renamed_to="New", rename_confirmed=False)]
    candidates_df = queries.rename_candidates(
        spark, tables(purchase_lines=lines, supplier_directory=directory)
    )
    assert values(candidates_df, "old_name new_name shared_pct status") == [
        ("Old", "New", 50, "rejected")
    ]


def test_supplier_terms_are_parsed_from_free_text(spark, tables):
    directory = [
        firm(
            "A",
            retro_bonus=" 20,0% quarterly",
            delivery="Depot or SHOP",
            returns_text="Available ",
        ),
        firm(
            "B",
            retro_bonus="-2.5",
            delivery="via depot",
            returns_text="no, except breakage",
        ),
        firm("C", retro_bonus="up to 10%", delivery="pickup", returns_text=" "),
    ]
    terms_df = queries.supplier_terms_clean(spark, tables(supplier_directory=directory))
    assert collect_by_key(
        terms_df, "incoming_supplier", "bonus_pct bonus_band route return_policy"
    ) == {
        "A": (20, "high", "shop", "yes"),
        "B": (-2.5, "low", "depot", "conditional"),
        "C": (None, "none", None, None),
    }


@pytest.fixture(scope="module")
def returns(tables):
    amounts_by_site = {
        "North": 1,
        "Old North": 2,
        "South": 4,
        "Spoilt": 8,
        "Depot": 16,
        " North": 32,
    }
    return tables(
        return_lines=[
            supplier_return(amount=amount, store=site)
            for site, amount in amounts_by_site.items()
        ],
        supplier_directory=[
            firm(
                "Firm",
                "Brand",
                exchange_ok=True,
                exchange_store="North",
                returns_percent=5.0,
            ),
            firm(
                "Twin",
                "Brand",
                exchange_ok=True,
                exchange_store="North",
                returns_percent=5.0,
            ),
        ],
    )


def test_returns_cube_classifies_sites_and_flags_exchanges(spark, returns):
    assert collect_by_key(
        queries.returns_cube(spark, returns), "store", "site_class amount exchange"
    ) == {
        "North": ("retail", 3, True),
        "South": ("retail", 4, False),
        "Spoilt": ("expired", 8, False),
        "Depot": ("warehouse", 16, False),
        " North": ("warehouse", 32, False),
    }


def test_return_document_counts_once_across_store_aliases(spark, returns):
    assert collect_by_key(
        queries.returns_documents(spark, returns), "store", "documents lines"
    )["North"] == (1, 2)


def test_return_scopes_are_cumulative_from_retail_to_all_sites(spark, returns):
    brand_returns_df = queries.supplier_returns_by_scope(spark, returns)
    assert collect_by_key(
        brand_returns_df,
        "scope",
        "amount exchange_amount counterparties returns_percent",
    ) == {
        "retail": (7, 3, ["Firm"], 5),
        "retail_expired": (15, 3, ["Firm"], 5),
        "all": (63, 3, ["Firm"], 5),
    }


def test_returns_can_be_filtered_by_slice(spark, returns):
    totals_df = queries.returns_by_dimension(
        spark, returns, selection=Slice(stores=["South", "Depot"], months=[2])
    )
    network_totals = collect_by_key(
        totals_df.filter("dimension = 'network'"), "scope", "amount"
    )
    assert network_totals == {"retail": 4, "retail_expired": 4, "all": 20}
