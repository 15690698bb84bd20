"""Tests for market basket reports, using 1,000 synthetic receipts that cover each kind of product association."""

from unittest import mock

import pytest

from shelfwise.baskets import queries
from shelfwise.baskets.network import compute_anchor_products, clusters
from shelfwise.baskets.pairs import ItemBaskets
from shelfwise.baskets.substitutes import find_substitutes
from shelfwise.operators.cooccurrence import Baskets
from shelfwise.sales.marts import Sales
from shelfwise.sources.tables import Sources
from shelfwise.thresholds import Thresholds
from tests.results import collect_by_key, values
from tests.rows import listing, sale

RECEIPTS = {
    ("Beer", "Crisps", "Nuts", "Bag"): 30,
    ("Beer", "Crisps", "Beer"): 10,
    ("Cat Food, fish", "cat  food duck"): 35,
    ("Nuts", "Unlisted"): 30,
    ("Salt", "Pepper"): 29,
    ("Cola", "Soda"): 30,
    ("Cola",): 300,
    ("Soda",): 300,
    ("Water",): 236,
}
CATEGORIES = {
    "Alcohol": ["Beer"],
    "Snacks": ["Crisps", "Nuts"],
    "Pets": ["Cat Food, fish", "cat  food duck"],
    "Spices": ["Salt", "Pepper"],
    "Drinks": ["Cola", "Soda", "Water"],
    "Packaging": ["Bag"],
}


@pytest.fixture(scope="module")
def data_dir(tables):
    receipts = [names for names, count in RECEIPTS.items() for _ in range(count)]
    return tables(
        receipt_lines=[
            sale(name, receipt=receipt_id)
            for receipt_id, names in enumerate(receipts)
            for name in names
        ],
        assortment_matrix=[
            listing(name, category)
            for category, names in CATEGORIES.items()
            for name in names
        ],
    )


@pytest.fixture(scope="module")
def baskets(spark, data_dir):
    return ItemBaskets(Sales(Sources(spark, data_dir)))


def test_classifies_unit_item_pairs_meeting_min_support(baskets):
    assert collect_by_key(baskets.pairs, "barcode_a barcode_b", "receipts kind") == {
        ("Beer", "Crisps"): (40, "cross"),
        ("Beer", "Nuts"): (30, "cross"),
        ("Crisps", "Nuts"): (30, "same"),
        ("Cat Food, fish", "cat  food duck"): (35, "variant"),
        ("Nuts", "Unlisted"): (30, "nomatrix"),
        ("Cola", "Soda"): (30, "subs"),
    }


def test_lift_and_confidence_are_computed_over_all_receipts(baskets):
    pair_df = baskets.pairs.filter("barcode_a = 'Beer' AND barcode_b = 'Nuts'")
    assert values(pair_df, "lift confidence_ab confidence_ba") == [
        (30 * 1000 / (40 * 60), 75, 50)
    ]


def test_shortlist_ranks_top_pairs_within_each_kind(spark, data_dir):
    shortlist_df = queries.cross_sell_shortlist(
        spark, data_dir, thresholds=Thresholds(shortlist_pairs=3)
    )
    assert collect_by_key(shortlist_df, "kind rank", "receipts found") == {
        ("cross", 1): (40, 2),
        ("cross", 2): (30, 2),
        ("variant", 1): (35, 1),
    }


def test_substitutes_include_products_that_never_cooccur(baskets):
    assert collect_by_key(
        find_substitutes(baskets), "rank", "barcode_a barcode_b receipts"
    ) == {
        1: ("Cola", "Water", 0),
        2: ("Soda", "Water", 0),
        3: ("Cola", "Soda", 30),
    }


def test_finds_frequent_itemsets_larger_than_pairs(baskets):
    itemsets_df = baskets.frequent_sets().filter("size > 2")
    assert values(itemsets_df, "items receipts support_pct") == [
        ("Beer|Crisps|Nuts", 30, 3)
    ]


def test_anchor_product_link_counts_exclude_substitutes(baskets):
    anchors_df = compute_anchor_products(
        baskets.links, baskets.shortlist(), hub_pairs=1
    )
    link_stats = collect_by_key(anchors_df, "barcode", "links cross_links hub_strength")
    assert (link_stats["Nuts"], link_stats["Beer"]) == ((3, 1, 0), (2, 2, 40))
    assert "Cola" not in link_stats


def test_clusters_group_transitively_linked_products(baskets):
    cluster_stats = collect_by_key(
        clusters(baskets.links),
        "barcode",
        "cluster cluster_items cluster_links cluster_categories",
    )
    assert cluster_stats["Unlisted"] == ("Beer", 4, 4, 3)
    assert cluster_stats["cat  food duck"] == ("Cat Food, fish", 2, 1, 1)


def test_category_pairs_exclude_packaging_and_unlisted_products(spark, data_dir):
    pairs_df = queries.basket_category_pairs(
        spark, data_dir, thresholds=Thresholds(category_pair_min_receipts=40)
    )
    assert values(pairs_df, "category_a category_b receipts lift published") == [
        ("Alcohol", "Snacks", 40, pytest.approx(1000 / 70), True)
    ]


def test_basket_size_counts_distinct_product_names(spark, tables):
    lines = [
        sale(),
        sale(),
        sale("Nut", 10),
        sale(receipt=2),
        sale(price=999, receipt=3, store="Hall"),
    ]
    assortment = [listing("Tea"), listing("Nut", "Snacks")]
    structure_df = queries.basket_structure(
        spark, tables(receipt_lines=lines, assortment_matrix=assortment)
    )
    metrics = collect_by_key(
        structure_df,
        "member",
        "receipts single_pct average_size average_total uplift_pct",
    )
    assert (metrics["all"], metrics["Snacks"]) == (
        (2, 50, 1.5, 20, 0),
        (1, 0, 2, 30, 50),
    )


def test_null_barcodes_do_not_count_toward_top_seller_limit(spark, tables):
    filler_lines = [sale(f"filler {i}", quantity=99, receipt=i) for i in range(798)]
    above_cutoff = [("A", 2), ("B", 1)]
    below_cutoff = ("C", 1)
    basket_lines = [
        sale(name, 1, units, receipt=-i)
        for i in range(1, 31)
        for name, units in [*above_cutoff, below_cutoff]
    ]
    data_dir = tables(
        receipt_lines=[*filler_lines, *basket_lines, sale(quantity=1000, barcode=None)]
    )
    assert values(
        queries.cross_sell_shortlist(spark, data_dir), "barcode_a barcode_b"
    ) == [("A", "B")]
    hub_strengths = collect_by_key(
        queries.basket_anchor_products(spark, data_dir), "barcode", "hub_strength"
    )
    assert hub_strengths == {"A": 30, "B": 30, "C": 0}


def test_infrequent_items_are_pruned_before_pair_expansion(spark, tables):
    rare_items = {receipt: range(100 if receipt == 0 else 5) for receipt in range(40)}
    lines = [
        sale(f"rare {receipt} {i}", receipt=receipt)
        for receipt in rare_items
        for i in rare_items[receipt]
    ]
    lines += [sale(name, receipt=receipt) for receipt in rare_items for name in "AB"]
    data_dir = tables(
        receipt_lines=lines, assortment_matrix=[listing("A"), listing("B")]
    )
    item_baskets = ItemBaskets(Sales(Sources(spark, data_dir)))
    with mock.patch.object(
        Baskets, "_expanded_pairs", autospec=True, side_effect=Baskets._expanded_pairs
    ) as expand_spy:
        assert (
            values(item_baskets.pairs, "receipts")
            == values(item_baskets.frequent_sets(), "receipts")
            == [40]
        )
        assert find_substitutes(item_baskets).isEmpty()
    assert expand_spy.call_count == 3
    for (pruned_baskets, _), _ in expand_spy.call_args_list:
        assert {
            *sum(values(pruned_baskets.short, "items"), []),
            *values(pruned_baskets.long, "item"),
        } == {"A", "B"}
