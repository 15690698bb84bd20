"""Frequent product pairs and itemsets mined from receipts.

Lift is the ratio of observed co-occurrence to that expected by chance. Items are barcodes of piece
goods only, because bags and cups co-occur with everything and would obscure real associations.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    create_map,
    desc,
    lit,
    row_number,
    size,
    struct,
    when,
)

from shelfwise.concurrency import run_concurrently, threadsafe_cached_property
from shelfwise.functions.goods import NO_CATEGORY, is_piece_goods
from shelfwise.functions.numbers import percent, ratio
from shelfwise.functions.text import first_matching_label, leading_words
from shelfwise.operators.cooccurrence import Baskets, Census
from shelfwise.operators.itemsets import frequent_sets
from shelfwise.operators.joins import lookup_join
from shelfwise.sales.marts import Sales
from shelfwise.sources.folders import materialise
from shelfwise.thresholds import DEFAULT_THRESHOLDS, Thresholds

# Minimum relative support: a frequent itemset must also appear on at least 1 in this many receipts.
ITEMSET_SUPPORT_DIVISOR = 5000
# Maximum number of shortlist pairs per kind.
SHORTLIST_LIMITS = {
    "cross": 400,
    "same": 150,
    "variant": 100,
    "nomatrix": 60,
    "subs": 120,
}
PAIR_COLUMNS = ("barcode_a", "barcode_b", "name_a", "name_b")


def lift(total_receipts: int) -> Column:
    """Compute lift from `receipts`, `receipts_a` and `receipts_b`, using doubles to avoid overflow."""
    marginal_product = col("receipts_a").cast("double") * col("receipts_b")
    return ratio(col("receipts") * float(total_receipts), marginal_product)


def classify_pair(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Classify a product pair by its merchandising relationship.

    subs: substitutes within a category. none: lift is below the link threshold. variant: flavours or
    sizes of one product line. nomatrix: either category is unknown. cross: a link across
    categories. same: a link within a category.
    """
    rounded_lift = F.round("lift", 2)
    product_line = leading_words("name_a", 2)
    same_category = col("category_a") == col("category_b")
    uncategorised = (col("category_a") == NO_CATEGORY) | (
        col("category_b") == NO_CATEGORY
    )
    rules = {
        "subs": (rounded_lift < thresholds.subs_max_lift)
        & same_category
        & ~uncategorised,
        "none": rounded_lift < thresholds.link_min_lift,
        "variant": (size(product_line) == 2)
        & (product_line == leading_words("name_b", 2)),
        "nomatrix": uncategorised,
        "cross": ~same_category,
    }
    return first_matching_label(rules, "same")


def pair_sort_order() -> list[Column | str]:
    """Return sort keys that rank pairs by receipt count. Ranking by lift would put rare pairs first."""
    return [desc("receipts"), "barcode_a", "barcode_b"]


class ItemBaskets:
    """The year's receipts as baskets of barcodes, computed once and shared by all item-level reports.

    With `best_sellers_only`, other items are filtered out before pair generation. This is sufficient for
    the shortlist and bounds the number of pairs regardless of assortment size.
    """

    def __init__(
        self,
        sales: Sales,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        best_sellers_only: bool = False,
    ):
        self.sales = sales
        self.thresholds = thresholds
        self._best_sellers_only = best_sellers_only

    @threadsafe_cached_property
    def items(self) -> DataFrame:
        """One row per `barcode` with its minimum `name`, that name's `category`, and `units` sold as piece goods."""
        variants = self.sales.totals("barcode", "product_name", "category", "supplier")
        barcodes = variants.groupBy("barcode").agg(
            F.min(struct(col("product_name").alias("name"), "category")).alias("label"),
            F.sum(when(is_piece_goods(), col("quantity"))).alias("units"),
        )
        piece_goods = barcodes.dropna(subset=["barcode", "units"]).select(
            "barcode", "label.*", "units"
        )
        return materialise(
            self._best_sellers(piece_goods) if self._best_sellers_only else piece_goods
        )

    @threadsafe_cached_property
    def baskets(self) -> Baskets:
        """The items on each receipt. Receipts with no eligible items still count towards the total."""
        lines = self.sales.plain_lines.selectExpr(
            "transaction_id AS basket", "barcode AS item"
        )
        if self._best_sellers_only:
            joined = lookup_join(
                lines,
                self.items.selectExpr("barcode AS item", "barcode AS listed"),
                "item",
            )
            return Baskets.of_listed_items(
                joined.selectExpr("basket", "listed AS item")
            )
        basket_stats, items = run_concurrently(
            lambda: Census.of(lines), lambda: self.items
        )
        return Baskets.of(
            lookup_join(
                lines, items.selectExpr("barcode AS item"), "item", "left_semi"
            ),
            basket_stats,
        )

    @threadsafe_cached_property
    def counted_items(self) -> DataFrame:
        """The items with the number of `receipts` containing each one."""
        return materialise(
            self.baskets.item_counts()
            .toDF("barcode", "receipts")
            .join(self.items, "barcode")
        )

    @threadsafe_cached_property
    def pairs(self) -> DataFrame:
        """All item pairs that meet minimum support, with lift, confidence in both directions and kind."""
        min_support = self.thresholds.pair_min_receipts
        pair_counts, items = run_concurrently(
            lambda: self._of_frequent_items(min_support).frequent_pairs(min_support),
            lambda: self.counted_items,
        )
        pairs = pair_counts.toDF("barcode_a", "barcode_b", "receipts")
        for side in "ab":
            item_details = items.toDF(*(f"{column}_{side}" for column in items.columns))
            pairs = lookup_join(pairs, item_details, f"barcode_{side}", "inner")
        pair_metrics = pairs.select(
            *PAIR_COLUMNS,
            "category_a",
            "category_b",
            "receipts",
            lift(self.baskets.total).alias("lift"),
            percent("receipts", "receipts_a").alias("confidence_ab"),
            percent("receipts", "receipts_b").alias("confidence_ba"),
        )
        return materialise(
            pair_metrics.withColumn("kind", classify_pair(self.thresholds))
        )

    @property
    def links(self) -> DataFrame:
        """The positively associated pairs."""
        return self.pairs.filter("kind NOT IN ('none', 'subs')")

    def shortlist(self) -> DataFrame:
        """Return the most frequent pairs of each kind among the best-selling items."""
        eligible = self.pairs.filter("kind != 'none'")
        best_sellers = self._best_sellers(self.items)
        for join_key in ("barcode_a", "barcode_b"):
            eligible = lookup_join(
                eligible,
                best_sellers.select(col("barcode").alias(join_key)),
                join_key,
                "left_semi",
            )
        top_pairs = eligible.orderBy(*pair_sort_order()).limit(
            self.thresholds.shortlist_pairs
        )

        kind_window = Window.partitionBy("kind")
        rank = row_number().over(kind_window.orderBy(*pair_sort_order()))
        pair_count = count("*").over(kind_window)
        limit_by_kind = create_map(
            *(lit(part) for entry in SHORTLIST_LIMITS.items() for part in entry)
        )
        ranked = top_pairs.select(
            *PAIR_COLUMNS,
            "kind",
            rank.alias("rank"),
            "receipts",
            "lift",
            pair_count.alias("found"),
        )
        return ranked.filter(col("rank") <= limit_by_kind[col("kind")])

    def frequent_sets(self) -> DataFrame:
        """Return all itemsets of two or more items that meet minimum support."""
        total_receipts = self.baskets.total
        min_support = max(
            self.thresholds.pair_min_receipts,
            math.ceil(total_receipts / ITEMSET_SUPPORT_DIVISOR),
        )
        baskets = self._of_frequent_items(min_support)
        pairs = baskets.frequent_pairs(min_support)
        for side in "ab":
            pairs = lookup_join(
                pairs,
                self.counted_items.select("barcode", "receipts").toDF(
                    side, f"receipts_{side}"
                ),
                side,
            )
        rarer_first = pairs.selectExpr(
            "IF(receipts_a <= receipts_b, array(a, b), array(b, a)) AS ends"
        )
        extensions = materialise(
            rarer_first.selectExpr("ends[0] AS item", "ends[1] AS partner")
        )
        return frequent_sets(baskets, extensions, min_support).select(
            array_join("itemset", "|").alias("items"),
            size("itemset").alias("size"),
            col("baskets").alias("receipts"),
            percent("baskets", lit(total_receipts)).alias("support_pct"),
        )

    def _of_frequent_items(self, min_support: int) -> Baskets:
        """Prune infrequent items before pairing, since a pair's support cannot exceed that of either item."""
        if self._best_sellers_only:
            return self.baskets
        return self.baskets.only(
            self.counted_items.filter(col("receipts") >= min_support).selectExpr(
                "barcode AS item"
            )
        )

    def _best_sellers(self, items: DataFrame) -> DataFrame:
        return items.orderBy(desc("units"), "barcode").limit(
            self.thresholds.shortlist_items
        )


def build_best_seller_shortlist(
    sales: Sales, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the shortlist from best sellers only, for callers that need no other pairs."""
    return ItemBaskets(sales, thresholds, best_sellers_only=True).shortlist()


def count_shortlist_pairs(shortlist: DataFrame) -> DataFrame:
    """Count shortlist pairs of each kind before and after the per-kind limit."""
    return shortlist.groupBy("kind").agg(
        F.max("found").alias("found"), count("*").alias("shown")
    )
