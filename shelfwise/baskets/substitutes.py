"""Substitute products: popular items in the same category that rarely appear on the same receipt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    struct,
)

from shelfwise.baskets.pairs import ItemBaskets, lift
from shelfwise.functions.goods import NO_CATEGORY
from shelfwise.functions.numbers import ratio
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.ranking import with_rank
from shelfwise.sources.folders import materialise

MAX_LIFT = 0.8
BANDS_PER_DOUBLING = 4


def find_substitutes(
    item_baskets: ItemBaskets, max_lift: float = MAX_LIFT
) -> DataFrame:
    """Return same-category pairs with high expected co-occurrence and low lift, ranked by ascending lift."""
    baskets = item_baskets.baskets
    items = item_baskets.counted_items
    candidates = materialise(
        _find_candidate_pairs(
            items, baskets.total, item_baskets.thresholds.pair_min_receipts
        )
    )
    pair_counts = baskets.count_pairs(candidates).withColumnRenamed(
        "baskets", "receipts"
    )
    scored = candidates.join(pair_counts, ["a", "b"]).select(
        col("a").alias("barcode_a"),
        col("b").alias("barcode_b"),
        "category",
        "receipts",
        "expected",
        lift(baskets.total).alias("lift"),
    )
    return with_rank(
        materialise(scored.filter(col("lift") < max_lift)),
        struct("lift", "barcode_a", "barcode_b"),
    )


def _find_candidate_pairs(
    items: DataFrame, total_receipts: int, min_expected: int
) -> DataFrame:
    """Return same-category pairs `a` < `b` whose expected co-occurrence count is at least `min_expected`.

    Items are bucketed into bands by the logarithm of their receipt count. The more frequent item of a
    pair is joined only to bands with items frequent enough to reach the minimum, which avoids
    self-joining the long tail of a category.
    """
    min_count_product = float(min_expected * total_receipts)
    receipts = col("receipts").cast("double")
    categorized = items.filter(col("category") != NO_CATEGORY).withColumn(
        "item", struct("barcode", "receipts")
    )
    partners = categorized.select(
        "category",
        _frequency_band(receipts).alias("band"),
        col("item").alias("partner"),
    )
    bands = sequence(
        _frequency_band(greatest(min_count_product / receipts, lit(1.0))),
        _frequency_band(receipts),
    )
    frequent_items = categorized.filter(
        receipts * receipts >= min_count_product
    ).select("category", explode(bands).alias("band"), "item")
    is_less_frequent = struct("partner.receipts", "partner.barcode") < struct(
        "item.receipts", "item.barcode"
    )
    pairs = lookup_join(partners, frequent_items, ["category", "band"], "inner").filter(
        is_less_frequent
    )

    item_a = least("item", "partner")
    item_b = greatest("item", "partner")
    expected = ratio(
        item_a["receipts"].cast("double") * item_b["receipts"], lit(total_receipts)
    )
    return pairs.filter(expected >= min_expected).select(
        item_a["barcode"].alias("a"),
        item_b["barcode"].alias("b"),
        "category",
        item_a["receipts"].alias("receipts_a"),
        item_b["receipts"].alias("receipts_b"),
        expected.alias("expected"),
    )


def _frequency_band(receipts: Column) -> Column:
    return floor(log2(receipts) * BANDS_PER_DOUBLING)
