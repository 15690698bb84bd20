"""Exact item and pair co-occurrence counts, from lines with `basket` and `item` columns.

Enumerating every pair is quadratic in the size of the longest basket, so baskets are handled by size:

* A short basket is stored as one array, and its bounded number of pairs is generated locally.
* A long basket is stored as one row per item. Each item's few longest baskets are deferred and never
  expanded: on their own they cannot bring a pair to the minimum count, so they are only probed for
  candidate pairs found elsewhere. This is the prefix filter of set-similarity joins (Chaudhuri, Ganti
  and Kaushik, 2006).
* The remaining long-basket rows are expanded in tiles of bounded size, distributed across tasks.

No basket is dropped or truncated, and every count is exact.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_union,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    when,
)

from shelfwise.functions.numbers import null_to_zero, sum_or_zero, sum_columns
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.sources.folders import materialise

# The maximum number of lines in a short basket, and of long baskets deferred per item.
MAX_SHORT_BASKET_SIZE = 64
HELD_BACK = 29
# Approximate number of items along each side of a tile.
TILE_ITEMS = 64


@dataclass(frozen=True)
class Census:
    """Basket statistics: the total count, and the `basket` and `size` of any long baskets."""

    total: int
    long: DataFrame | None

    @classmethod
    def of(
        cls, lines: DataFrame, max_short_size: int = MAX_SHORT_BASKET_SIZE
    ) -> "Census":
        """Compute basket statistics without collecting items into arrays."""
        sizes = lines.groupBy("basket").agg(count("*").alias("size"))
        # All short baskets are aggregated into a single row with a null id.
        long_basket_id = when(col("size") > max_short_size, col("basket")).alias(
            "basket"
        )
        summary = materialise(
            sizes.groupBy(long_basket_id).agg(
                F.max("size").alias("size"), count("*").alias("baskets")
            )
        )
        total, long_count = summary.agg(sum_or_zero("baskets"), count("basket")).first()
        return cls(
            total,
            (
                summary.filter("basket IS NOT NULL").select("basket", "size")
                if long_count
                else None
            ),
        )


@dataclass(frozen=True)
class Baskets:
    """Baskets prepared for counting. Items are deduplicated per basket; counts are in the `baskets` column.

    Attributes:
        total: The number of baskets.
        short: The distinct short baskets: their sorted `items`, and the number of `baskets` with those items.
        long: One row per `item` of each long `basket`, with the basket's `size`; None if no basket is long.
    """

    total: int
    short: DataFrame
    long: DataFrame | None = None

    @classmethod
    def of(cls, lines: DataFrame, stats: Census) -> "Baskets":
        """Build baskets from any subset of the lines used to compute `stats`. Long baskets are never collected."""
        if stats.long is None:
            return cls(stats.total, _distinct_baskets(lines))
        is_long = col("size").isNotNull()
        lines_with_size = lookup_join(lines, stats.long, "basket")
        item_arrays = lines_with_size.groupBy(
            "basket", "size", when(is_long, col("item"))
        ).agg(_sorted_items())
        grouped = item_arrays.groupBy(
            when(is_long, col("basket")).alias("basket"), "size", "items"
        )
        itemsets = materialise(grouped.agg(count("*").alias("baskets")))
        return cls(
            stats.total,
            short=itemsets.filter(~is_long).select("items", "baskets"),
            long=itemsets.filter(is_long).selectExpr(
                "basket", "size", "get(items, 0) AS item"
            ),
        )

    @classmethod
    def of_listed_items(
        cls, lines: DataFrame, max_short_size: int = MAX_SHORT_BASKET_SIZE
    ) -> "Baskets":
        """Build baskets in one scan, without a `Census`, from lines whose items come from a list of bounded length.

        The list bounds the size of every basket's array. A line with a null item only contributes to the basket count.
        """
        item_arrays = lines.groupBy("basket").agg(_sorted_items())
        long_basket_id = when(size("items") > max_short_size, col("basket")).alias(
            "basket"
        )
        itemsets = materialise(
            item_arrays.groupBy(long_basket_id, "items").agg(
                count("*").alias("baskets")
            )
        )
        total, long_count = itemsets.agg(
            sum_or_zero("baskets"), count("basket")
        ).first()
        long_rows = itemsets.dropna(subset="basket").selectExpr(
            "basket", "size(items) AS size", "explode(items) AS item"
        )
        return cls(
            total,
            itemsets.filter("basket IS NULL").drop("basket"),
            long_rows if long_count else None,
        )

    @classmethod
    def of_few_items(cls, lines: DataFrame) -> "Baskets":
        """Build baskets from lines with so few distinct items that no basket can be long."""
        short = _distinct_baskets(lines)
        return cls(short.agg(sum_or_zero("baskets")).first()[0], short)

    def item_counts(self) -> DataFrame:
        """Count the baskets that contain each `item`."""
        occurrences = self.short.select(explode("items").alias("item"), "baskets")
        if self.long is not None:
            occurrences = occurrences.unionByName(
                self.long.selectExpr("item", "1L AS baskets")
            )
        return occurrences.groupBy("item").agg(*sum_columns("baskets"))

    def only(self, items: DataFrame) -> "Baskets":
        """Filter the baskets to the given distinct items, dropping short baskets left with fewer than two.

        Pair generation is quadratic in basket size, so irrelevant items should be filtered out first.
        """
        numbered = self.short.filter("size(items) > 1").withColumn(
            "number", monotonically_increasing_id()
        )
        matched = lookup_join(
            numbered.selectExpr("number", "baskets", "explode(items) AS item"),
            items,
            "item",
            "left_semi",
        )
        filtered_short = (
            matched.groupBy("number", "baskets")
            .agg(_sorted_items())
            .filter("size(items) > 1")
        )
        filtered_long = (
            None
            if self.long is None
            else materialise(lookup_join(self.long, items, "item", "left_semi"))
        )
        return Baskets(
            self.total,
            materialise(filtered_short.select("items", "baskets")),
            filtered_long,
        )

    def frequent_pairs(self, min_count: int) -> DataFrame:
        """Return every item pair `a` < `b` that occurs in at least `min_count` baskets."""
        deferred = self._held_back(min(HELD_BACK, min_count - 1))
        counts = self._add_held(self._expanded_pairs(deferred), deferred, min_count)
        return counts.filter(col("baskets") >= min_count)

    def count_pairs(self, pairs: DataFrame) -> DataFrame:
        """Count the baskets (possibly 0) that contain each pair `a` < `b`. `pairs` must be materialised and distinct."""
        baskets = self.only(
            materialise(pairs.selectExpr("explode(array(a, b)) AS item").distinct())
        )
        deferred = baskets._held_back(HELD_BACK)
        counts = pairs.select("a", "b").join(
            baskets._expanded_pairs(deferred), ["a", "b"], "left"
        )
        return baskets._add_held(
            counts.withColumn("baskets", null_to_zero("baskets")), deferred, 0
        )

    def _held_back(self, limit: int) -> DataFrame | None:
        """Select each item's `limit` largest long baskets to defer, or return None if there is nothing to defer."""
        if self.long is None or limit < 1:
            return None
        return materialise(
            top_n_per_group(
                self.long, limit, [desc("size"), "basket"], ["item"]
            ).select("basket", "item")
        )

    def _expanded_pairs(self, deferred: DataFrame | None) -> DataFrame:
        """Count each pair over the baskets that are not deferred for either of its items."""
        exploded = self.short.filter("size(items) > 1").selectExpr(
            "items", "baskets", "posexplode(items) AS (place, a)"
        )
        pairs = exploded.selectExpr(
            "a", "explode(slice(items, place + 2, size(items))) AS b", "baskets"
        )
        if self.long is not None:
            remaining = (
                self.long
                if deferred is None
                else self.long.join(deferred, ["basket", "item"], "left_anti")
            )
            pairs = pairs.unionByName(_tiled_pairs(remaining))
        return pairs.groupBy("a", "b").agg(*sum_columns("baskets"))

    def _add_held(
        self, counts: DataFrame, deferred: DataFrame | None, min_count: int
    ) -> DataFrame:
        """Add the deferred baskets to the counts of the pairs that could still reach `min_count`."""
        if deferred is None:
            return counts
        deferred_by_item = deferred.groupBy("item").agg(collect_list("basket"))
        for side in "ab":
            counts = lookup_join(
                counts, deferred_by_item.toDF(side, f"held_{side}"), side
            )
        # Baskets are deferred in the same order for every item, so a pair's shared deferred baskets are all in
        # one of its two lists, and an item whose list is not full has no other long baskets.
        max_extra_count = least(
            null_to_zero(array_size("held_a")), null_to_zero(array_size("held_b"))
        )
        candidates = counts.filter(col("baskets") + max_extra_count >= min_count)
        probes = candidates.select(
            "a",
            "b",
            "baskets",
            explode_outer(array_union("held_a", "held_b")).alias("basket"),
        )
        for side in "ab":
            memberships = self.long.select(
                "basket", col("item").alias(side), lit(True).alias(f"has_{side}")
            )
            probes = lookup_join(probes, memberships, ["basket", side])
        extra_count = count_if(col("has_a") & col("has_b"))
        return probes.groupBy("a", "b").agg(
            (F.max("baskets") + extra_count).alias("baskets")
        )


def _sorted_items() -> Column:
    return sort_array(collect_set("item")).alias("items")


def _distinct_baskets(lines: DataFrame) -> DataFrame:
    return materialise(
        lines.groupBy("basket")
        .agg(_sorted_items())
        .groupBy("items")
        .agg(count("*").alias("baskets"))
    )


def _tiled_pairs(long_rows: DataFrame) -> DataFrame:
    """Generate pairs by hashing each basket's items into blocks of about `TILE_ITEMS` and joining every pair of blocks."""
    block_counts = long_rows.groupBy("basket").agg(
        ceil(count("*") / TILE_ITEMS).alias("blocks")
    )
    replicated = lookup_join(long_rows, block_counts, "basket").selectExpr(
        "basket",
        "item",
        "pmod(xxhash64(item), blocks) AS own_block",
        "explode(sequence(0, blocks - 1)) AS other_block",
    )
    left = replicated.toDF("basket", "a", "block_a", "block_b")
    right = replicated.toDF("basket", "b", "block_b", "block_a")
    tiles = left.join(right.hint("shuffle_hash"), ["basket", "block_a", "block_b"])
    return tiles.filter("a < b").selectExpr("a", "b", "1L AS baskets")
