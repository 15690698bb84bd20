"""Exact distinct receipt counts. A receipt can contain many products, so the counts are not additive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_distinct

from shelfwise.functions.numbers import sum_or_zero, sum_columns
from shelfwise.operators.distinct import count_values
from shelfwise.operators.grouping import (
    Grains,
    aggregate_by_grain,
    count_ids,
    grain_keys,
)
from shelfwise.operators.shaping import merge_on_keys, with_empty_groups
from shelfwise.sales.lines import MEASURES, sum_measures

CUBE_KEYS = ("mo", "store", "category", "supplier", "dow", "hr", "kitchen")
CUBE_GRAINS = {
    "total": (),
    "mo": ("mo",),
    "category": ("category",),
    "store": ("store",),
    "supplier": ("supplier",),
    "category+mo": ("category", "mo"),
    "store+mo": ("store", "mo"),
    "supplier+mo": ("supplier", "mo"),
    "store+dow+hr": ("store", "dow", "hr"),
    "kitchen": ("kitchen",),
    "kitchen+store": ("kitchen", "store"),
    "store+category+mo": ("store", "category", "mo"),
    "store+supplier+mo": ("store", "supplier", "mo"),
}
# Keys that usually vary between the lines of a receipt.
PRODUCT_KEYS = {"category", "supplier", "product_name", "barcode"}


def count_receipts(lines: DataFrame, grains: Grains) -> DataFrame:
    """Count distinct receipts and sum revenue at each grain.

    Partial aggregation removes few rows at grains with a product key, so multiple such grains share one shuffle.
    """
    product_grain_count = sum(
        not PRODUCT_KEYS.isdisjoint(keys) for keys in grains.values()
    )
    count_fn = count_values if product_grain_count > 1 else count_ids
    return count_fn(lines, grains, "transaction_id", "receipts", summing=["revenue"])


def build_receipt_cube(lines: DataFrame) -> DataFrame:
    """Compute receipt counts and revenue at all `CUBE_GRAINS` in one scan. Empty input still yields the total row."""
    counts = with_empty_groups(count_receipts(lines, CUBE_GRAINS), "grain", ["total"])
    return counts.groupBy("grain", *CUBE_KEYS).agg(
        sum_or_zero("receipts").alias("receipts"), *sum_columns("revenue")
    )


def summarise(
    facts: DataFrame, receipt_counts: DataFrame, grains: Grains, *key_measures: Column
) -> DataFrame:
    """Combine totals, distinct barcode counts (`skus`) and the given receipt counts at each grain.

    Each kind of metric is aggregated separately, since a single aggregation with several distinct counts would
    replicate every row, monetary columns included, per grain and count. `key_measures` may use only the grain keys.
    """
    keys = grain_keys(grains)
    parts = [
        aggregate_by_grain(
            sum_measures(facts, *keys), grains, *sum_columns(*MEASURES), *key_measures
        ),
        aggregate_by_grain(facts, grains, count_distinct("barcode").alias("skus")),
        receipt_counts.drop("revenue"),
    ]
    return merge_on_keys(parts, ["grain", *keys])
