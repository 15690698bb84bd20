"""Approximate distinct counts and quantiles, which cannot be derived exactly from the stored cubes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    explode,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    percentile_approx,
)

from shelfwise.operators.grouping import aggregate_by_grain
from shelfwise.sales.marts import Sales

# 2^14 registers: at most 16 KB per sketch, and a standard error below 1%.
SKETCH_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def receipt_sketches(sales: Sales) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of receipt IDs for each month, store and category."""
    return sales.lines.groupBy("mo", "store", "category").agg(
        hll_sketch_agg("transaction_id", SKETCH_BITS).alias("sketch")
    )


def estimate_receipt_counts(sketches: DataFrame, *keys: str) -> DataFrame:
    """Estimate distinct receipt counts by `keys` from any subset of `receipt_sketches` rows."""
    return sketches.groupBy(*keys).agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("receipts")
    )


def category_pair_receipts(sketches: DataFrame) -> DataFrame:
    """Receipts that hold either of two categories, per month and, with null `mo`, for the year."""
    grains = {"month": ("category", "mo"), "year": ("category",)}
    merged_sketches = aggregate_by_grain(
        sketches, grains, hll_union_agg("sketch").alias("sketch")
    )
    categories = sketches.agg(collect_set("category")).scalar()
    # Replicate each sketch only to the pairs that include its category, so each output row merges at most two.
    pair_sketches = merged_sketches.withColumn("categories", categories).withColumn(
        "other", explode("categories")
    )
    pair_keys = {
        "category_a": least("category", "other"),
        "category_b": greatest("category", "other"),
    }
    return estimate_receipt_counts(
        pair_sketches.withColumns(pair_keys), *pair_keys, "mo"
    )


def receipt_quantiles(sales: Sales) -> DataFrame:
    """Return approximate `QUANTILES` of receipt totals for each store, per month and for the year (null `mo`)."""
    receipt_totals = sales.plain_lines.groupBy("store", "mo", "transaction_id").agg(
        F.sum("revenue").cast("double").alias("total")
    )
    store_stats = aggregate_by_grain(
        receipt_totals,
        {"month": ("store", "mo"), "year": ("store",)},
        count("*").alias("receipts"),
        percentile_approx("total", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_columns = (
        get("quantiles", index).alias(name) for index, name in enumerate(QUANTILES)
    )
    return store_stats.select("store", "mo", "receipts", *quantile_columns)
