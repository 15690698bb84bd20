"""ABC classification by revenue share and XYZ classification by revenue variability.

`store_sales` is aggregated by product name and store, with product labels; `monthly_sales` by product name and month.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count,
    explode,
    lit,
    sequence,
    stddev_pop,
    when,
)

from shelfwise.concurrency import run_concurrently
from shelfwise.functions.numbers import (
    Ratio,
    percent,
    ratio,
    sum_columns,
    round_float_error,
)
from shelfwise.functions.text import first_matching_label
from shelfwise.operators.grouping import aggregate_by_dimension, aggregate_by_grain
from shelfwise.operators.ranking import with_running_totals
from shelfwise.sales.lines import MEASURES, margin_pct
from shelfwise.sources.folders import materialise

# Upper bound of each class: cumulative revenue share for ABC, coefficient of variation for XYZ.
ABC_THRESHOLDS = {"A": 0.8, "B": 0.95}
XYZ_THRESHOLDS = {"X": 0.4, "Y": 0.8}
# Products sold in less than this share of the complete months are class Z regardless of variation.
MIN_MONTH_SHARE = 0.6
PARETO_POINTS = 200


def with_abc(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add `cum_share` and `abc` columns based on `revenue`. Rows with equal revenue get the same class."""
    cum_share = Ratio.of("running_revenue", "total_revenue")
    return with_running_totals(df, ["revenue"], -col("revenue"), partition_by).select(
        *df.columns,
        ratio(cum_share.part, cum_share.whole).alias("cum_share"),
        first_matching_label(
            {
                label: cum_share <= threshold
                for label, threshold in ABC_THRESHOLDS.items()
            },
            "C",
        ).alias("abc"),
    )


def abc(store_sales: DataFrame) -> DataFrame:
    """Return each product's totals, store count and ABC class."""
    product_keys = ("product_name", "category", "supplier")
    totals = store_sales.groupBy(*product_keys).agg(
        *sum_columns(*MEASURES), count("*").alias("stores")
    )
    return with_abc(
        materialise(totals.select(*product_keys, *MEASURES, margin_pct(), "stores"))
    )


def xyz(monthly_sales: DataFrame) -> DataFrame:
    """Return each product's XYZ class from materialised sales, excluding the last month as it is usually incomplete."""
    last_month = monthly_sales.agg(F.max("mo")).first()[0] or 1
    complete_month_revenue = when(col("mo") < last_month, col("revenue"))
    product_stats = monthly_sales.groupBy("product_name").agg(
        count(complete_month_revenue).cast("int").alias("months"),
        ratio(F.sum(complete_month_revenue), count(complete_month_revenue)).alias(
            "mean_revenue"
        ),
        stddev_pop(complete_month_revenue).alias("spread"),
    )
    variation = ratio("spread", "mean_revenue")
    rules = {
        "-": col("months") == 0,
        "Z": Ratio.of("months", lit(max(1, last_month - 1))) < MIN_MONTH_SHARE,
        **{
            label: round_float_error(variation) <= threshold
            for label, threshold in XYZ_THRESHOLDS.items()
        },
    }
    return product_stats.select(
        "product_name",
        "months",
        "mean_revenue",
        variation.alias("variation"),
        first_matching_label(rules, "Z").alias("xyz"),
    )


def summarise_classes(abc_products: DataFrame, xyz_products: DataFrame) -> DataFrame:
    """Aggregate product count, revenue and profit by ABC class and by ABC/XYZ combination."""
    products = abc_products.join(xyz_products, "product_name")
    grains = {"combination": ("abc", "xyz"), "class": ("abc",)}
    class_totals = aggregate_by_grain(
        products,
        grains,
        count("*").alias("products"),
        *sum_columns("revenue", "profit"),
    )
    share_pct = percent("revenue", F.sum("revenue").over(Window.partitionBy("grain")))
    return (
        class_totals.withColumn("share_pct", share_pct)
        .drop("grain")
        .fillna({"xyz": "all"})
    )


def pareto_points(
    product_totals: DataFrame, num_points: int = PARETO_POINTS
) -> DataFrame:
    """Sample the cumulative revenue percentage at rank 1 and at about `num_points` evenly spaced ranks.

    Products tied on revenue are grouped, and each group emits the sampled ranks within its rank range.
    """
    tie_groups = product_totals.groupBy("revenue").agg(
        count("*").alias("products"), F.sum("revenue").alias("amount")
    )
    step = ceil(col("total_products") / num_points)
    last_rank = col("running_products")
    rank_offset = last_rank - col("products")
    first_multiple = rank_offset - rank_offset % step + step
    multiples = when(
        first_multiple <= last_rank, sequence(first_multiple, last_rank, step)
    ).otherwise(array())
    sampled_ranks = when(
        rank_offset == 0, array_union(array(lit(1)), multiples)
    ).otherwise(multiples)
    return with_running_totals(
        tie_groups, ["products", "amount"], -col("revenue")
    ).select(
        explode(sampled_ranks).alias("rank"),
        percent("running_amount", "total_amount").alias("cum_pct"),
        col("total_products").alias("products"),
    )


def abc_in_slices(store_sales: DataFrame) -> DataFrame:
    """Return ABC classes per store and per category, with the chain-wide class. Expects materialised input."""
    slice_totals = aggregate_by_dimension(
        store_sales,
        ["store", "category"],
        *sum_columns("revenue"),
        per=["product_name"],
    )
    product_totals = store_sales.groupBy("product_name").agg(*sum_columns("revenue"))
    slice_abc, network_abc = run_concurrently(
        lambda: with_abc(slice_totals, ["dimension", "member"]),
        lambda: with_abc(product_totals),
    )
    network_lookup = network_abc.select("product_name", col("abc").alias("network_abc"))
    return slice_abc.join(network_lookup, "product_name").select(
        *slice_abc.columns, "network_abc"
    )
