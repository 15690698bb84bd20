"""Filtered sales metrics. All slices are computed together from receipt lines, so results are exact."""

from collections.abc import Callable, Mapping
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from shelfwise.functions.numbers import percent, ratio, sum_or_zero, sum_columns
from shelfwise.functions.text import first_matching_label
from shelfwise.operators.grouping import (
    count_ids,
    dimension_grains,
    with_dimension_member,
)
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.shaping import (
    explode_by_conditions,
    merge_on_keys,
    with_empty_groups,
)
from shelfwise.products.classes import with_abc
from shelfwise.sales.lines import MEASURES, margin_pct, sum_measures
from shelfwise.sales.marts import Sales
from shelfwise.sales.receipts import count_receipts
from shelfwise.slicing.filters import Slice
from shelfwise.slicing.sliced import FILTERABLE_SALES_COLUMNS
from shelfwise.sources.folders import materialise

FILTER_DIMENSIONS = ("category", "supplier", "store")
TABLE_DIMENSIONS = {
    "month": "mo",
    "category": "category",
    "store": "store",
    "product": "product_name",
}


def make_slicer(
    sales: Sales, slices: Mapping[str, Slice]
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that adds `category` to unlabelled lines or facts and emits one row per matching `slice`.

    Product filters, including text search, are evaluated once per product rather than once per line.
    """
    for selection in slices.values():
        selection.check(FILTERABLE_SALES_COLUMNS)
    has_abc_filter = any(selection.abc_classes for selection in slices.values())
    products_df = with_abc(sales.products) if has_abc_filter else sales.products
    match_flags = array(*(selection.goods_condition() for selection in slices.values()))
    product_matches_df = materialise(
        products_df.select("product_name", "category", match_flags.alias("fits"))
    )
    conditions = {
        name: get("fits", index) & selection.place_condition()
        for index, (name, selection) in enumerate(slices.items())
    }
    return lambda df: explode_by_conditions(
        lookup_join(df, product_matches_df, "product_name"), "slice", conditions
    ).drop("fits")


def summarise_slices(sales: Sales, slices: Mapping[str, Slice]) -> DataFrame:
    """Return one row of KPIs per slice. The average receipt excludes wholesale unless the slice is wholesale-only."""
    explode_by_slice = make_slicer(sales, slices)
    is_retail = ~col("wholesale")
    barcode_totals_df = sum_measures(
        explode_by_slice(sales.plain_facts), "slice", "wholesale", "barcode"
    )
    measures_df = barcode_totals_df.groupBy("slice").agg(
        *sum_columns(*MEASURES),
        count_distinct("barcode").alias("skus"),
        sum_or_zero("revenue", where=is_retail).alias("retail_revenue"),
    )
    grain_counts_df = count_receipts(
        explode_by_slice(sales.plain_lines),
        {"whole": ("slice",), "by_trade": ("slice", "wholesale")},
    )
    receipt_counts_df = grain_counts_df.groupBy("slice").agg(
        sum_or_zero("receipts", where=col("grain") == "whole").alias("receipts"),
        sum_or_zero("receipts", where=is_retail).alias("retail_receipts"),
    )
    totals_df = merge_on_keys(
        [measures_df, with_empty_groups(receipt_counts_df, "slice", slices)], ["slice"]
    )
    return totals_df.fillna(0).select(
        "slice",
        *MEASURES,
        margin_pct(),
        "receipts",
        "skus",
        coalesce(
            ratio("retail_revenue", "retail_receipts"), ratio("revenue", "receipts")
        ).alias("average_receipt"),
        first_matching_label(
            {"retail": col("retail_receipts") > 0, "wholesale": col("receipts") > 0}
        ).alias("basis"),
    )


def build_breakdowns(sales: Sales, slices: Mapping[str, Slice]) -> DataFrame:
    """Aggregate each slice by month, category, store and product, with each member's share of slice revenue."""
    lines_df = make_slicer(sales, slices)(sales.plain_lines)
    grains = dimension_grains(TABLE_DIMENSIONS, "slice")
    aggregated_df = count_ids(
        lines_df, grains, "transaction_id", "receipts", summing=MEASURES
    )
    breakdown_df = materialise(
        with_dimension_member(aggregated_df, TABLE_DIMENSIONS).fillna({"profit": 0})
    )
    totals_df = (
        breakdown_df.filter("dimension = 'month'")
        .groupBy("slice")
        .agg(F.sum("revenue").alias("total"))
    )
    # Safe to broadcast: there is only one total per slice.
    return breakdown_df.join(broadcast(totals_df), "slice").select(
        "slice",
        "dimension",
        "member",
        *MEASURES,
        "receipts",
        percent("revenue", "total").alias("share_pct"),
    )


def available_filter_options(sales: Sales) -> DataFrame:
    """For each value of a filter dimension, list the co-occurring values of every other filter dimension."""
    option_structs = (
        struct(
            lit(selected_dimension).alias("chosen_dimension"),
            col(selected_dimension).alias("chosen_member"),
            lit(option_dimension).alias("option_dimension"),
            col(option_dimension).alias("option"),
        )
        for selected_dimension, option_dimension in permutations(FILTER_DIMENSIONS, 2)
    )
    return (
        sales.totals(*FILTER_DIMENSIONS)
        .select(inline(array(*option_structs)))
        .groupBy("chosen_dimension", "chosen_member", "option_dimension")
        .agg(sort_array(collect_set("option")).alias("options"))
        .withColumn("option_count", size("options"))
    )
