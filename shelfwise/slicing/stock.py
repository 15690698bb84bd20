"""Filtered stock metrics. All slices are computed together, in total and by dimension."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from shelfwise.functions.numbers import ratio, sum_columns
from shelfwise.inventory import shortages, turnover, writeoffs
from shelfwise.inventory.marts import dead_stock
from shelfwise.operators.grouping import (
    aggregate_by_grain,
    dimension_grains,
    with_dimension_member,
)
from shelfwise.operators.shaping import (
    explode_by_conditions,
    merge_on_keys,
    union_by_name,
    with_empty_groups,
)
from shelfwise.sales.marts import Sales
from shelfwise.sales.summaries import SALES_DIMENSIONS
from shelfwise.slicing.filters import Slice, with_filter_flags
from shelfwise.sources.tables import Sources

# A DataFrame and a mapping from each measure name to the SQL expression to sum.
MeasureSource = tuple[DataFrame, Mapping[str, str]]


def summarise_losses(
    sales: Sales, positions_df: DataFrame, slices: Mapping[str, Slice]
) -> DataFrame:
    """Aggregate dead stock, shortages and store write-offs per slice, given materialised stock positions.

    Filters only select positions: dead stock status, shortage status and prices are determined chain-wide.
    """
    shortages_df = shortages.priced(
        shortages.out_of_stock(positions_df),
        sales.totals("product_name"),
        "category",
        "supplier",
    )
    writeoffs_df = writeoffs.read_store_writeoffs(sales.sources).filter(
        "store IS NOT NULL"
    )
    measure_sources = [
        (dead_stock(positions_df), {"dead_positions": "1", "dead_value": "value"}),
        (shortages_df, {"shortages": "1", "lost_revenue": "lost_revenue"}),
        (writeoffs_df, {"writeoff_count": "1", "writeoffs": "amount_cost"}),
    ]
    return _aggregate_by_slice(measure_sources, slices, sales.sources).fillna(0)


def summarise_efficiency(sales: Sales, slices: Mapping[str, Slice]) -> DataFrame:
    """Compute stock turnover, days on hand and GMROI. These span the full period, so month filters are unsupported."""
    measure_sources = [
        (sales.facts.drop("mo"), {"revenue": "revenue", "profit": "profit"}),
        (
            turnover.get_monthly_shop_movements(sales.sources),
            {"sales_cost": "sales_cost", "stock_sum": "(start_cost + end_cost) / 2"},
        ),
    ]
    average_stock = when(col("stock_sum") > 0, turnover.average_stock(sales.period))
    metrics = {
        "average_stock": average_stock,
        **turnover.turnover_metrics(sales.period),
        "gmroi": ratio("profit", average_stock),
    }
    return _aggregate_by_slice(measure_sources, slices, sales.sources).withColumns(
        metrics
    )


def _aggregate_by_slice(
    measure_sources: Sequence[MeasureSource],
    slices: Mapping[str, Slice],
    sources: Sources,
) -> DataFrame:
    """Aggregate each slice by `dimension` and `member`, always with a total row. Measures with no input are null."""
    conditions = {name: selection.condition() for name, selection in slices.items()}
    preaggregated_df = union_by_name(
        explode_by_conditions(
            with_filter_flags(df, slices.values(), sources), "slice", conditions
        )
        .groupBy("slice", *SALES_DIMENSIONS)
        .agg(
            *(
                expr(f"sum({sql_expr}) AS {measure}")
                for measure, sql_expr in measures.items()
            )
        )
        for df, measures in measure_sources
    )
    grains = {"total": ("slice",), **dimension_grains(SALES_DIMENSIONS, "slice")}
    totals_df = aggregate_by_grain(
        preaggregated_df,
        grains,
        *sum_columns(
            *(measure for _, measures in measure_sources for measure in measures)
        ),
    )
    members_df = with_dimension_member(
        with_empty_groups(totals_df, "slice", slices), SALES_DIMENSIONS
    )
    return merge_on_keys(
        [members_df.fillna({"dimension": "total", "member": "all"})],
        ["slice", "dimension", "member"],
    )
