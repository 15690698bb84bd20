"""Control totals aggregated directly from receipt lines, used to reconcile filtered reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfwise.functions.goods import NO_BRAND
from shelfwise.functions.numbers import sum_or_zero, sum_columns
from shelfwise.operators.shaping import explode_by_conditions, with_empty_groups
from shelfwise.sales.labels import aggregate_with_labels
from shelfwise.sales.marts import Sales
from shelfwise.slicing.filters import Slice
from shelfwise.slicing.presets import top_values_by_revenue, get_first_stores
from shelfwise.sources.folders import materialise

CONTROL_MONTH = 3


def control_totals(sales: Sales, period_end: date | None = None) -> DataFrame:
    """Compute revenue for seven filter combinations through `period_end` (default: the day before the last sale).

    The cutoff keeps the totals comparable with a report built before the latest lines were loaded.
    """
    if period_end is None and sales.period.end:
        period_end = sales.period.end - timedelta(days=1)
    cutoff_date = lit(period_end).cast("date")
    # Only the control month needs its own group; all other months become null.
    period_columns = {
        "in_period": col("sale_date") <= cutoff_date,
        "mo": when(col("mo") == CONTROL_MONTH, col("mo")),
    }
    products_df = aggregate_with_labels(
        sales.plain_lines.withColumns(period_columns),
        sales.sources,
        "store",
        *period_columns
    )
    revenue_df = materialise(
        products_df.groupBy("store", "category", "supplier", *period_columns).agg(
            *sum_columns("revenue")
        )
    )

    store, supplier, category = _choose_filter_values(revenue_df)
    control_slices = {
        "network": Slice(),
        "store": Slice(stores=[store]),
        "supplier": Slice(suppliers=[supplier]),
        "category_supplier": Slice(categories=[category], suppliers=[supplier]),
        "store_category": Slice(stores=[store], categories=[category]),
        "store_supplier": Slice(stores=[store], suppliers=[supplier]),
        "store_month": Slice(stores=[store], months=[CONTROL_MONTH]),
    }
    conditions = {
        name: selection.condition() for name, selection in control_slices.items()
    }
    exploded_df = with_empty_groups(
        explode_by_conditions(revenue_df.filter("in_period"), "control", conditions),
        "control",
        control_slices,
    )
    return exploded_df.groupBy("control").agg(
        lit(store).cast("string").alias("store"),
        lit(supplier).cast("string").alias("supplier"),
        lit(category).cast("string").alias("category"),
        cutoff_date.alias("period_end"),
        sum_or_zero("revenue").alias("revenue"),
    )


def _choose_filter_values(
    revenue_df: DataFrame,
) -> tuple[str | None, str | None, str | None]:
    """Return a store, a brand that spans multiple categories, and that brand's top category.

    A multi-category brand ensures that a report ignoring one of two filters produces a detectably wrong total.
    """
    branded_df = revenue_df.filter(col("supplier") != NO_BRAND)
    brand_totals_df = branded_df.groupBy("supplier").agg(
        *sum_columns("revenue"), (F.min("category") != F.max("category")).alias("broad")
    )
    (supplier,) = top_values_by_revenue(brand_totals_df.filter("broad"), "supplier", 1)
    (category,) = top_values_by_revenue(
        Slice(suppliers=[supplier]).of(branded_df), "category", 1
    )
    (store,) = get_first_stores(revenue_df, 1)
    return store, supplier, category
