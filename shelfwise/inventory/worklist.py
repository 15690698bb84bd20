"""Work lists for buyers: filtered stale stock with categories, ranked by descending value."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, struct

from shelfwise.concurrency import run_concurrently
from shelfwise.conform import with_barcode_labels, with_shop_flag
from shelfwise.functions.numbers import sum_or_zero, sum_columns
from shelfwise.inventory.marts import RECENT_DAYS
from shelfwise.inventory.stale import NO_SUPPLIER
from shelfwise.operators.ranking import with_rank
from shelfwise.operators.shaping import explode_by_conditions, with_empty_groups
from shelfwise.slicing.filters import Slice, with_filter_flags
from shelfwise.sources.tables import Sources

LIST_COLUMNS = (
    "slice",
    "barcode",
    "store",
    "product_name",
    "category",
    "supplier",
    "quantity",
    "value",
    "idle_days",
)


@dataclass(frozen=True)
class StaleSlice(Slice):
    """Stale stock filters. `suppliers` matches the latest delivery's supplier; `technical` goods are not for sale."""

    min_idle_days: int = RECENT_DAYS
    shops_only: bool = True
    technical: bool | None = None

    def condition(self) -> Column:
        """Combine all filters into a single predicate."""
        predicate = super().condition() & (col("idle_days") >= self.min_idle_days)
        if self.shops_only:
            predicate &= col("shop")
        return (
            predicate
            if self.technical is None
            else predicate & (col("technical") == self.technical)
        )


def with_categories(stale_stock: DataFrame, sources: Sources) -> DataFrame:
    """Add each barcode's `category` and a `shop` flag indicating whether the site is a shop."""
    labelled = with_barcode_labels(
        stale_stock.withColumnRenamed("supplier", "last_supplier"), sources
    )
    return with_shop_flag(
        labelled.drop("supplier").withColumnRenamed("last_supplier", "supplier"),
        sources,
    )


def build_default_slices(stale_stock: DataFrame) -> dict[str, StaleSlice]:
    """Build six presets that together use every filter, targeting the highest-value stale stock."""
    default_items = stale_stock.filter(StaleSlice().condition())
    (store, category), (supplier,) = run_concurrently(
        lambda: _get_top_key_by_value(default_items, "store", "category"),
        lambda: _get_top_key_by_value(
            default_items.filter(col("supplier") != NO_SUPPLIER), "supplier"
        ),
    )
    return {
        "default": StaleSlice(),
        "all_sites": StaleSlice(shops_only=False),
        "week_goods": StaleSlice(min_idle_days=7, technical=False),
        "store_category": StaleSlice(
            stores=[store], categories=[category], min_idle_days=7
        ),
        "supplier": StaleSlice(suppliers=[supplier]),
        "search": StaleSlice(search="lager"),
    }


def build_work_lists(
    stale_stock: DataFrame, slices: Mapping[str, StaleSlice], sources: Sources
) -> DataFrame:
    """Explode `with_categories` output into one row per matching slice, with its `rank` within that slice."""
    conditions = {name: selection.condition() for name, selection in slices.items()}
    work_items = explode_by_conditions(
        with_filter_flags(stale_stock, slices.values(), sources), "slice", conditions
    ).select(*LIST_COLUMNS)
    return with_rank(
        work_items, struct(-col("value"), "store", "barcode"), within=["slice"]
    )


def summarize_work_lists(
    work_items: DataFrame, slices: Mapping[str, StaleSlice]
) -> DataFrame:
    """Return the position count and total value of each work list, including empty lists."""
    aggregations = (
        count("barcode").alias("positions"),
        sum_or_zero("value").alias("value"),
    )
    return (
        with_empty_groups(work_items, "slice", slices)
        .groupBy("slice")
        .agg(*aggregations)
    )


def _get_top_key_by_value(df: DataFrame, *keys: str) -> tuple[str | None, ...]:
    top_row = (
        df.groupBy(*keys)
        .agg(*sum_columns("value"))
        .orderBy(desc("value"), *keys)
        .first()
    )
    return top_row[:-1] if top_row else (None,) * len(keys)
