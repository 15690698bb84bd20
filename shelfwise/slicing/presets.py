"""Default slices and report requests. Slice filter values are derived from the data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from shelfwise.concurrency import run_concurrently
from shelfwise.functions.goods import OWN_PRODUCTION
from shelfwise.functions.numbers import sum_columns
from shelfwise.sales.marts import Sales
from shelfwise.slicing.builder import Request
from shelfwise.slicing.filters import Slice

DEFAULT_REQUESTS = {
    "category_profit": Request(
        "sales", "profit", "category", first_month=3, last_month=5
    ),
    "own_made_units": Request(
        "sales", "quantity", "store", selection=Slice(categories=OWN_PRODUCTION)
    ),
    "product_stores": Request(
        "sales", "revenue", "product_name", "store", first_month=7, last_month=8
    ),
    "brand_purchases": Request("purchases", "amount", "supplier", last_month=6),
    "product_units": Request("purchases", "quantity", "product_name"),
    "site_markup": Request(
        "purchases", "markup", "store", "category", first_month=4, last_month=8
    ),
}


def default_slices(sales: Sales) -> dict[str, Slice]:
    """Build nine slices that together cover every sales filter, using the first stores and top categories."""
    (first_store, second_store, third_store), categories, suppliers = (
        _default_filter_values(sales)
    )
    return {
        "all": Slice(),
        "one_store": Slice(stores=[first_store]),
        "three_stores": Slice(stores=[first_store, second_store, third_store]),
        "month_store": Slice(months=[3], stores=[first_store]),
        "category_supplier": Slice(categories=categories[:1], suppliers=suppliers),
        "stores_categories_month": Slice(
            months=[5], stores=[first_store, second_store], categories=categories
        ),
        "search": Slice(search="lager", in_matrix=True),
        "class_store": Slice(abc_classes=["A"], stores=[third_store]),
        "wholesale": Slice(wholesale=True),
    }


def default_stock_slices(sales: Sales) -> dict[str, Slice]:
    """Build six stock slices using the same stores, categories and supplier as `default_slices`."""
    stores, categories, suppliers = _default_filter_values(sales)
    return {
        "all": Slice(),
        "one_store": Slice(stores=stores[:1]),
        "three_stores": Slice(stores=stores),
        "category": Slice(categories=categories[:1]),
        "supplier": Slice(suppliers=suppliers),
        "stores_categories": Slice(stores=stores, categories=categories),
    }


def get_first_stores(df: DataFrame, count: int) -> list[str | None]:
    """Return the first `count` stores ordered by name, padded with None."""
    return _take_padded(df.select("store").distinct().orderBy("store"), count)


def top_values_by_revenue(df: DataFrame, column: str, count: int) -> list[str | None]:
    """Return the top `count` values of `column` by revenue, padded with None."""
    return _take_padded(
        df.groupBy(column)
        .agg(*sum_columns("revenue"))
        .orderBy(desc("revenue"), column),
        count,
    )


def _default_filter_values(sales: Sales) -> tuple[list[str | None], ...]:
    """The first three shops, the top two categories, and the top category's top supplier."""
    stores, categories = run_concurrently(
        lambda: get_first_stores(sales.plain_facts, 3),
        lambda: top_values_by_revenue(sales.products, "category", 2),
    )
    return (
        stores,
        categories,
        top_values_by_revenue(
            Slice(categories=categories[:1]).of(sales.products), "supplier", 1
        ),
    )


def _take_padded(sorted_df: DataFrame, count: int) -> list[str | None]:
    values = [row[0] for row in sorted_df.take(count)]
    return values + [None] * (count - len(values))
