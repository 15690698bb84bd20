"""Conformed receipt lines, the common input to all sales reports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, dayofweek, expr, hour, month, to_date

from shelfwise.conform import conform_shops
from shelfwise.functions.dates import filter_by_year
from shelfwise.functions.goods import is_kitchen_product
from shelfwise.functions.numbers import percent, sum_columns
from shelfwise.sources.tables import Sources

MEASURES = ("revenue", "profit", "quantity")
PRICE_COLUMNS = ("price_retail", "price_purchase")
MONTH_KEYS = ("mo", "store", "barcode", "product_name")


def line_revenue() -> Column:
    """Return a receipt line's revenue at list price."""
    return expr("quantity * price_retail")


def is_kitchen_sale() -> Column:
    """Return a predicate that matches retail sales of deli and bakery products."""
    return is_kitchen_product() & expr("NOT wholesale")


def margin_pct() -> Column:
    """Return `profit` as a percentage of `revenue`."""
    return percent("profit", "revenue").alias("margin_pct")


def latest_arrival_time(receipt_lines: DataFrame) -> datetime | None:
    """Return the latest `loaded_at` timestamp, or None if there are no lines."""
    return receipt_lines.agg(F.max("loaded_at")).first()[0]


def conformed_lines(sources: Sources) -> DataFrame:
    """Return the year's store receipt lines that have a product name, with date parts, revenue and profit."""
    return with_derived_columns(base_lines(sources))


def base_lines(sources: Sources) -> DataFrame:
    """Return `conformed_lines` with prices in place of what `with_derived_columns` adds, for a cheaper shuffle."""
    lines = filter_by_year(
        sources.table("receipt_lines"), "transaction_datetime", sources.year
    )
    return conform_shops(lines.filter("product_name IS NOT NULL"), sources).select(
        "product_name",
        "barcode",
        *PRICE_COLUMNS,
        "quantity",
        "wholesale",
        "store",
        "transaction_id",
        to_date("transaction_datetime").alias("sale_date"),
        hour("transaction_datetime").alias("hr"),
    )


def with_derived_columns(lines: DataFrame) -> DataFrame:
    """Add month, day of week, kitchen flag, revenue and profit to `base_lines`, and drop the price columns."""
    derived_columns = {
        "mo": month("sale_date"),
        "dow": dayofweek("sale_date"),
        "kitchen": is_kitchen_sale(),
        "revenue": line_revenue(),
        "profit": expr("quantity * (price_retail - price_purchase)"),
    }
    return lines.withColumns(derived_columns).drop(*PRICE_COLUMNS)


def sum_measures(sales_rows: DataFrame, *keys: str) -> DataFrame:
    """Sum revenue, profit and quantity by `keys`."""
    return sales_rows.groupBy(*keys).agg(*sum_columns(*MEASURES))


def month_cells(sales_rows: DataFrame, *labels: str) -> DataFrame:
    """Aggregate receipt lines or pre-aggregated rows by month, store, barcode, product name and any `labels`."""
    return sales_rows.groupBy(*MONTH_KEYS, *labels).agg(
        bool_or("kitchen").alias("kitchen"), *sum_columns(*MEASURES)
    )
