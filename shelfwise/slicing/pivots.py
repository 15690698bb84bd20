"""Tables with fixed columns. Their values are always given, so no pivot runs a job to find them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, when

from shelfwise.concurrency import run_concurrently
from shelfwise.functions.dates import filter_by_year
from shelfwise.functions.numbers import Ratio, percent, sum_or_zero
from shelfwise.operators.grouping import aggregate_by_dimension
from shelfwise.sales.marts import Sales
from shelfwise.sales.period import Period
from shelfwise.sales.trends import direction
from shelfwise.slicing.builder import METRICS
from shelfwise.slicing.filters import UNFILTERED, Slice
from shelfwise.sources.folders import materialise
from shelfwise.sources.tables import Sources
from shelfwise.suppliers.purchases import purchase_lines

PRODUCT_DIMENSIONS = {
    "product": "product_name",
    "category": "category",
    "supplier": "supplier",
}
STORE_DIMENSIONS = {"store": "store"}
MONTH_COLUMNS = {month: f"m{month:02}" for month in range(1, 13)}
# The growth within which a row counts as flat.
FLAT_GROWTH_THRESHOLD = 0.05


def pivot_sales_by_month(sales: Sales, measure: str = "revenue") -> DataFrame:
    """A measure of each product, category, supplier and shop with months as columns; then share, margin and trend."""
    amounts = {
        "amount": _validate_measure(measure, "sales"),
        "gain": "profit",
        "base": "revenue",
    }
    goods = _aggregate_monthly(
        sales.totals(*PRODUCT_DIMENSIONS.values(), "mo"), PRODUCT_DIMENSIONS, amounts
    )
    shops = _aggregate_monthly(sales.totals("store", "mo"), STORE_DIMENSIONS, amounts)
    table, period = run_concurrently(
        lambda: _pivot_months(goods.unionByName(shops), "margin_pct"),
        lambda: sales.period,
    )
    return table.withColumn("trend", _trend(period))


def pivot_purchases_by_month(
    sources: Sources, selection: Slice = UNFILTERED, measure: str = "amount"
) -> DataFrame:
    """The same table for purchases, with the markup in place of the margin."""
    amounts = {
        "amount": _validate_measure(measure, "purchases"),
        "gain": "markup",
        "base": "amount",
    }
    monthly = _aggregate_monthly(
        selection.of(purchase_lines(sources), sources),
        PRODUCT_DIMENSIONS | STORE_DIMENSIONS,
        amounts,
    )
    delivered = filter_by_year(
        sources.table("purchase_lines"), "incoming_datetime", sources.year
    )
    table, period = run_concurrently(
        lambda: _pivot_months(monthly, "markup_pct"),
        lambda: Period.of(delivered, to_date("incoming_datetime")),
    )
    return table.withColumn("trend", _trend(period))


def build_crosstab(
    rows: DataFrame,
    row_dimension: str,
    column_dimension: str,
    columns: Mapping[object, str],
    amount: str = "revenue",
) -> DataFrame:
    """`amount` by two dimensions. `columns` maps the values to show to their column names."""
    shown = rows.filter(col(column_dimension).isin(list(columns)))
    table = materialise(
        shown.groupBy(row_dimension).agg(
            *_pivot_columns(amount, column_dimension, columns)
        )
    )
    return table.withColumn(
        "share_pct", percent("total", table.agg(F.sum("total")).scalar())
    )


def _validate_measure(measure: str, source: str) -> str:
    if measure not in METRICS[source]:
        raise ValueError(f"measure must be one of: {', '.join(METRICS[source])}")
    return measure


def _aggregate_monthly(
    rows: DataFrame, dimensions: Mapping[str, str], amounts: Mapping[str, str]
) -> DataFrame:
    return aggregate_by_dimension(
        rows,
        dimensions,
        *(F.sum(column).alias(name) for name, column in amounts.items()),
        per=["mo"],
    )


def _pivot_months(monthly: DataFrame, gain_pct: str) -> DataFrame:
    figures = (
        *_pivot_columns("amount", "mo", MONTH_COLUMNS),
        percent(F.sum("gain"), F.sum("base")).alias(gain_pct),
    )
    members = materialise(monthly.groupBy("dimension", "member").agg(*figures))
    whole = members.filter("dimension = 'store'").agg(F.sum("total")).scalar()
    return members.select(
        *members.columns[:-1], percent("total", whole).alias("share_pct"), gain_pct
    )


def _pivot_columns(
    amount: str, dimension: str, columns: Mapping[object, str]
) -> list[Column]:
    """One sum per shown value of the dimension, and their `total`."""
    cells = [
        sum_or_zero(amount, where=col(dimension) == value).alias(name)
        for value, name in columns.items()
    ]
    return [*cells, sum_or_zero(amount).alias("total")]


def _trend(period: Period) -> Column:
    """The last two complete months against the first two."""
    months = [col(MONTH_COLUMNS[month]) for month in period.complete_months]
    if len(months) < 3:
        return lit("flat")
    early = months[0] + months[1]
    late = months[-2] + months[-1]
    return when(
        early > 0, direction(Ratio(late - early, early), FLAT_GROWTH_THRESHOLD)
    ).otherwise("flat")
