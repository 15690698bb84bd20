"""Month-over-month and year-over-year sales trends."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, date_add, lit

from shelfwise.concurrency import run_concurrently
from shelfwise.conform import conform_shops
from shelfwise.functions.dates import filter_by_year, timestamp_ntz_literal
from shelfwise.functions.numbers import Ratio, sum_or_zero
from shelfwise.functions.text import first_matching_label
from shelfwise.operators.grouping import (
    aggregate_by_grain,
    dimension_grains,
    with_dimension_member,
)
from shelfwise.sales.lines import MEASURES, line_revenue, sum_measures
from shelfwise.sales.marts import Sales
from shelfwise.sales.receipts import count_receipts
from shelfwise.sales.summaries import SALES_DIMENSIONS
from shelfwise.sources.tables import Sources

# Maximum relative change, in either direction, for a month to count as flat.
FLAT_CHANGE_THRESHOLD = 0.02


def relative_change(current_col: str, base_col: str) -> Ratio:
    """Return the change from `base_col` to `current_col`, relative to the absolute value of the base."""
    return Ratio(col(current_col) - col(base_col), F.abs(base_col))


def direction(change: Ratio, threshold: float = FLAT_CHANGE_THRESHOLD) -> Column:
    """Classify a change as "up", "down" or "flat"; null if it is undefined."""
    return first_matching_label(
        {
            "up": change > threshold,
            "down": change < -threshold,
            "flat": change <= threshold,
        }
    )


def month_trends(sales: Sales) -> DataFrame:
    """Return monthly metrics and change from the previous calendar month, for the chain and each category, shop and supplier."""
    grains = {"network": ("mo",), **dimension_grains(SALES_DIMENSIONS, "mo")}
    summary, period = run_concurrently(
        lambda: sales.summary(grains), lambda: sales.period
    )
    previous_month_window = (
        Window.partitionBy("dimension", "member").orderBy("mo").rangeBetween(-1, -1)
    )
    series = _with_members(summary).withColumn(
        "previous", F.max("revenue").over(previous_month_window)
    )
    change = relative_change("revenue", "previous")
    return series.select(
        "dimension",
        "member",
        "mo",
        *MEASURES,
        "receipts",
        "skus",
        change.percent().alias("change_pct"),
        direction(change).alias("direction"),
        col("mo").eqNullSafe(period.partial_month).alias("partial"),
    )


def compare_months(
    sales: Sales, month: int | None = None, base_month: int | None = None
) -> DataFrame:
    """Compare revenue between any two months, for the chain and each category, shop and supplier.

    Defaults to the latest complete month and the month before it. January has no default base month.
    """
    facts, current_mo = run_concurrently(
        lambda: sales.facts,
        lambda: month or max(sales.period.complete_months, default=0),
    )
    base_mo = base_month or current_mo - 1
    totals = aggregate_by_grain(
        sum_measures(
            facts.filter(col("mo").isin(current_mo, base_mo)), *SALES_DIMENSIONS, "mo"
        ),
        {"network": (), **dimension_grains(SALES_DIMENSIONS)},
        lit(current_mo).alias("current_mo"),
        lit(base_mo or None).cast("int").alias("base_mo"),
        sum_or_zero("revenue", where=col("mo") == current_mo).alias("revenue"),
        sum_or_zero("revenue", where=col("mo") == base_mo).alias("base_revenue"),
    )
    change = relative_change("revenue", "base_revenue")
    member_totals = _with_members(totals).withColumnRenamed("current_mo", "mo")
    return member_totals.withColumns(
        {"change_pct": change.percent(), "direction": direction(change)}
    )


def compare_to_prior_year(sources: Sources) -> DataFrame:
    """Compare each month with the same days of the prior year, per shop and for the chain (null `store`)."""
    timestamp_col = "transaction_datetime"
    year = sources.year
    lines = conform_shops(
        filter_by_year(
            sources.table("receipt_lines"), timestamp_col, year, since=year - 1
        ),
        sources,
    )
    latest_sale_time = (
        filter_by_year(lines, timestamp_col, year).agg(F.max(timestamp_col)).first()[0]
    )
    prior_year_cutoff = date_add(
        add_months(timestamp_ntz_literal(latest_sale_time), -12), 1
    ).cast("timestamp_ntz")
    in_report_year = col(timestamp_col) >= timestamp_ntz_literal(date(year, 1, 1))
    comparable_lines = lines.filter(
        in_report_year | (col(timestamp_col) < prior_year_cutoff)
    ).withColumns(
        {
            "mo": F.month(timestamp_col),
            "current": in_report_year,
            "revenue": line_revenue(),
        }
    )

    receipt_counts = count_receipts(
        comparable_lines,
        {"shop": ("store", "mo", "current"), "chain": ("mo", "current")},
    )
    is_current = col("current")
    monthly_totals = receipt_counts.groupBy("store", "mo").agg(
        sum_or_zero("revenue", where=is_current).alias("revenue"),
        sum_or_zero("revenue", where=~is_current).alias("prior_revenue"),
        sum_or_zero("receipts", where=is_current).alias("receipts"),
        sum_or_zero("receipts", where=~is_current).alias("prior_receipts"),
    )
    return monthly_totals.withColumn(
        "change_pct", relative_change("revenue", "prior_revenue").percent()
    )


def _with_members(df: DataFrame) -> DataFrame:
    return with_dimension_member(df, SALES_DIMENSIONS).fillna({"member": "all"})
