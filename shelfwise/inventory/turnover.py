"""Inventory value, turnover and gross margin return on inventory (GMROI)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    lag,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from shelfwise.conform import conform_all_sites, conform_shops, with_barcode_labels
from shelfwise.functions.numbers import percent, ratio, sum_or_zero, sum_columns
from shelfwise.inventory.marts import is_in_stock, stock_value
from shelfwise.operators.grouping import aggregate_by_dimension, aggregate_by_grain
from shelfwise.sales.period import Period
from shelfwise.slicing.filters import UNFILTERED, Slice
from shelfwise.sources.tables import Sources


def get_monthly_shop_movements(sources: Sources) -> DataFrame:
    """Return the report year's shop stock movements by month and barcode, with barcode labels."""
    movements = sources.table("turnover_months").filter(col("yr") == sources.year)
    return with_barcode_labels(conform_shops(movements, sources), sources)


def compute_stock_turns(
    sources: Sources, period: Period, selection: Slice = UNFILTERED
) -> DataFrame:
    """Compute stock turns and days on hand over the sales period, by category, shop and supplier.

    `stock_sum` is the sum of monthly average stock values, so cost of sales divided by it is a monthly rate.
    Multiplying that rate by the number of months gives the turns for the period.
    """
    dimensions = ["category", "store", "supplier"]
    preaggregated = (
        selection.of(get_monthly_shop_movements(sources))
        .groupBy(*dimensions)
        .agg(
            *sum_columns("sales_cost"),
            F.sum(col("start_cost") + col("end_cost")).alias("both_ends")
        )
    )
    totals = aggregate_by_dimension(
        preaggregated,
        dimensions,
        *sum_columns("sales_cost"),
        (F.sum("both_ends") / 2).alias("stock_sum")
    )
    return totals.filter("stock_sum > 0").withColumns(
        {"monthly_rate": _monthly_turnover_rate(), **turnover_metrics(period)}
    )


def turnover_metrics(period: Period) -> dict[str, Column]:
    """Return `period_turns` and `shelf_days` expressions derived from `sales_cost` and `stock_sum`."""
    turns = _monthly_turnover_rate() * len(period.months)
    return {
        "period_turns": turns,
        "shelf_days": when(turns > 0, len(period.days) / turns),
    }


def average_stock(period: Period) -> Column:
    """Return the period's average stock value from the `stock_sum` column of `compute_stock_turns`."""
    return ratio("stock_sum", lit(len(period.months)))


def compute_gmroi(profits: DataFrame, turns: DataFrame, period: Period) -> DataFrame:
    """Divide gross profit by average stock value for the shop and category rows of `profits`."""
    joined = profits.filter("dimension IN ('store', 'category')").join(
        turns, ["dimension", "member"], "left"
    )
    metrics = joined.select(
        "dimension", "member", "profit", average_stock(period).alias("average_stock")
    )
    return metrics.withColumn("gmroi", ratio("profit", "average_stock"))


def compute_value_history(sources: Sources) -> DataFrame:
    """Compute stock totals by site and snapshot date, with chain-wide totals under a null `store`.

    Sites missing from a snapshot are zero-filled, so an incomplete load shows as a drop in value.
    """
    snapshots = sources.table("stock_snapshots")
    in_stock = is_in_stock()
    totals = aggregate_by_grain(
        conform_all_sites(snapshots, sources),
        {"site": ("snapshot_date", "store"), "chain": ("snapshot_date",)},
        count_distinct(when(in_stock, col("barcode"))).alias("barcodes"),
        sum_or_zero("quantity", where=in_stock).alias("quantity"),
        sum_or_zero(stock_value(), where=in_stock).alias("value"),
    )
    totals_by_date = map_from_entries(
        collect_list(struct("snapshot_date", struct("barcodes", "quantity", "value")))
    )
    dates = snapshots.agg(collect_set("snapshot_date")).scalar()
    sites = (
        totals.groupBy("store")
        .agg(totals_by_date.alias("by_date"))
        .withColumn("dates", dates)
    )
    date_spine = sites.select(
        explode("dates").alias("snapshot_date"), "store", "by_date"
    )
    filled = date_spine.withColumn(
        "cell", try_element_at("by_date", col("snapshot_date"))
    )
    history = filled.select("snapshot_date", "store", "cell.*").fillna(0)

    previous_value = lag("value").over(
        Window.partitionBy("store").orderBy("snapshot_date")
    )
    return history.withColumn(
        "change_pct", percent(col("value") - previous_value, previous_value)
    )


def _monthly_turnover_rate() -> Column:
    return when(col("stock_sum") > 0, ratio("sales_cost", "stock_sum"))
