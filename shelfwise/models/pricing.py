"""Price response and elasticity of retail demand. Each barcode's window partition has one row per day or week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    date_sub,
    lag,
    lit,
    log,
    min_by,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    to_date,
    trunc,
    unix_date,
    when,
)

from shelfwise.conform import conform_shops
from shelfwise.functions.numbers import (
    null_to_zero,
    percent,
    ratio,
    sum_columns,
    round_float_error,
)
from shelfwise.operators.grouping import count_ids
from shelfwise.sales.lines import line_revenue
from shelfwise.sources.tables import Sources

RESPONSE_DAYS = 14
# A fit requires at least this many weeks, and at least this ratio of highest to lowest weekly price.
MIN_WEEKS = 12
MIN_PRICE_SPREAD = 1.01


def retail_lines(sources: Sources) -> DataFrame:
    """Return retail stores' receipt lines that have a barcode, across all years, with a `day` column added."""
    lines = conform_shops(
        sources.table("receipt_lines").filter(col("barcode").isNotNull()), sources
    )
    return lines.filter(~col("wholesale")).withColumn(
        "day", to_date("transaction_datetime")
    )


def detect_price_changes(sources: Sources, days: int = RESPONSE_DAYS) -> DataFrame:
    """Return each change in a barcode's prevailing price, with the units sold in the `days` before and after."""
    lines = _paid_lines(sources)
    first_day, last_day = (
        lit(day).cast("date") for day in lines.agg(F.min("day"), F.max("day")).first()
    )
    units_by_price = lines.groupBy("barcode", "day", "price_retail").agg(
        *sum_columns("quantity")
    )
    daily_sales = units_by_price.groupBy("barcode", "day").agg(
        min_by("price_retail", struct(-col("quantity"), "price_retail")).alias("price"),
        *sum_columns("quantity")
    )

    barcode_window = Window.partitionBy("barcode").orderBy("day_number")
    price_history = daily_sales.withColumn("day_number", unix_date("day")).select(
        "barcode",
        col("day").alias("change_date"),
        lag("price").over(barcode_window).alias("old_price"),
        col("price").alias("new_price"),
        null_to_zero(
            F.sum("quantity").over(barcode_window.rangeBetween(-days, -1))
        ).alias("units_before"),
        F.sum("quantity")
        .over(barcode_window.rangeBetween(0, days - 1))
        .alias("units_after"),
    )
    is_complete = (date_sub("change_date", days) >= first_day) & (
        date_add("change_date", days - 1) <= last_day
    )
    return price_history.filter(col("old_price") != col("new_price")).withColumns(
        {
            "price_pct": percent(col("new_price") - col("old_price"), "old_price"),
            "units_pct": percent(
                col("units_after") - col("units_before"), "units_before"
            ),
            "complete": is_complete,
        }
    )


def estimate_elasticities(sources: Sources, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Fit a log-log regression of weekly demand on price for each barcode whose price has varied.

    Demand is normalised by the chain's receipt count, so that busy weeks are not mistaken for a price effect.
    """
    lines = _paid_lines(sources).withColumn("week", trunc("day", "week"))
    weekly_receipts = count_ids(
        lines, {"week": ("week",)}, "transaction_id", "receipts"
    )
    weekly_sales = lines.groupBy("barcode", "week").agg(
        *sum_columns("quantity"), F.sum(line_revenue()).alias("revenue")
    )

    price = ratio("revenue", "quantity")
    demand = ratio("quantity", "receipts")
    y, x = log(demand), log(price)
    price_spread, demand_spread = (
        round_float_error(F.max(value) / F.min(value)) for value in (price, demand)
    )
    # Safe to broadcast: there is one row per calendar week, regardless of the number of lines.
    observations = weekly_sales.join(broadcast(weekly_receipts), "week")
    fits = observations.groupBy("barcode").agg(
        count("*").cast("int").alias("weeks"),
        regr_slope(y, x).alias("elasticity"),
        regr_intercept(y, x).alias("intercept"),
        when(demand_spread > 1, regr_r2(y, x)).alias("r_squared"),
        price_spread.alias("price_spread"),
    )
    return fits.filter(
        (col("weeks") >= min_weeks) & (col("price_spread") >= MIN_PRICE_SPREAD)
    ).drop("price_spread")


def _paid_lines(sources: Sources) -> DataFrame:
    return retail_lines(sources).filter(
        (col("quantity") > 0) & (col("price_retail") > 0)
    )
