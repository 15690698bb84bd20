"""Reconcile the capital tied up in inventory between the dead stock and stale stock reports.

Dead stock covers shops only, looks back from the latest sale and nets out refunds. Stale stock covers
all sites, looks back from the snapshot date, and values each snapshot row at its own cost.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from shelfwise.conform import with_shop_flag
from shelfwise.functions.numbers import sum_or_zero
from shelfwise.functions.text import first_matching_label
from shelfwise.inventory.marts import RECENT_DAYS, dead_stock
from shelfwise.operators.grouping import aggregate_by_grain
from shelfwise.operators.shaping import merge_on_keys
from shelfwise.sources.tables import Sources

VALUE_TOLERANCE = Decimal("0.005")


def summarize_differences_by_cause(
    positions: DataFrame, idle_stock: DataFrame, sources: Sources
) -> DataFrame:
    """Compare dead and stale stock values by cause, per site and overall (null `store`). Expects staged positions."""
    join_keys = ["barcode", "store"]
    inputs = [
        dead_stock(positions).selectExpr(*join_keys, "value AS dead_value"),
        idle_stock.filter(col("idle_days") >= RECENT_DAYS).selectExpr(
            *join_keys, "value AS stale_value"
        ),
        positions.filter("sold90 != 0").selectExpr(*join_keys, "true AS sold"),
    ]
    dead_or_stale = merge_on_keys(inputs, join_keys).dropna(
        "all", subset=["dead_value", "stale_value"]
    )

    diff = col("stale_value") - col("dead_value")
    causes = {
        "agree": F.abs(diff) < VALUE_TOLERANCE,
        "valuation": diff.isNotNull(),
        "dead_only": isnull("stale_value"),
        "other_site": ~col("shop"),
        "sold": col("sold"),
    }
    totals = aggregate_by_grain(
        with_shop_flag(dead_or_stale, sources).withColumn(
            "cause", first_matching_label(causes, "stale_only")
        ),
        {"site": ("store", "cause"), "chain": ("cause",)},
        count("*").alias("positions"),
        *(
            sum_or_zero(column).alias(column)
            for column in ("dead_value", "stale_value")
        ),
    )
    return totals.drop("grain").withColumn("gap", diff)
