"""Data quality checks on report totals. Failures are returned as rows rather than raised."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shelfwise.functions.numbers import (
    null_to_zero,
    ratio,
    sum_or_zero,
    round_float_error,
)
from shelfwise.inventory import shortages, turnover
from shelfwise.operators.shaping import union_by_name, union_with_label
from shelfwise.products.rankings import build_store_cube
from shelfwise.sales.marts import Sales
from shelfwise.sales.summaries import dimension_totals
from shelfwise.suppliers import returns
from shelfwise.suppliers.attribution import attributed_sales
from shelfwise.suppliers.purchases import bridge

# Inclusive (min, max) bounds on the actual / expected ratio for each check.
ALLOWED_RATIOS = {
    "product_cube": (0.9995, 1.0005),
    "counterparty_sales": (0.9999, 1.0001),
    "entity_sales": (0.9999, 1.0001),
    "bridge": (0.9999, 1.0001),
    "returns": (0.9999, 1.0001),
    "purchases_to_cost": (0.6, 1.3),
    "shortages_priced": (0.9, 1.0),
    "store_gmroi": (1.0, 1.0),
}
MIN_GMROI = 0.3
MAX_GMROI = 15


def check_report_totals(
    sales: Sales, purchases: DataFrame, positions: DataFrame
) -> DataFrame:
    """Compare report totals with their expected values, returning one row per check in `ALLOWED_RATIOS`."""
    sources, period = sales.sources, sales.period
    lost_sales = shortages.priced(
        shortages.out_of_stock(positions), sales.totals("product_name")
    )
    store_gmroi = turnover.compute_gmroi(
        dimension_totals(sales, "store"),
        turnover.compute_stock_turns(sources, period),
        period,
    )
    gmroi_in_range = (col("gmroi") > MIN_GMROI) & (col("gmroi") < MAX_GMROI)
    revenue = _sum_amounts(sales.plain_facts, expected="revenue")
    check_inputs = {
        "product_cube": [
            _sum_amounts(
                build_store_cube(sales.totals("product_name", "store")),
                actual="revenue",
            ),
            revenue,
        ],
        "counterparty_sales": [
            _sum_amounts(
                attributed_sales(sales, purchases, "counterparty"), actual="revenue"
            ),
            revenue,
        ],
        "entity_sales": [
            _sum_amounts(
                attributed_sales(sales, purchases, "entity"), actual="revenue"
            ),
            revenue,
        ],
        "bridge": [
            _sum_amounts(bridge(purchases), actual="amount"),
            _sum_amounts(purchases, expected="amount"),
        ],
        "returns": [
            _sum_amounts(returns.cube(sources), actual="amount"),
            _sum_amounts(
                returns.report_year_lines(sources), expected="amount_purchase"
            ),
        ],
        "purchases_to_cost": [
            _sum_amounts(purchases, actual="amount"),
            _sum_amounts(
                sales.plain_facts, expected=col("revenue") - null_to_zero("profit")
            ),
        ],
        "shortages_priced": [
            _sum_amounts(
                lost_sales,
                actual=(col("lost_revenue") > 0).cast("int"),
                expected=lit(1),
            )
        ],
        "store_gmroi": [
            _sum_amounts(
                store_gmroi, actual=gmroi_in_range.cast("int"), expected=lit(1)
            )
        ],
    }
    combined = union_with_label(
        "check_name", {name: union_by_name(dfs) for name, dfs in check_inputs.items()}
    )
    totals = combined.groupBy("check_name").agg(
        *(sum_or_zero(column).alias(column) for column in ("actual", "expected"))
    )

    passed = expr("actual = 0 AND expected = 0")
    for name, bounds in ALLOWED_RATIOS.items():
        passed |= (col("check_name") == name) & round_float_error("ratio").between(
            *bounds
        )
    return totals.withColumn("ratio", ratio("actual", "expected")).withColumn(
        "passed", passed.eqNullSafe(True)
    )


def _sum_amounts(df: DataFrame, **amounts: Column | str) -> DataFrame:
    return df.agg(
        *(F.sum(amount).cast("double").alias(name) for name, amount in amounts.items())
    )
