"""Sales net of discounts. POS data has list prices; receipt-level discounts are recorded only in the ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shelfwise.functions.numbers import percent, ratio, sum_or_zero, sum_columns
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.shaping import union_by_name
from shelfwise.sales.marts import Sales
from shelfwise.sources.folders import materialise
from shelfwise.suppliers.purchases import read_ledger

GROUP_KEYS = ("mo", "store", "category")


def net_revenue(sales: Sales) -> DataFrame:
    """Allocate each receipt's ledger discount to its lines pro rata by revenue, and aggregate by `GROUP_KEYS`.

    Discounts on receipts with no lines, or whose lines sum to zero, are reported in a single row with null keys.
    """
    ledger_discounts = materialise(
        read_ledger(sales.sources, "sale")
        .groupBy("doc_number")
        .agg(sum_or_zero("discount").alias("given"))
    )
    lines = lookup_join(
        sales.lines.withColumnRenamed("transaction_id", "doc_number"),
        ledger_discounts,
        "doc_number",
        "inner",
    )
    # Pre-aggregate so that each receipt has one row per group, regardless of its line count.
    receipt_subtotals = lines.groupBy("doc_number", "given", *GROUP_KEYS).agg(
        *sum_columns("revenue")
    )
    receipt_subtotals = materialise(
        receipt_subtotals.withColumn(
            "whole", F.sum("revenue").over(Window.partitionBy("doc_number"))
        )
    )

    allocated_discount = (col("given") * ratio("revenue", "whole")).alias("discount")
    unallocated = ledger_discounts.join(
        receipt_subtotals.filter("whole != 0"), "doc_number", "left_anti"
    )
    dfs = [
        sales.totals(*GROUP_KEYS).select(*GROUP_KEYS, "revenue"),
        receipt_subtotals.select(
            *GROUP_KEYS, col("revenue").alias("covered_revenue"), allocated_discount
        ),
        unallocated.agg(F.sum("given").cast("double").alias("discount")),
    ]
    aggregations = (
        sum_or_zero(column).alias(column)
        for column in ("revenue", "covered_revenue", "discount")
    )
    derived_columns = {
        "net_revenue": expr("revenue - discount"),
        "discount_pct": percent("discount", "covered_revenue"),
    }
    return (
        union_by_name(dfs)
        .groupBy(*GROUP_KEYS)
        .agg(*aggregations)
        .withColumns(derived_columns)
    )
