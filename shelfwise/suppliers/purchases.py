"""The purchase mart and its summaries. All sites are included because many deliveries go to the depot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, month

from shelfwise.conform import conform_all_sites, with_trade_labels
from shelfwise.functions.dates import filter_by_year
from shelfwise.functions.numbers import percent, sum_or_zero, sum_columns
from shelfwise.operators.grouping import aggregate_by_dimension
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.sizes import sort_for_compression
from shelfwise.sources.tables import Sources
from shelfwise.sources.warehouse import Warehouse

PURCHASE_MART = "purchase_line_mart"
DIMENSIONS = ("supplier", "category", "counterparty", "entity")


def read_ledger(sources: Sources, flow: str) -> DataFrame:
    """Read the report year's accounting ledger documents for `flow` and add a month column."""
    documents_df = sources.table("control_docs").filter(col("flow") == flow)
    return filter_by_year(documents_df, "doc_date", sources.year).withColumn(
        "mo", month("doc_date")
    )


def purchase_lines(sources: Sources) -> DataFrame:
    """Return the report year's purchase lines with conformed sites, labels and markup."""
    lines_df = filter_by_year(
        sources.table("purchase_lines"), "incoming_datetime", sources.year
    )
    return with_trade_labels(conform_all_sites(lines_df, sources), sources).select(
        "doc_number",
        month("incoming_datetime").alias("mo"),
        "store",
        "barcode",
        "product_name",
        "counterparty",
        "entity",
        "supplier",
        "category",
        "quantity",
        col("amount_purchase").alias("amount"),
        (col("amount_retail") - col("amount_purchase")).alias("markup"),
    )


def write_purchase_mart(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Overwrite the purchase mart with `purchase_lines` clustered by barcode, and return the stored table."""
    lines_df = filter_by_year(
        sources.table("purchase_lines"), "incoming_datetime", sources.year
    )
    sorted_df = sort_for_compression(
        lines_df, "barcode", "product_name", "supplier", "store"
    )
    return warehouse.replace(
        PURCHASE_MART, purchase_lines(sources.with_table("purchase_lines", sorted_df))
    )


def summarise_purchases(purchases_df: DataFrame, sources: Sources) -> DataFrame:
    """Aggregate monthly purchases by each of `DIMENSIONS` from the purchase lines, and by site from the ledger."""
    agg_exprs = sum_columns("amount", "markup", "quantity")
    line_totals_df = aggregate_by_dimension(
        purchases_df.groupBy(*DIMENSIONS, "mo").agg(*agg_exprs),
        DIMENSIONS,
        *agg_exprs,
        per=["mo"]
    )
    ledger_totals_df = (
        conform_all_sites(read_ledger(sources, "purchase"), sources)
        .groupBy(col("store").alias("member"), "mo")
        .agg(
            *sum_columns("amount"),
            F.sum(col("amount_retail") - col("amount")).alias("markup")
        )
    )
    return line_totals_df.unionByName(
        ledger_totals_df.withColumns({"dimension": lit("store"), "quantity": lit(0)})
    )


def bridge(purchases_df: DataFrame) -> DataFrame:
    """Return the purchase amount and distinct barcode count per counterparty, legal entity and brand."""
    return purchases_df.groupBy("counterparty", "entity", "supplier").agg(
        *sum_columns("amount"), count_distinct("barcode").alias("skus")
    )


def coverage(
    purchases_df: DataFrame, attributed_df: DataFrame, sources: Sources
) -> DataFrame:
    """One row that shows how far the purchases match the matrix, the ledger and the attributed sales."""
    brands_df = (
        sources.table("assortment_matrix")
        .select("supplier")
        .distinct()
        .withColumn("known", lit(True))
    )
    preaggregated_df = purchases_df.groupBy("counterparty", "entity", "supplier").agg(
        count("*").alias("lines"), *sum_columns("amount")
    )
    totals_df = lookup_join(preaggregated_df, brands_df, "supplier").agg(
        sum_or_zero("lines").alias("lines"),
        sum_or_zero("amount").alias("amount"),
        count_distinct("counterparty").alias("counterparties"),
        count_distinct("entity").alias("entities"),
        sum_or_zero("amount", where=col("known")).alias("matched_amount"),
    )
    ledger_amount = read_ledger(sources, "purchase").agg(sum_or_zero("amount")).scalar()
    comparison_df = totals_df.withColumns(
        {
            "matched_pct": percent("matched_amount", "amount"),
            "ledger_amount": ledger_amount,
        }
    )
    return comparison_df.withColumns(
        {
            "diff_pct": percent(col("amount") - col("ledger_amount"), "ledger_amount"),
            "attributed_revenue": attributed_df.agg(sum_or_zero("revenue")).scalar(),
            "exact_revenue": attributed_df.agg(sum_or_zero("exact_revenue")).scalar(),
        }
    )
