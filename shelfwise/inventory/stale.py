"""Stale stock (no recent sales) across all sites, including depots and service sites."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from shelfwise.conform import conform_all_sites
from shelfwise.functions.dates import between
from shelfwise.functions.goods import NOT_TECHNICAL, technical_rule
from shelfwise.functions.numbers import sum_or_zero, sum_columns
from shelfwise.functions.text import has_text
from shelfwise.inventory.marts import is_in_stock, latest_snapshot_date, stock_value
from shelfwise.operators.shaping import union_by_name
from shelfwise.operators.sizes import sort_for_compression
from shelfwise.sources.columns import select_by_name
from shelfwise.sources.tables import Sources

WINDOW_MONTHS = 12
MIN_IDLE_DAYS = 3
# Sentinel values for stock with no sales in the lookback window and with no deliveries, respectively.
NEVER_SOLD_DAYS = 999
NO_SUPPLIER = "(no supplier)"

# Candidate source column names for each field this report reads, most likely first.
SALE_FIELDS = {
    "barcode": ("barcode",),
    "store": ("store", "shop"),
    "moment": ("transaction_date", "sale_date", "doc_date", "date", "dt"),
}
DELIVERY_FIELDS = {
    "barcode": ("barcode",),
    "supplier": ("supplier", "vendor"),
    "moment": ("incoming_date", "doc_date", "date", "dt"),
}


def idle_stock(
    sources: Sources,
    as_of: date | None = None,
    window_months: int = WINDOW_MONTHS,
    min_days: int = MIN_IDLE_DAYS,
) -> DataFrame:
    """Return stock unsold for at least `min_days` days in the `as_of` snapshot, which defaults to the latest."""
    snapshot_date = lit(as_of or latest_snapshot_date(sources)).cast("date")
    snapshot = sources.table("stock_snapshots").filter(
        (col("snapshot_date") == snapshot_date) & is_in_stock()
    )
    stock = conform_all_sites(snapshot, sources).withColumn("value", stock_value())
    on_hand = stock.select("barcode", "product_name", "quantity", "value", "store")
    last_sales = _last_sales(sources, snapshot_date, window_months).dropna(
        subset=["barcode", "store"]
    )
    # Each input has few rows per barcode and site. One shuffle by barcode covers the sums and the sale and delivery lookups.
    combined = sort_for_compression(
        union_by_name([on_hand, last_sales]), "barcode"
    ).repartition("barcode")
    positions = combined.groupBy("barcode", "store").agg(
        F.min("product_name").alias("product_name"),
        *sum_columns("quantity", "value"),
        F.max("last_sale").alias("last_sale")
    )
    stale_stock = (
        positions.filter("quantity IS NOT NULL")
        .withColumn(
            "idle_days",
            coalesce(datediff(snapshot_date, "last_sale"), lit(NEVER_SOLD_DAYS)),
        )
        .filter(col("idle_days") >= min_days)
    )
    enriched = stale_stock.join(_last_deliveries(sources), "barcode", "left")
    return enriched.fillna({"product_name": "", "supplier": NO_SUPPLIER}).select(
        "barcode",
        "store",
        snapshot_date.alias("as_of"),
        "product_name",
        "quantity",
        "value",
        "last_sale",
        "idle_days",
        "supplier",
        "last_delivery",
        (technical_rule() != NOT_TECHNICAL).alias("technical"),
    )


def totals(stale_stock: DataFrame) -> DataFrame:
    """Return one row of stale stock totals, including counts of technical rows and rows without a supplier."""
    has_no_delivery = col("last_delivery").isNull()
    return stale_stock.agg(
        count("*").alias("rows"),
        sum_or_zero("value").alias("value"),
        count_distinct(when(~has_no_delivery, col("supplier"))).alias("suppliers"),
        count_if(has_no_delivery).alias("rows_without_supplier"),
        count_if("technical").alias("technical_rows"),
    )


def summarize_by_technical_rule(stale_stock: DataFrame) -> DataFrame:
    """Aggregate stale stock by site and technical goods classification rule."""
    return stale_stock.groupBy("store", technical_rule().alias("rule")).agg(
        count("*").alias("positions"), *sum_columns("value")
    )


def _last_sales(sources: Sources, as_of: Column, window_months: int) -> DataFrame:
    lines = select_by_name(sources.as_found("receipt_lines"), SALE_FIELDS)
    recent_lines = between(
        lines, "moment", add_months(as_of, -window_months), date_add(as_of, 1)
    )
    sales = conform_all_sites(
        recent_lines.withColumn("barcode", col("barcode").cast("string")), sources
    )
    return sales.groupBy("barcode", "store").agg(
        to_date(F.max("moment")).alias("last_sale")
    )


def _last_deliveries(sources: Sources) -> DataFrame:
    lines = select_by_name(sources.as_found("purchase_lines"), DELIVERY_FIELDS).filter(
        has_text("supplier")
    )
    by_supplier = lines.groupBy(
        col("barcode").cast("string").alias("barcode"), "supplier"
    ).agg(to_date(F.max("moment")).alias("last_delivery"))
    recency_key = struct(-unix_date("last_delivery"), "supplier", "last_delivery")
    latest = by_supplier.groupBy("barcode").agg(F.min(recency_key).alias("latest"))
    return latest.select("barcode", "latest.supplier", "latest.last_delivery")
