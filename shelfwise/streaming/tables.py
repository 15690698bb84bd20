"""Tables updated from incoming files with Structured Streaming.

Each job processes all available data and stops; rerunning it on the same warehouse resumes from its
checkpoint. Documents can arrive weeks late and must all be counted, so no watermark could safely evict
state. The streams are therefore stateless: each micro-batch is aggregated separately and merged into its table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    hour,
    lit,
    make_dt_interval,
    struct,
    to_date,
)

from shelfwise.audit.reconciliation import (
    union_lines_and_ledger,
    sum_by_document,
    with_match_status,
)
from shelfwise.conform import conform_all_sites, conform_shops
from shelfwise.functions.numbers import sum_columns
from shelfwise.sales.lines import line_revenue
from shelfwise.sources.folders import scratch_scope, materialise
from shelfwise.sources.merged import MergeOnReadTable
from shelfwise.sources.tables import Sources
from shelfwise.sources.warehouse import Warehouse

RECEIPT_KEYS = ("store", "day", "hr", "transaction_id")
COUNTED_RECEIPTS_SCHEMA = "store string, hr int, transaction_id bigint, day date"
STORE_HOURS_SCHEMA = "store string, hour_start timestamp_ntz, lines bigint, receipts bigint, revenue decimal(38,5)"
LAST_SALES_SCHEMA = (
    "barcode string, store string, last_sale_at timestamp_ntz, last_price decimal(14,2)"
)
PURCHASE_MATCHES_SCHEMA = (
    "doc_number bigint, our_amount decimal(24,2), ledger_amount decimal(24,2)"
)


def update_store_hours(
    sources: Sources, warehouse: Warehouse, files_per_batch: int | None = None
) -> DataFrame:
    """Update the line count, distinct receipt count and revenue per shop and hour.

    Receipts are deduplicated against earlier batches. Previously counted receipts are partitioned by
    sale date, so each batch reads only the partitions for its own dates.
    """
    hourly_table = MergeOnReadTable(
        warehouse, "store_hours", STORE_HOURS_SCHEMA, _merge_hourly_totals
    )
    receipts_table = MergeOnReadTable(
        warehouse, "store_hour_receipts", COUNTED_RECEIPTS_SCHEMA, partition_by="day"
    )

    @scratch_scope(sources.spark)
    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        receipts_df = materialise(_aggregate_receipts(batch_df))
        seen_df = receipts_table.read(
            partitions=receipts_df.agg(collect_set("day")).first()[0]
        )
        flagged_df = receipts_df.join(
            seen_df.withColumn("receipts", lit(0)), list(RECEIPT_KEYS), "left"
        ).fillna(1, "receipts")
        # Merge the totals first, so a batch retried after a failure never drops its own receipts as duplicates.
        hourly_table.merge(str(batch_id), _aggregate_by_hour(flagged_df))
        receipts_table.merge(str(batch_id), flagged_df.filter("receipts = 1"))

    _run_available_now(
        conform_shops(sources.stream("receipt_lines", files_per_batch), sources),
        hourly_table,
        merge_batch,
    )
    return hourly_table.read()


def update_last_sales(
    sources: Sources, warehouse: Warehouse, files_per_batch: int | None = None
) -> DataFrame:
    """Update the latest sale time and price per barcode and site."""
    lines_df = conform_all_sites(
        sources.stream("receipt_lines", files_per_batch).filter("barcode IS NOT NULL"),
        sources,
    )
    sales_df = lines_df.selectExpr(
        "barcode",
        "store",
        "transaction_datetime AS last_sale_at",
        "price_retail AS last_price",
    )
    table = MergeOnReadTable(warehouse, "last_sales", LAST_SALES_SCHEMA, _latest_sales)
    _run_available_now(
        sales_df,
        table,
        lambda df, batch_id: table.merge(str(batch_id), _latest_sales(df)),
    )
    return table.read()


def update_purchase_matches(
    sources: Sources, warehouse: Warehouse, files_per_batch: int | None = None
) -> DataFrame:
    """Update each purchase document's line total, ledger amount and match status.

    The two streams are unioned and summed by document, so either side can arrive first.
    """
    for name in ("purchase_lines", "control_docs"):
        sources = sources.with_table(name, sources.stream(name, files_per_batch))
    table = MergeOnReadTable(
        warehouse,
        f"purchase_matches_{sources.year}",
        PURCHASE_MATCHES_SCHEMA,
        _reconcile_documents,
    )
    combined_df = union_lines_and_ledger(sources, "purchase")
    _run_available_now(
        combined_df,
        table,
        lambda df, batch_id: table.merge(str(batch_id), sum_by_document(df)),
    )
    return table.read()


def _aggregate_receipts(lines_df: DataFrame) -> DataFrame:
    keyed_df = lines_df.withColumns(
        {"day": to_date("transaction_datetime"), "hr": hour("transaction_datetime")}
    )
    return keyed_df.groupBy(*RECEIPT_KEYS).agg(
        count("*").alias("lines"), F.sum(line_revenue()).alias("revenue")
    )


def _aggregate_by_hour(receipts_df: DataFrame) -> DataFrame:
    hour_start = col("day").cast("timestamp_ntz") + make_dt_interval(hours="hr")
    return _merge_hourly_totals(receipts_df.withColumn("hour_start", hour_start))


def _merge_hourly_totals(hours: DataFrame) -> DataFrame:
    return hours.groupBy("store", "hour_start").agg(
        *sum_columns("lines", "receipts", "revenue")
    )


def _latest_sales(sales: DataFrame) -> DataFrame:
    latest_df = sales.groupBy("barcode", "store").agg(
        F.max(struct("last_sale_at", "last_price")).alias("sale")
    )
    return latest_df.select("barcode", "store", "sale.*")


def _reconcile_documents(amounts: DataFrame) -> DataFrame:
    return with_match_status(
        amounts.groupBy("doc_number").agg(*sum_columns("our_amount", "ledger_amount"))
    )


def _run_available_now(
    stream_df: DataFrame,
    table: MergeOnReadTable,
    merge_batch: Callable[[DataFrame, int], object],
) -> None:
    checkpoint = table.warehouse.root / "checkpoints" / table.name
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint.path)
    writer.foreachBatch(merge_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
