"""Entry points for incremental jobs. Each takes a SparkSession and the source data directory.

Pass the same `output_dir` on every run to resume from the previous one.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwise.ingest.current import open_sources_and_warehouse
from shelfwise.operators.shaping import cast_decimals_to_double
from shelfwise.sources.tables import REPORT_YEAR
from shelfwise.streaming import tables
from shelfwise.streaming.incremental import IncrementalMonthMart


def sales_mart_catch_up(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    output_dir: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Merge the receipt lines that arrived since the last run into the stored monthly mart, and return it.

    `through` is the last arrival date to include and defaults to the latest. A date can be processed while
    its lines are still arriving. All months are labelled using the current assortment matrix.
    """
    mart = IncrementalMonthMart(
        *open_sources_and_warehouse(spark, data_dir, output_dir, year)
    )
    mart.catch_up(through)
    return cast_decimals_to_double(mart.labelled())


def stream_store_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest new receipt lines and return the line count, receipt count and revenue per shop and hour.

    Late-arriving lines are always included, and a receipt is counted once even if its lines span batches.
    """
    sources, warehouse = open_sources_and_warehouse(spark, data_dir, output_dir)
    return cast_decimals_to_double(
        tables.update_store_hours(sources, warehouse, files_per_batch)
    )


def stream_last_sale(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest new receipt lines and return the latest sale time and price per barcode and site."""
    sources, warehouse = open_sources_and_warehouse(spark, data_dir, output_dir)
    return cast_decimals_to_double(
        tables.update_last_sales(sources, warehouse, files_per_batch)
    )


def stream_purchase_matching(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest new purchase lines and ledger documents, and return each document's reconciliation status.

    Either side may arrive first. Once both are present, a difference below 0.5% is "ok", below 2% is "warn",
    and anything else is "bad".
    """
    sources, warehouse = open_sources_and_warehouse(spark, data_dir, output_dir, year)
    return cast_decimals_to_double(
        tables.update_purchase_matches(sources, warehouse, files_per_batch)
    )
