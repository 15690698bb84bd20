"""Source tables overridden with the latest data ingested from spreadsheets."""

from pyspark.sql import SparkSession

from shelfwise.ingest import stock
from shelfwise.ingest.matrix import MATRIX_TABLE
from shelfwise.sources.schemas import SCHEMAS
from shelfwise.sources.tables import REPORT_YEAR, Sources
from shelfwise.sources.warehouse import Warehouse


def open_sources_and_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None, year: int = REPORT_YEAR
) -> tuple[Sources, Warehouse]:
    """Return a job's sources and warehouse. Jobs that share an output directory see the same matrix and stock."""
    warehouse = Warehouse(spark, output_dir)
    return with_loaded_tables(Sources(spark, data_dir, year), warehouse), warehouse


def with_loaded_tables(sources: Sources, warehouse: Warehouse) -> Sources:
    """Override the source matrix and stock snapshots with the warehouse versions, where they exist."""
    if current_version := warehouse.current_copy(MATRIX_TABLE):
        sources = sources.with_table(
            MATRIX_TABLE, warehouse.read(current_version, SCHEMAS[MATRIX_TABLE])
        )
    if warehouse.has(stock.SNAPSHOTS_TABLE):
        snapshots = warehouse.read(stock.SNAPSHOTS_TABLE, stock.SNAPSHOT_SCHEMA)
        sources = sources.with_table(
            stock.SNAPSHOTS_TABLE, stock.cast_snapshot_numbers(snapshots)
        )
    return sources
