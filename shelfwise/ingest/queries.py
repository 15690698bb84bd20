"""Spreadsheet ingestion jobs. Each takes a Spark session and the source data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfwise.ingest import matrix, stock
from shelfwise.sources.tables import Sources
from shelfwise.sources.warehouse import Warehouse


def matrix_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_barcodes: int = matrix.MIN_BARCODES,
) -> DataFrame:
    """Replace the stored matrix with the cleaned product sheet if it has enough barcodes; return its rows either way.

    The first row per barcode is kept, with strings trimmed and formatted numbers parsed. `accepted` is true if the
    sheet has at least `min_barcodes`; a shorter one was probably truncated on export and must not overwrite the matrix.
    """
    result = matrix.sync_matrix(
        Sources(spark, data_dir), Warehouse(spark, output_dir), min_barcodes
    )
    return result.rows.withColumn("accepted", lit(result.accepted))


def matrix_sheet_mirror(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a mirror of the buyers' product sheet, along with row counts by status group.

    Raw cell values are preserved, and only blank rows are dropped. Subtotal rows have a null `status_group`.
    """
    reports = Warehouse(spark, output_dir).report_set()
    mirror_df = reports.publish(
        "matrix_sheet_mirror",
        matrix.build_sheet_mirror(Sources(spark, data_dir).as_found("matrix_sheet")),
    )
    reports.publish("matrix_status_counts", matrix.count_by_status(mirror_df))
    return mirror_df


def stock_report_parse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dry-run the stock load: parse and validate every row of the pending reports.

    `verdict` is "ok" or the first check that the row fails. Files missing a date or a required column are
    listed in the `loads` report set and excluded from the result.
    """
    return stock.parse(Sources(spark, data_dir), Warehouse(spark, output_dir))


def stock_snapshot_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the pending stock reports into the snapshot table, and return the updated table.

    Valid rows are aggregated by barcode, site and date. Each affected date partition is overwritten, so a load
    can be rerun or corrected safely.
    """
    return stock.load_snapshots(
        Sources(spark, data_dir), Warehouse(spark, output_dir)
    ).drop("loaded_at")
