"""Sync the buyer-maintained product sheet into the assortment matrix, and build a mirror of the sheet."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
    when,
)

from shelfwise.functions.numbers import parse_displayed_number
from shelfwise.functions.text import (
    blank_to_null,
    first_matching_label,
    has_text,
    trimmed,
)
from shelfwise.sources.columns import MissingColumnError, quoted_column
from shelfwise.sources.folders import materialise
from shelfwise.sources.tables import Sources
from shelfwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MATRIX_TABLE = "assortment_matrix"
MATRIX_COLUMNS = (
    "barcode",
    "supplier",
    "product_name",
    "category",
    "decision",
    "cost",
    "profit",
    "coverage",
    "status",
)
NUMBER_COLUMNS = ("cost", "profit", "coverage")
# A sheet with fewer barcodes was probably truncated on export.
MIN_BARCODES = 1500

SUBTOTAL_PREFIX = "TOTAL"
STATUS_GROUPS = ("Profitable", "Delist candidate", "Extend", "New")
NO_STATUS = "No data"


@dataclass(frozen=True)
class MatrixSyncResult:
    """The cleaned sheet, and whether it replaced the stored matrix."""

    rows: DataFrame
    accepted: bool


def select_known_columns(sheet: DataFrame) -> DataFrame:
    """Select `row_no` and any `MATRIX_COLUMNS` present, matched by normalized header and cast to string."""
    headers = {
        header.strip().lower().replace(" ", "_"): header
        for header in reversed(sheet.columns)
    }
    columns = (
        quoted_column(headers[name]).cast("string").alias(name)
        for name in MATRIX_COLUMNS
        if name in headers
    )
    return sheet.select("row_no", *columns)


def clean_sheet(sheet: DataFrame) -> DataFrame:
    """Parse the sheet into typed matrix rows and deduplicate by barcode, keeping the first row."""
    raw_df = select_known_columns(sheet)
    if "barcode" not in raw_df.columns:
        raise MissingColumnError(
            f"The product sheet has no barcode column, only {sheet.columns}."
        )
    text_cols = {
        name: blank_to_null(name)
        for name in MATRIX_COLUMNS
        if name not in NUMBER_COLUMNS
    }
    numeric_cols = {name: parse_displayed_number(name) for name in NUMBER_COLUMNS}
    typed_df = (
        _add_missing_columns(raw_df)
        .withColumns(text_cols | numeric_cols)
        .filter("barcode IS NOT NULL")
    )
    return (
        typed_df.groupBy("barcode")
        .agg(min_by(struct(*MATRIX_COLUMNS), "row_no").alias("first"))
        .select("first.*")
    )


def sync_matrix(
    sources: Sources, warehouse: Warehouse, min_barcodes: int = MIN_BARCODES
) -> MatrixSyncResult:
    """Replace the stored matrix with the cleaned sheet, unless the sheet is empty or has too few barcodes."""
    cleaned_df = materialise(clean_sheet(sources.as_found("matrix_sheet")))
    summary = cleaned_df.agg(
        count("*").alias("barcodes"),
        count_distinct("supplier").alias("suppliers"),
        count_distinct("category").alias("categories"),
        (count("*") >= max(min_barcodes, 1)).alias("accepted"),
    )
    metrics = warehouse.report_set("loads").publish_figures("matrix_sync", summary)
    if metrics["accepted"]:
        warehouse.switch_to(MATRIX_TABLE, cleaned_df)
    else:
        log.warning(
            "The product sheet has only %d barcodes; the stored matrix stays.",
            metrics["barcodes"],
        )
    return MatrixSyncResult(cleaned_df, metrics["accepted"])


def build_sheet_mirror(sheet: DataFrame) -> DataFrame:
    """Return the raw values of the known columns, dropping blank rows and adding `status_group` to product rows."""
    raw_df = select_known_columns(sheet)
    status_group = first_matching_label(
        {group: col("status").contains(group) for group in STATUS_GROUPS}, NO_STATUS
    )
    is_subtotal = trimmed("product_name").startswith(SUBTOTAL_PREFIX)
    non_blank_df = (
        _add_missing_columns(raw_df)
        .fillna("")
        .filter(has_text(concat(*MATRIX_COLUMNS)))
    )
    return non_blank_df.select(
        *raw_df.columns, when(~is_subtotal, status_group).alias("status_group")
    )


def count_by_status(mirror_df: DataFrame) -> DataFrame:
    """Count the mirror's product rows by status group."""
    return (
        mirror_df.dropna(subset="status_group")
        .groupBy("status_group")
        .agg(count("*").alias("rows"))
    )


def _add_missing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(None).cast("string")
            for name in MATRIX_COLUMNS
            if name not in df.columns
        }
    )
