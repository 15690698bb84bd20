"""Load exported stock spreadsheets into the snapshot table.

The input has one row per sheet row: `source_file`, `row_no` and `cells`. Each file has its own column
order and a date in its name, so the layouts are inferred into a DataFrame and joined to the rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    exists,
    get,
    length,
    lit,
    localtimestamp,
    lower,
    min_by,
    regexp_replace,
    regexp_substr,
    struct,
    transform,
    translate,
    when,
    year,
)

from shelfwise.concurrency import run_concurrently
from shelfwise.functions.numbers import parse_number, sum_or_zero
from shelfwise.functions.text import contains_any, first_matching_label, trimmed
from shelfwise.inventory.marts import stock_value
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.sizes import sort_for_compression, repartition_if_small
from shelfwise.sources.folders import materialise
from shelfwise.sources.tables import Sources
from shelfwise.sources.warehouse import Warehouse, conform_to_schema

HEADER_ROW = 3
# Header substrings that identify each field's column, in priority order.
HEADER_FRAGMENTS = {
    "barcode": ("barcode",),
    "product_name": ("product",),
    "store": ("store",),
    "quantity": ("quantity", "qty"),
    "price_retail": ("retail",),
    "cost_price": ("cost",),
    "article": ("article",),
}
REQUIRED_FIELDS = ("barcode", "store", "quantity")
NUMBER_FIELDS = ("quantity", "price_retail", "cost_price")

# Date formats supported in file names.
DAY_FIRST_PATTERN = r"([0-9]{1,2})[._-]([0-9]{1,2})[._-]([0-9]{4})"
YEAR_FIRST_PATTERN = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"

BARCODE_PATTERN = r"\A[0-9]{6,14}\z"
# Name substrings that identify sites whose stock is not for sale.
SERVICE_SITES = ("expired", "reserve", "in transit", "production")

SNAPSHOTS_TABLE = "stock_snapshots"
# Numbers are stored as the parsed doubles, so that no value is rounded or rejected on load.
SNAPSHOT_SCHEMA = """
    record_id string, snapshot_date date, store string, barcode string, product_name string,
    quantity double, price_retail double, cost_price double, article string,
    source_file string, loaded_at timestamp_ntz"""
# Reports sum exact decimals. Values beyond the limit are data entry errors and would cause overflow.
DECIMAL_TYPE = "decimal(28,9)"
NUMBER_LIMIT = 1e11


def parse_file_name_date(file_name: Column | str) -> Column:
    """Parse the first day-month-year date in a file name, falling back to year-month-day; null if invalid."""
    day_first = regexp_replace(
        regexp_substr(file_name, lit(DAY_FIRST_PATTERN)), DAY_FIRST_PATTERN, "$3-$2-$1"
    )
    parsed_date = coalesce(
        day_first, regexp_substr(file_name, lit(YEAR_FIRST_PATTERN))
    ).try_cast("date")
    return when(year(parsed_date) > 0, parsed_date)


def detect_layouts(reports: DataFrame) -> DataFrame:
    """Return the snapshot date and column indexes (`<field>_at`) of each file that has a header row."""
    headers = reports.filter(col("row_no") == HEADER_ROW)
    indexes = (
        _find_column_number(substrings).alias(f"{field}_at")
        for field, substrings in HEADER_FRAGMENTS.items()
    )
    return headers.select(
        "source_file",
        parse_file_name_date("source_file").alias("snapshot_date"),
        *indexes,
    )


def find_invalid_files(reports: DataFrame, file_layouts: DataFrame) -> DataFrame:
    """Return the files that cannot be loaded, each with its rejection `reason`."""
    files = (
        reports.select("source_file")
        .distinct()
        .join(file_layouts, "source_file", "left")
    )
    checked_files = files.withColumn(
        "snapshot_date", parse_file_name_date("source_file")
    ).withColumn("reason", _rejection_reason())
    return checked_files.select("source_file", "reason").dropna()


def parse_report_rows(reports: DataFrame, file_layouts: DataFrame) -> DataFrame:
    """Parse the data rows of each valid file, setting `verdict` to the first failed check or "ok"."""
    data_rows = repartition_if_small(
        reports.filter(col("row_no") > HEADER_ROW), "source_file", "row_no"
    )
    cells = {field: get("cells", col(f"{field}_at")) for field in HEADER_FRAGMENTS}
    # Spreadsheets store barcodes as numbers and export them with a decimal point.
    cells["barcode"] = regexp_replace(cells["barcode"], r"\.0\z", "")
    extracted_df = lookup_join(
        data_rows,
        file_layouts.filter(_rejection_reason().isNull()),
        "source_file",
        "inner",
    ).select(
        "source_file",
        "row_no",
        "snapshot_date",
        *(trimmed(cell).alias(field) for field, cell in cells.items()),
    )

    checks = {
        "barcode": col("barcode").rlike(BARCODE_PATTERN),
        "quantity": col("quantity") > 0,
        "store": length("store") >= 2,
        "service": ~contains_any(lower("store"), SERVICE_SITES),
    }
    verdict = first_matching_label(
        {name: ~condition.eqNullSafe(True) for name, condition in checks.items()}, "ok"
    )
    numeric_cols = {field: parse_number(col(field)) for field in NUMBER_FIELDS}
    return extracted_df.withColumns(numeric_cols).withColumn("verdict", verdict)


def parse(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Parse the pending stock reports, and publish the lists of rejected files and excluded service sites."""
    reports = sources.table("stock_reports")
    file_layouts = materialise(detect_layouts(reports))
    audit_reports = warehouse.report_set("loads")
    rows, _ = run_concurrently(
        lambda: materialise(parse_report_rows(reports, file_layouts)),
        lambda: audit_reports.publish(
            "unusable_stock_files", find_invalid_files(reports, file_layouts)
        ),
    )
    service_sites = (
        rows.filter("verdict = 'service'")
        .groupBy("store")
        .agg(count("*").alias("rows"))
    )
    audit_reports.publish("dropped_service_sites", service_sites)
    return rows


def build_snapshot_rows(rows: DataFrame) -> DataFrame:
    """Aggregate the valid rows into one snapshot row per barcode, store and date."""

    def first_non_null(field: str) -> Column:
        return min_by(
            field, when(col(field).isNotNull(), struct("source_file", "row_no"))
        ).alias(field)

    # A barcode has a few rows per site and date. Co-locating them lets its name and prices compress in every shuffle.
    partition_keys = ("barcode", "snapshot_date")
    valid_df = sort_for_compression(
        rows.filter(col("verdict") == "ok"), *partition_keys
    ).repartition(*partition_keys)
    quantity = sum_or_zero(_to_decimal("quantity")) + sum_or_zero(
        "quantity", where=_is_out_of_range("quantity")
    )
    aggregated_df = valid_df.groupBy("barcode", "store", "snapshot_date").agg(
        quantity.alias("quantity"),
        *(F.max(price).alias(price) for price in ("price_retail", "cost_price")),
        *(
            first_non_null(field)
            for field in ("product_name", "article", "source_file")
        ),
    )
    store_key = translate("store", " ,'\"", "____")
    date_key = translate(col("snapshot_date").cast("string"), "-", "")
    metadata_cols = {
        "record_id": concat_ws("_", "barcode", store_key, date_key),
        "loaded_at": localtimestamp(),
    }
    return conform_to_schema(aggregated_df.withColumns(metadata_cols), SNAPSHOT_SCHEMA)


def cast_snapshot_numbers(snapshots: DataFrame) -> DataFrame:
    """Cast numeric fields to decimal. Values outside `NUMBER_LIMIT` become null; each load reports those rows."""
    return snapshots.withColumns({field: _to_decimal(field) for field in NUMBER_FIELDS})


def load_snapshots(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Overwrite the snapshot partitions for the dates that the reports cover, and return the full table.

    The table is partitioned by date and initialized from the source table. Partitions are always
    overwritten in full, so an interrupted load can safely be rerun.
    """
    rows, _ = run_concurrently(
        lambda: parse(sources, warehouse),
        lambda: _create_table_if_missing(sources, warehouse),
    )
    snapshots = materialise(build_snapshot_rows(rows))
    audit_reports = warehouse.report_set("loads")
    summary, *_ = run_concurrently(
        lambda: _summarize_load(rows, snapshots),
        lambda: warehouse.replace_partitions(
            SNAPSHOTS_TABLE, snapshots, "snapshot_date"
        ),
        lambda: audit_reports.publish(
            "oversized_stock_rows", snapshots.filter(_is_out_of_range(*NUMBER_FIELDS))
        ),
    )
    audit_reports.publish_figures("stock_load", summary)
    return warehouse.read(SNAPSHOTS_TABLE, SNAPSHOT_SCHEMA).select(*snapshots.columns)


def _create_table_if_missing(sources: Sources, warehouse: Warehouse) -> None:
    if not warehouse.has(SNAPSHOTS_TABLE):
        warehouse.write(
            SNAPSHOTS_TABLE,
            conform_to_schema(sources.table(SNAPSHOTS_TABLE), SNAPSHOT_SCHEMA),
            "snapshot_date",
        )


def _summarize_load(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    rows_read, rows_kept = rows.agg(
        count("*"), count_if(col("verdict") == "ok")
    ).first()
    return cast_snapshot_numbers(
        snapshots.withColumn("oversized", _is_out_of_range(*NUMBER_FIELDS))
    ).agg(
        lit(rows_read).alias("rows_read"),
        lit(rows_kept).alias("rows_kept"),
        count("*").alias("rows_stored"),
        count_if("oversized").alias("rows_oversized"),
        count_distinct("barcode").alias("barcodes"),
        count_distinct("store").alias("stores"),
        sum_or_zero("quantity").alias("units"),
        sum_or_zero(stock_value()).alias("value_at_cost"),
    )


def _is_out_of_range(*fields: str) -> Column:
    return exists(array(*fields), lambda value: F.abs(value) >= NUMBER_LIMIT)


def _to_decimal(field: str) -> Column:
    return when(F.abs(field) < NUMBER_LIMIT, col(field).try_cast(DECIMAL_TYPE))


def _find_column_number(substrings: tuple[str, ...]) -> Column:
    def find_first_index(substring: str) -> Column:
        return array_min(
            transform(
                "cells", lambda header, i: when(lower(header).contains(substring), i)
            )
        )

    return coalesce(*map(find_first_index, substrings))


def _rejection_reason() -> Column:
    missing_column_rules = {
        f"no {field} column": col(f"{field}_at").isNull() for field in REQUIRED_FIELDS
    }
    return first_matching_label(
        {
            "no valid date in the file name": col("snapshot_date").isNull(),
            **missing_column_rules,
        }
    )
