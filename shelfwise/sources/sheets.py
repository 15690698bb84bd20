"""Readers for spreadsheets exported as CSV that preserve row order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    replace,
    split,
    transform,
    url_decode,
)

from shelfwise.operators.joins import lookup_join
from shelfwise.sources.folders import materialise

# Cells may contain line breaks and doubled quotes. `multiLine` also stops Spark from splitting a file.
CSV_OPTIONS = {"multiLine": True, "escape": '"'}


def read_sheet(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read a CSV with a header into `row_no` and one string column per field (the `matrix_sheet` format)."""
    raw_df = spark.read.options(**{**CSV_OPTIONS, **options}).csv(path, header=True)
    return _with_row_numbers(raw_df, first_row=2).drop("source_file")


def read_raw_sheets(
    spark: SparkSession, path: str, sep: str = ",", **options
) -> DataFrame:
    """Read CSVs of any layout into `source_file`, `row_no` and `cells` (the `stock_reports` format).

    Rows are padded with nulls to the maximum column count. Blank lines with no separator are not counted as rows.
    """
    columns = [f"c{index}" for index in range(_max_column_count(spark, path, sep))]
    reader = spark.read.schema(", ".join(f"{column} string" for column in columns))
    raw_df = reader.options(**{**CSV_OPTIONS, **options}).csv(
        path, sep=sep, maxColumns=len(columns) + 1
    )
    return _with_row_numbers(raw_df, first_row=1).select(
        "source_file", "row_no", array(*columns).alias("cells")
    )


def _max_column_count(spark: SparkSession, path: str, sep: str) -> int:
    """Return the maximum column count of any row, ignoring separators and line breaks inside quoted cells."""
    quoted_cell_pattern = rf'(?<=^|\Q{sep}\E|[\r\n\uFEFF])"(?:[^"]++|"")*+"'
    rows = split(regexp_replace("value", quoted_cell_pattern, ""), r"[\r\n]")
    column_counts = transform(
        rows, lambda row: regexp_count(row, lit(rf"\Q{sep}\E")) + 1
    )
    return (
        spark.read.text(path, wholetext=True)
        .agg(F.max(array_max(column_counts)))
        .first()[0]
        or 1
    )


def _with_row_numbers(df: DataFrame, first_row: int) -> DataFrame:
    """Add `source_file` and a per-file `row_no` starting at `first_row`.

    Generated IDs are consecutive within a file, so the row number is an offset from the file's minimum ID.
    """
    lineage_columns = {
        "source_file": col("_metadata.file_name"),
        "row_no": monotonically_increasing_id(),
    }
    indexed_df = materialise(df.withColumns(lineage_columns))
    start_ids_df = indexed_df.groupBy("source_file").agg(
        F.min("row_no").alias("_start")
    )
    file_name = url_decode(replace("source_file", lit("+"), lit("%2B")))
    output_columns = {
        "source_file": file_name,
        "row_no": col("row_no") - col("_start") + first_row,
    }
    return (
        lookup_join(indexed_df, start_ids_df, "source_file")
        .withColumns(output_columns)
        .drop("_start")
    )
