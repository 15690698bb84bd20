"""Output storage for data marts and published reports."""

import json
import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_seconds
from pyspark.sql.types import StructType

from shelfwise.operators.shaping import one_row
from shelfwise.sources.folders import Folder

log = logging.getLogger(__name__)

OWNER_MARKER = "_SHELFWISE"
# JSON has no exact decimal or date types, so each report's schema is stored in a sidecar file.
SCHEMA_FILE = "_SCHEMA"
# Written as `.json.gz`: with a row per product and site, these are larger than all other reports combined.
COMPRESSED_REPORTS = ("product_store_cube", "dead_stock_items", "stale_stock_report")
# Single-row report that records a report set's build time and inputs.
BUILD_RECORD = "build"
PARQUET_CODEC = "zstd"


class UnmanagedFolderError(ValueError):
    """Raised when the output directory is not empty and is not managed by this library."""


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match `schema`, adding missing columns as null."""
    existing_columns = set(df.columns)
    columns = (
        (col(field.name) if field.name in existing_columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return df.select(*columns)


class ReportSet:
    """A directory of reports, each stored as a JSON Lines dataset."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report and return a DataFrame that reads it back from storage."""
        path = (self.folder / name).path
        compression = "gzip" if name in COMPRESSED_REPORTS else None
        df.write.mode("overwrite").json(
            path, compression=compression, ignoreNullFields=False
        )
        (self.folder / name / SCHEMA_FILE).write_text(df.schema.json())
        log.info("published %s", name)
        return self.folder.spark.read.json(path, df.schema, mode="FAILFAST")

    def read(self, name: str) -> DataFrame:
        """Read a published report, inferring the schema only if none was stored."""
        schema_json = (self.folder / name / SCHEMA_FILE).read_text()
        schema = StructType.fromJson(json.loads(schema_json)) if schema_json else None
        return self.folder.spark.read.json(
            (self.folder / name).path, schema, mode="FAILFAST"
        )

    def copy_from(self, source: "ReportSet", name: str) -> None:
        """Copy a report from another set. Every row is parsed, so a malformed file raises an error."""
        self.publish(name, source.read(name))

    def names(self) -> list[str]:
        """List the names of fully written reports."""
        return [name for name in self.folder.names() if name in self]

    def publish_figures(self, name: str, summary_df: DataFrame) -> dict:
        """Publish and log a single-row summary, and return its metrics as a dict."""
        metrics = self.publish(name, summary_df).first().asDict()
        log.info(
            "%s: %s",
            name,
            ", ".join(f"{metric}={value}" for metric, value in metrics.items()),
        )
        return metrics

    def stamp(self, built_at: datetime | None, **metadata: Column) -> None:
        """Publish the set's `BUILD_RECORD`. A null `built_at` tells readers that a rebuild is in progress."""
        record_df = one_row(self.folder.spark).select(
            lit(built_at).cast("timestamp").alias("built_at")
        )
        self.publish(BUILD_RECORD, record_df.withColumns(metadata))

    def record(self) -> Row | None:
        """Return the build record with its UTC date in `build_day`, or None if the set is incomplete."""
        if BUILD_RECORD not in self:
            return None
        build_day = date_from_unix_date(
            (unix_seconds(col("built_at").cast("timestamp")) / 86400).cast("int")
        )
        return (
            self.read(BUILD_RECORD)
            .filter("built_at IS NOT NULL")
            .withColumn("build_day", build_day)
            .first()
        )

    def __contains__(self, name: str) -> bool:
        return (self.folder / name).is_complete()


class Warehouse:
    """An output directory with Parquet tables in `tables/` and one JSON directory per report set.

    Jobs overwrite their previous output, so the directory must be new, empty or an existing warehouse.
    If `output_dir` is omitted, a scratch directory is used, which suits one-off runs.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.root = (
            Folder(spark, output_dir)
            if output_dir
            else Folder.scratch(spark, "warehouse")
        )
        contents = self.root.names()
        if not contents:
            (self.root / OWNER_MARKER).touch()
        elif OWNER_MARKER not in contents:
            raise UnmanagedFolderError(
                f"{output_dir} is in use for something else; give a new or empty output folder."
            )

    def report_set(self, name: str = "reports") -> ReportSet:
        """Return the report set with the given name."""
        return ReportSet(self.root / name)

    def location(self, table: str) -> Folder:
        """Return the table's directory, which may not exist yet."""
        return self.root / "tables" / table

    def has(self, table: str) -> bool:
        """Return True if the table was fully written."""
        return self.location(table).is_complete()

    def has_in_order(self, base: str, *derived: str) -> bool:
        """Return True if all tables are complete and no derived table is older than the base table.

        This detects an interrupted rebuild, which leaves a new base table with stale derived tables.
        """
        if not all(self.has(table) for table in (base, *derived)):
            return False
        return all(
            self.location(table).completed_at() >= self.location(base).completed_at()
            for table in derived
        )

    def note(self, table: str, key: str, value: object) -> None:
        """Store a table metadata value as text in a sidecar file. Overwriting the table removes it."""
        (self.location(table) / f"_{key.upper()}").write_text(
            "" if value is None else str(value)
        )

    def noted(self, table: str, key: str) -> str | None:
        """Read metadata stored by `note`. Return an empty string for a stored None, and None for a missing key."""
        return (self.location(table) / f"_{key.upper()}").read_text()

    def switch_to(self, table: str, df: DataFrame) -> None:
        """Write a new table version, alternating between two copies.

        Use this for tables that could not be rebuilt after a failed overwrite.
        """
        (_, inactive_copy), (version, _) = self._copies(table)
        self.write(inactive_copy, df)
        self.note(inactive_copy, "version", version + 1)

    def current_copy(self, table: str) -> str | None:
        """Return the name of the copy last committed by `switch_to`, or None if there is none."""
        version, active_copy = self._copies(table)[-1]
        return active_copy if version else None

    def partitions(self, table: str, column: str) -> list[str]:
        """List the values of a partition column, parsed from the table's directory names."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.location(table).names()
            if name.startswith(prefix)
        ]

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a stored table. Pass `schema` for a partitioned table, which may have no data files."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.location(table).path)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        """Overwrite a table with `write` and return a DataFrame that reads it back from storage."""
        self.write(table, df, partition_by, arranged)
        return self.read(table, df.schema).select(*df.columns)

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite a whole table. Set `arranged` to skip the shuffle if `df` is already clustered by partition."""
        self._overwrite(table, df, partition_by, "static", arranged)
        log.info("stored %s", table)

    def replace_partitions(self, table: str, df: DataFrame, partition_by: str) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._overwrite(table, df, partition_by, "dynamic")
        log.info("updated %s", table)

    def _copies(self, table: str) -> list[tuple[int, str]]:
        return sorted(
            (int(self.noted(name, "version") or 0), name)
            for name in (table, f"{table}_alternate")
        )

    def _overwrite(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None,
        mode: str,
        arranged: bool = False,
    ) -> None:
        if partition_by and not arranged:
            # Rebalance to avoid small files while still splitting skewed partitions.
            df = df.hint("rebalance", partition_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.parquet(
            self.location(table).path,
            partitionBy=partition_by,
            compression=PARQUET_CODEC,
        )
