"""Access to the retail chain's source tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from shelfwise.sources.folders import Folder
from shelfwise.sources.schemas import SCHEMAS
from shelfwise.sources.sheets import read_raw_sheets, read_sheet

REPORT_YEAR = 2026
SHEET_READERS = {"matrix_sheet": read_sheet, "stock_reports": read_raw_sheets}


@dataclass(frozen=True)
class Sources:
    """Reader for the source tables in `data_dir`, each a Parquet file or directory named `<table>.parquet`.

    The two spreadsheet tables may instead be a CSV file or directory named `<table>.csv`.
    `year` is the report year. `overrides` maps table names to replacement DataFrames, such as a
    newly synced assortment matrix or a catalog table.
    """

    spark: SparkSession
    data_dir: str
    year: int = REPORT_YEAR
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self._read(name, self.spark.read.schema(SCHEMAS[name]))

    def as_found(self, name: str) -> DataFrame:
        """Read a table with an inferred schema, for jobs that resolve columns by name."""
        return self._read(name, self.spark.read)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if Folder(self.spark, self._path(name)).is_folder():
            return reader.parquet(self._path(name))
        # The file stream source requires a directory or glob, so match a single file with a glob.
        return reader.parquet(self._path(f"{{{name}}}"))

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        """Return a copy with the named table overridden by `df`."""
        return replace(self, overrides={**self.overrides, name: df})

    def _read(self, name: str, reader: DataFrameReader) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        csv_location = Folder(self.spark, f"{self.data_dir}/{name}.csv")
        if name in SHEET_READERS and csv_location.exists():
            return SHEET_READERS[name](self.spark, csv_location.path)
        return reader.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
