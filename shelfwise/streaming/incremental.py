"""Incremental updates to the monthly sales mart from batches of receipt lines."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfwise.functions.dates import timestamp_ntz_literal
from shelfwise.sales.labels import LABEL_COLUMNS, aggregate_with_labels
from shelfwise.sales.lines import conformed_lines, latest_arrival_time, month_cells
from shelfwise.sales.marts import MONTH_COLUMNS, with_labels
from shelfwise.sources.merged import MergeOnReadTable
from shelfwise.sources.tables import Sources
from shelfwise.sources.warehouse import Warehouse

SUMS_SCHEMA = """
    mo int, store string, barcode string, product_name string, kitchen boolean,
    quantity decimal(28,3), revenue decimal(38,5), profit decimal(38,5)"""
# Batch name prefixes: a batch holds the lines that arrived either before or exactly at the timestamp in its name.
BEFORE, AT = "before", "at"


class IncrementalMonthMart:
    """A stored monthly sales mart for one year, updated incrementally from batches of receipt lines.

    Aggregates and labels are stored in separate tables. Each batch adds only its own aggregates. If a batch or
    the assortment matrix changes a product name's labels, the change applies to all months without rewriting them.
    """

    def __init__(self, sources: Sources, warehouse: Warehouse):
        self.sources = sources
        self._warehouse = warehouse
        self._sums = MergeOnReadTable(
            warehouse, f"running_month_sums_{sources.year}", SUMS_SCHEMA, month_cells
        )

    def labelled(self) -> DataFrame:
        """Refresh the stored labels from the current matrix and return the mart, equivalent to a full rebuild."""
        totals_df = self._sums.read()
        labels_df = aggregate_with_labels(totals_df, self.sources).select(
            "product_name", *LABEL_COLUMNS
        )
        stored_labels_df = self._warehouse.replace(
            f"running_month_labels_{self.sources.year}", labels_df
        )
        return with_labels(totals_df, stored_labels_df).select(*MONTH_COLUMNS)

    def merge(self, new_lines_df: DataFrame, loaded_through: date) -> None:
        """Idempotently merge a batch covering arrivals through the end of `loaded_through`."""
        cutoff = datetime.combine(loaded_through + timedelta(days=1), time())
        self._sums.merge(_load_name(BEFORE, cutoff), self._cells(new_lines_df))

    def catch_up(self, through: date | None = None) -> None:
        """Merge the lines that arrived since the last run, up to and including `through` if given.

        More lines may still arrive with the latest `loaded_at`, so lines with that timestamp form a separate
        batch, which the next run reprocesses if they are still in the source.
        """
        df = filter_by_arrival_date(self.sources.table("receipt_lines"), None, through)
        loaded_at = col("loaded_at")
        if last_batch := self._sums.last_change():
            prefix, timestamp = last_batch.split("-")
            high_watermark = timestamp_ntz_literal(datetime.fromisoformat(timestamp))
            if (
                prefix == AT
                and not (replay_df := df.filter(loaded_at == high_watermark)).isEmpty()
            ):
                self._sums.redo_last(self._cells(replay_df))
            df = df.filter(
                loaded_at > high_watermark
                if prefix == AT
                else loaded_at >= high_watermark
            )
        if latest := latest_arrival_time(df):
            self._sums.merge(
                _load_name(BEFORE, latest),
                self._cells(df.filter(loaded_at < timestamp_ntz_literal(latest))),
            )
            self._sums.merge(
                _load_name(AT, latest),
                self._cells(df.filter(loaded_at == timestamp_ntz_literal(latest))),
            )

    def _cells(self, lines_df: DataFrame) -> DataFrame:
        return month_cells(
            conformed_lines(self.sources.with_table("receipt_lines", lines_df))
        )


def latest_load_day(lines_df: DataFrame) -> date | None:
    """Return the latest arrival date, or None if there are no lines."""
    latest_arrival = latest_arrival_time(lines_df)
    return latest_arrival and latest_arrival.date()


def filter_by_arrival_date(
    lines_df: DataFrame, after: date | None, through: date | None
) -> DataFrame:
    """Filter to arrival dates between `after` (exclusive) and `through` (inclusive). None means unbounded."""
    if after:
        lines_df = lines_df.filter(
            col("loaded_at") >= timestamp_ntz_literal(after + timedelta(days=1))
        )
    if through:
        lines_df = lines_df.filter(
            col("loaded_at") < timestamp_ntz_literal(through + timedelta(days=1))
        )
    return lines_df


def _load_name(prefix: str, timestamp: datetime) -> str:
    return f"{prefix}-{timestamp:%Y%m%dT%H%M%S.%f}"
