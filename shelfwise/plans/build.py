"""State for a single run of the report jobs: shared marts and the reports published so far."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from shelfwise.concurrency import (
    ResultCache,
    run_concurrently,
    threadsafe_cached_property,
)
from shelfwise.inventory import moves
from shelfwise.inventory.marts import Stock
from shelfwise.plans.catalogue import REPORTS
from shelfwise.sales.marts import Sales
from shelfwise.sources.folders import materialise
from shelfwise.sources.tables import Sources
from shelfwise.sources.warehouse import Warehouse
from shelfwise.suppliers.purchases import write_purchase_mart
from shelfwise.thresholds import DEFAULT_THRESHOLDS, Thresholds


class Build:
    """Writes each mart lazily on first use and publishes each report once.

    Args:
        sources: The source tables and the report year.
        warehouse: The destination for marts and reports.
        sales_mart_writer: Writes the sales marts needed by the run, e.g. `stored_sales` or `month_mart_sales`.
            If omitted, sales are read from the source tables.
        reuse_marts: Reuse the sales and stock marts completed by a previous run instead of overwriting them.
        thresholds: The business thresholds for the run.
    """

    def __init__(
        self,
        sources: Sources,
        warehouse: Warehouse,
        sales_mart_writer: Callable[[Sources, Warehouse, bool], Sales] | None = None,
        reuse_marts: bool = False,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        self.sources = sources
        self.warehouse = warehouse
        self.thresholds = thresholds
        self.report_set = warehouse.report_set()
        self.stock = Stock(self.sources, warehouse, reuse_marts)
        self._store_sales = sales_mart_writer
        self._reuse_marts = reuse_marts
        self._planned = ResultCache()
        self._published = ResultCache()

    @threadsafe_cached_property
    def sales(self) -> Sales:
        """Sales for the report year."""
        if self._store_sales is None:
            return Sales(self.sources)
        return self._store_sales(self.sources, self.warehouse, self._reuse_marts)

    @threadsafe_cached_property
    def shop_cells(self) -> DataFrame:
        """Sales aggregated by product and shop."""
        return materialise(self.sales.by_product_and_shop())

    @threadsafe_cached_property
    def month_cells(self) -> DataFrame:
        """Sales aggregated by product and month."""
        return materialise(self.sales.totals("product_name", "mo"))

    @threadsafe_cached_property
    def purchases(self) -> DataFrame:
        """The purchase mart."""
        return write_purchase_mart(self.sources, self.warehouse)

    @threadsafe_cached_property
    def move_offers(self) -> DataFrame:
        """Candidate stock transfers between shops."""
        return materialise(moves.candidates(self.stock.positions))

    def rows(self, name: str) -> DataFrame:
        """Return a report's memoised DataFrame, so downstream reports can use it without parsing its JSON."""
        return self._planned.get(name, lambda: REPORTS[name](self))

    def report(self, name: str) -> DataFrame:
        """Publish a report at most once per run and return a DataFrame backed by the published files."""
        return self._published.get(
            name, lambda: self.report_set.publish(name, self.rows(name))
        )

    def publish(self, names: Iterable[str]) -> None:
        """Publish reports concurrently; raise if any of them fails."""
        run_concurrently(*(partial(self.report, name) for name in names))
