"""A filtered view of sales, so that any sales report can run on a single slice."""

from pyspark.sql import DataFrame

from shelfwise.operators.joins import lookup_join
from shelfwise.products.classes import with_abc
from shelfwise.sales.labels import LABEL_COLUMNS
from shelfwise.sales.lines import sum_measures
from shelfwise.sales.marts import LINE_COLUMNS, Sales
from shelfwise.sales.period import Period
from shelfwise.slicing.filters import Slice
from shelfwise.sources.folders import materialise
from shelfwise.sources.tables import Sources

FILTERABLE_SALES_COLUMNS = (*LINE_COLUMNS, "abc")


class SlicedSales(Sales):
    """Sales filtered to a slice. Labels, the period and the ABC classes used to filter come from unfiltered sales."""

    def __init__(self, whole: Sales, selection: Slice):
        super().__init__(whole.sources)
        selection.check(FILTERABLE_SALES_COLUMNS)
        products_df = (
            with_abc(whole.products) if selection.abc_classes else whole.products
        )
        self._chosen = materialise(
            products_df.filter(selection.goods_condition()).select(
                "product_name", *LABEL_COLUMNS
            )
        )
        self._whole, self._selection = whole, selection
        self.lines = self.plain_lines = self._narrowed(whole.plain_lines)

    @property
    def facts(self) -> DataFrame:
        """The underlying sales facts that are cheapest to read, filtered to the slice."""
        return self._narrowed(self._whole.plain_facts)

    @property
    def period(self) -> Period:
        """The period covered by the unfiltered sales."""
        return self._whole.period

    def totals(self, *keys: str) -> DataFrame:
        """Aggregate the slice's revenue, profit and quantity by any columns of the monthly mart."""
        return sum_measures(self.facts, *keys)

    def _narrowed(self, df: DataFrame) -> DataFrame:
        filtered_df = df.filter(self._selection.place_condition()).drop(*LABEL_COLUMNS)
        return lookup_join(filtered_df, self._chosen, "product_name", "inner")


def filter_sales(sales: Sales, selection: Slice) -> Sales:
    """Apply `selection` to `sales`, returning the input unchanged if no filters are active."""
    return SlicedSales(sales, selection) if selection.in_use() else sales


def load_filtered_sales(
    sources: Sources, selection: Slice, sales_cls: type[Sales] = Sales
) -> Sales:
    """Load the year's sales using `sales_cls` and apply `selection`."""
    return filter_sales(sales_cls(sources), selection)
