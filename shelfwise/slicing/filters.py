"""User-facing filters for data marts."""

import operator
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower

from shelfwise.conform import with_wholesale
from shelfwise.operators.joins import lookup_join
from shelfwise.sources.tables import Sources

# Maps each filter to the column it applies to.
FILTER_COLUMNS = {
    "months": "mo",
    "stores": "store",
    "categories": "category",
    "suppliers": "supplier",
    "abc_classes": "abc",
    "site_classes": "site_class",
    "search": "product_name",
    "in_matrix": "in_matrix",
    "wholesale": "wholesale",
}


class UnsupportedFilterError(ValueError):
    """Raised when a filter does not apply to the target dataset."""


@dataclass(frozen=True)
class Slice:
    """A set of filters combined with AND. An empty list disables a filter; None in a list matches nothing.

    A slice applies to sales, purchases, returns or stock. An unsupported filter, such as months on current
    stock, raises an error naming that filter. `search` is a case-insensitive substring match on product names.
    """

    months: Sequence[int] = ()
    stores: Sequence[str | None] = ()
    categories: Sequence[str | None] = ()
    suppliers: Sequence[str | None] = ()
    abc_classes: Sequence[str] = ()
    site_classes: Sequence[str] = ()
    search: str = ""
    in_matrix: bool | None = None
    wholesale: bool | None = None

    def goods_condition(self) -> Column:
        """Build the predicate for the product filters."""
        allowed_values = {
            "category": self.categories,
            "supplier": self.suppliers,
            "abc": self.abc_classes,
        }
        predicate = _build_filter_condition(
            {**allowed_values, "in_matrix": _flag_filter_values(self.in_matrix)}
        )
        return (
            predicate & lower("product_name").contains(self.search.lower())
            if self.search
            else predicate
        )

    def place_condition(self) -> Column:
        """Build the predicate for the month, store, site class and wholesale filters."""
        allowed_values = {
            "mo": self.months,
            "store": self.stores,
            "site_class": self.site_classes,
        }
        return _build_filter_condition(
            {**allowed_values, "wholesale": _flag_filter_values(self.wholesale)}
        )

    def condition(self) -> Column:
        """Build the combined predicate for all filters."""
        return self.place_condition() & self.goods_condition()

    def in_use(self) -> list[str]:
        """Return the names of the active filters."""
        return [
            name
            for name in FILTER_COLUMNS
            if getattr(self, name) or getattr(self, name) is False
        ]

    def check(self, columns: Collection[str]) -> None:
        """Raise `UnsupportedFilterError` if an active filter requires a column missing from `columns`."""
        if unsupported := [
            name for name in self.in_use() if FILTER_COLUMNS[name] not in columns
        ]:
            raise UnsupportedFilterError(
                f"This report cannot be filtered by {', '.join(unsupported)}."
            )

    def of(self, mart_df: DataFrame, sources: Sources | None = None) -> DataFrame:
        """Filter a mart to this slice. If `sources` is given, look up any missing flag columns."""
        flagged_df = with_filter_flags(mart_df, [self], sources) if sources else mart_df
        self.check(flagged_df.columns)
        return (
            flagged_df.filter(self.condition()).select(*mart_df.columns)
            if self.in_use()
            else mart_df
        )


UNFILTERED = Slice()


def with_filter_flags(
    df: DataFrame, slices: Iterable[Slice], sources: Sources
) -> DataFrame:
    """Look up the flags the slices need by `store` and `barcode`; raise if any other filter column is missing."""
    for selection in slices:
        if selection.wholesale is not None and "wholesale" not in df.columns:
            df = with_wholesale(df, sources)
        if selection.in_matrix is not None and "in_matrix" not in df.columns:
            assortment_df = (
                sources.table("assortment_matrix")
                .selectExpr("barcode", "true AS in_matrix")
                .distinct()
            )
            df = lookup_join(df, assortment_df, "barcode").fillna({"in_matrix": False})
        selection.check(df.columns)
    return df


def _build_filter_condition(allowed_values: Mapping[str, Sequence]) -> Column:
    predicates = (
        col(column).isin(list(values))
        for column, values in allowed_values.items()
        if values
    )
    return reduce(operator.and_, predicates, lit(True))


def _flag_filter_values(flag: bool | None) -> list[bool]:
    return [] if flag is None else [flag]
