"""Sales marts for the report year, at the grains the reports need.

Reports get lines, totals and receipt counts from a `Sales` object, which abstracts the underlying storage.
A standalone report computes them from the source tables; a job writes the marts once and reads from them.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfwise.concurrency import run_concurrently, threadsafe_cached_property
from shelfwise.conform import get_shop_names
from shelfwise.functions.numbers import sum_columns
from shelfwise.operators.distinct import count_values
from shelfwise.operators.grouping import (
    Grains,
    aggregate_by_grain,
    grain_keys,
    filter_known_grains,
    select_grains,
)
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.shaping import merge_on_keys, union_by_name
from shelfwise.operators.sizes import sort_for_compression, dictionary_encode, decoded
from shelfwise.sales.labels import LABEL_COLUMNS, aggregate_with_labels
from shelfwise.sales.lines import (
    MEASURES,
    MONTH_KEYS,
    PRICE_COLUMNS,
    base_lines,
    conformed_lines,
    is_kitchen_sale,
    latest_arrival_time,
    month_cells,
    sum_measures,
    with_derived_columns,
)
from shelfwise.sales.period import Period, day_mask
from shelfwise.sales.receipts import (
    CUBE_GRAINS,
    count_receipts,
    build_receipt_cube,
    summarise,
)
from shelfwise.sources.folders import Folder, materialise
from shelfwise.sources.tables import Sources
from shelfwise.sources.warehouse import Warehouse

LINE_MART = "sales_line_mart"
MONTH_MART = "sales_month_mart"
CUBE_MART = "receipt_count_cube"

# Grains at which the published summaries count distinct barcodes.
SUMMARY_GRAINS = {
    "+".join(keys) or "total": keys
    for base_keys in (
        (),
        ("store",),
        ("category",),
        ("supplier",),
        ("store", "category"),
        ("store", "supplier"),
    )
    for keys in (base_keys, (*base_keys, "mo"))
}
# A product name with at least this share of lines is a hot key. There are enough salt buckets that none need exceed it.
HOT_KEY_SHARE = 0.002
HOT_KEY_SALT_BUCKETS = 500
MONTH_COLUMNS = (
    *MONTH_KEYS,
    *LABEL_COLUMNS,
    "kitchen",
    "quantity",
    "revenue",
    "profit",
)
LINE_COLUMNS = {
    "transaction_id": "bigint",
    "sale_date": "date",
    "mo": "int",
    "dow": "int",
    "hr": "int",
    "store": "string",
    "wholesale": "boolean",
    "barcode": "string",
    "product_name": "string",
    "category": "string",
    "supplier": "string",
    "in_matrix": "boolean",
    "kitchen": "boolean",
    "quantity": "decimal(14,3)",
    "revenue": "decimal(29,5)",
    "profit": "decimal(30,5)",
}


class Sales:
    """Sales computed lazily from the source tables, so a report computes only what it uses."""

    def __init__(self, sources: Sources):
        self.sources = sources

    @threadsafe_cached_property
    def plain_lines(self) -> DataFrame:
        """Conformed lines, for reports that need no category or supplier."""
        return conformed_lines(self.sources)

    @property
    def plain_facts(self) -> DataFrame:
        """The cheapest available DataFrame with the same totals as `plain_lines` by month, shop, channel and product."""
        return self.plain_lines

    @threadsafe_cached_property
    def products(self) -> DataFrame:
        """A materialised lookup of labels and revenue, with one row per product name."""
        return materialise(
            self.totals("product_name", *LABEL_COLUMNS).drop("profit", "quantity")
        )

    @threadsafe_cached_property
    def lines(self) -> DataFrame:
        """The line mart: conformed lines joined to their product labels."""
        return with_labels(self.plain_lines, self.products).select(*LINE_COLUMNS)

    @threadsafe_cached_property
    def months(self) -> DataFrame:
        """The month mart: totals by month, shop, barcode and product name."""
        return with_labels(month_cells(self.plain_facts), self.products).select(
            *MONTH_COLUMNS
        )

    @property
    def facts(self) -> DataFrame:
        """The cheapest available DataFrame that has the month mart's columns and aggregates to the same totals."""
        return self.lines

    @threadsafe_cached_property
    def period(self) -> Period:
        """The dates with at least one sale."""
        return Period.of(self.plain_lines, "sale_date")

    def totals(self, *keys: str) -> DataFrame:
        """Sum revenue, profit and quantity by any month mart columns, scanning the receipts once."""
        extra_keys = [
            key for key in keys if key not in ("product_name", *LABEL_COLUMNS)
        ]
        if set(keys).isdisjoint(LABEL_COLUMNS):
            df = self.plain_lines
        elif "barcode" in extra_keys:
            # The number of barcodes per product name is unbounded, so add the labels with a join.
            aggregated = materialise(
                sum_measures(self.plain_lines, "product_name", *extra_keys)
            )
            df = with_labels(
                aggregated, materialise(aggregate_with_labels(aggregated, self.sources))
            )
        else:
            df = aggregate_with_labels(self.plain_lines, self.sources, *extra_keys)
        return sum_measures(df, *keys)

    def by_product_and_shop(self) -> DataFrame:
        """Return totals by product name and shop, with category and supplier."""
        return self.totals("product_name", "store", "category", "supplier")

    def receipts(self, grains: Grains) -> DataFrame:
        """Return distinct receipt counts and revenue at the given grains."""
        unlabelled = set(grain_keys(grains)).isdisjoint(LABEL_COLUMNS)
        return count_receipts(self.plain_lines if unlabelled else self.lines, grains)

    def summary(self, grains: Grains, *key_measures: Column) -> DataFrame:
        """Return totals, distinct receipt and barcode counts, and any aggregates over the keys, at the given grains."""
        return summarise(self.facts, self.receipts(grains), grains, *key_measures)


class PreaggregatedSales(Sales):
    """Sales for reports that need several aggregations. One scan materialises a pre-aggregate they all share.

    Labels, totals, barcodes and the period come from the pre-aggregate; only receipt counts rescan the lines.
    """

    @threadsafe_cached_property
    def plain_facts(self) -> DataFrame:
        """The materialised pre-aggregate."""
        aggregated = self.plain_lines.groupBy(*MONTH_KEYS, "wholesale").agg(
            *sum_columns(*MEASURES), day_mask("sale_date")
        )
        return materialise(aggregated).withColumn("kitchen", is_kitchen_sale())

    @threadsafe_cached_property
    def products(self) -> DataFrame:
        """A materialised lookup of labels and revenue, with one row per product name."""
        return materialise(
            aggregate_with_labels(self.plain_facts, self.sources).drop(
                "profit", "quantity"
            )
        )

    @property
    def facts(self) -> DataFrame:
        """The pre-aggregate joined to its product labels."""
        return with_labels(self.plain_facts, self.products)

    @threadsafe_cached_property
    def period(self) -> Period:
        """The dates with at least one sale."""
        return Period.of_masks(self.plain_facts, self.sources.year)

    def totals(self, *keys: str) -> DataFrame:
        """Sum revenue, profit and quantity by any month mart columns."""
        return sum_measures(
            self.plain_facts if set(keys).isdisjoint(LABEL_COLUMNS) else self.facts,
            *keys,
        )


class MonthMartSales(Sales):
    """Sales with totals read from a stored month mart and lines read from the source tables."""

    def __init__(self, sources: Sources, months: DataFrame):
        super().__init__(sources)
        self.months = months

    @property
    def facts(self) -> DataFrame:
        """The month mart."""
        return self.months

    def totals(self, *keys: str) -> DataFrame:
        """Sum revenue, profit and quantity by any month mart columns."""
        return sum_measures(self.months, *keys)


class StoredSales(MonthMartSales):
    """Sales read entirely from the three stored marts."""

    def __init__(
        self,
        sources: Sources,
        lines: DataFrame,
        months: DataFrame,
        cube: DataFrame,
        period: Period,
    ):
        super().__init__(sources, months)
        self.lines = self.plain_lines = lines
        self.cube = cube
        self.period = period

    def receipts(self, grains: Grains) -> DataFrame:
        """Return distinct receipt counts and revenue from the cube where it is exact, falling back to the lines."""
        stored_grains = filter_known_grains(grains, CUBE_GRAINS)
        remaining_grains = {
            name: keys for name, keys in grains.items() if name not in stored_grains
        }
        monthly_grains = filter_known_grains(
            {name: (*keys, "mo") for name, keys in remaining_grains.items()},
            CUBE_GRAINS,
        )
        parts = (
            [select_grains(self.cube, CUBE_GRAINS, stored_grains)]
            if stored_grains
            else []
        )
        if monthly_grains and self._months_add_up:
            yearly_grains = {
                name: remaining_grains.pop(name) for name in monthly_grains
            }
            monthly_counts = select_grains(self.cube, CUBE_GRAINS, monthly_grains)
            parts.append(
                monthly_counts.groupBy("grain", *grain_keys(yearly_grains)).agg(
                    *sum_columns("receipts", "revenue")
                )
            )
        if remaining_grains:
            parts.append(count_receipts(self.lines, remaining_grains))
        return union_by_name(parts).select(
            "grain", *grain_keys(grains), "receipts", "revenue"
        )

    def summary(self, grains: Grains, *key_measures: Column) -> DataFrame:
        """Compute `Sales.summary`, sharing month mart scans across all summaries at `SUMMARY_GRAINS`."""
        if len(filter_known_grains(grains, SUMMARY_GRAINS)) < len(grains):
            return super().summary(grains, *key_measures)
        keys = ["grain", *grain_keys(grains)]
        totals, sku_counts = run_concurrently(
            lambda: self._summary_cells, lambda: self._summary_skus
        )
        parts = [
            aggregate_by_grain(totals, grains, *sum_columns(*MEASURES), *key_measures),
            select_grains(sku_counts, SUMMARY_GRAINS, grains).select(*keys, "skus"),
            self.receipts(grains).drop("revenue"),
        ]
        return merge_on_keys(parts, keys)

    @threadsafe_cached_property
    def _summary_cells(self) -> DataFrame:
        return materialise(self.totals(*grain_keys(SUMMARY_GRAINS)))

    @threadsafe_cached_property
    def _summary_skus(self) -> DataFrame:
        # Null-barcode rows only preserve groups with a zero count. There may be many, so deduplicate them first.
        barcodes = self.months.select("barcode", *grain_keys(SUMMARY_GRAINS))
        nulls_deduplicated = barcodes.filter("barcode IS NOT NULL").unionByName(
            barcodes.filter("barcode IS NULL").distinct()
        )
        return materialise(
            count_values(nulls_deduplicated, SUMMARY_GRAINS, "barcode", "skus")
        )

    @threadsafe_cached_property
    def _months_add_up(self) -> bool:
        """True if no receipt spans multiple months, i.e. the monthly receipt counts sum to the yearly count."""
        counts = dict(
            self.cube.filter("grain IN ('mo', 'total')")
            .groupBy("grain")
            .agg(*sum_columns("receipts"))
            .collect()
        )
        return counts.get("mo", 0) == counts["total"]


def with_labels(df: DataFrame, products: DataFrame) -> DataFrame:
    """Join the category, supplier and matrix flag from `products` on `product_name`."""
    return lookup_join(
        df, products.select("product_name", *LABEL_COLUMNS), "product_name"
    )


def write_line_mart(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Overwrite the line mart, partitioned by day and sorted so that each receipt's lines are contiguous."""
    products, shops, watermark = run_concurrently(
        lambda: Sales(sources).products,
        lambda: get_shop_names(sources),
        lambda: latest_arrival_time(sources.table("receipt_lines")),
    )
    encoded = dictionary_encode(base_lines(sources), "store", shops)
    presorted = sort_for_compression(
        encoded, "product_name", "barcode", *PRICE_COLUMNS, "quantity", "transaction_id"
    )
    rebalanced = (
        with_labels(presorted, products)
        .select(*LABEL_COLUMNS, *presorted.columns)
        .hint("rebalance", "sale_date")
    )
    sorted_lines = rebalanced.sortWithinPartitions(
        "sale_date", "store", "transaction_id"
    )
    lines = with_derived_columns(decoded(sorted_lines, "store", shops)).select(
        *LINE_COLUMNS
    )
    stored = warehouse.replace(
        LINE_MART, lines, partition_by="sale_date", arranged=True
    )
    warehouse.note(LINE_MART, "loaded_through", watermark)
    return stored


def loaded_through(warehouse: Warehouse) -> datetime | None:
    """Return the stored line mart's watermark: the latest arrival time of its source lines."""
    watermark = warehouse.noted(LINE_MART, "loaded_through")
    return datetime.fromisoformat(watermark) if watermark else None


def month_mart_sales(
    sources: Sources, warehouse: Warehouse, reuse: bool = False
) -> MonthMartSales:
    """Rebuild only the month mart. With `reuse`, read a completed mart for the same year if one exists."""
    if reuse and _year_marker(sources, warehouse).exists():
        return MonthMartSales(sources, warehouse.read(MONTH_MART))
    return MonthMartSales(
        sources, _write_month_mart(Sales(sources).months, sources, warehouse)
    )


def stored_sales(
    sources: Sources, warehouse: Warehouse, reuse: bool = False
) -> StoredSales:
    """Rebuild all three marts. With `reuse`, use a completed set for the same year without reading receipt lines."""
    if reuse and _has_all_marts(sources, warehouse):
        lines = warehouse.read(
            LINE_MART,
            ", ".join(
                f"{name} {data_type}" for name, data_type in LINE_COLUMNS.items()
            ),
        )
        months = warehouse.read(MONTH_MART)
        cube = warehouse.read(CUBE_MART)
    else:
        lines = write_line_mart(sources, warehouse)
        months, cube = run_concurrently(
            lambda: _write_month_mart(
                _build_month_mart(lines, get_shop_names(sources)), sources, warehouse
            ),
            lambda: warehouse.replace(CUBE_MART, build_receipt_cube(lines)),
        )
    return StoredSales(sources, lines, months, cube, _stored_period(warehouse))


def _build_month_mart(lines: DataFrame, shops: list[str]) -> DataFrame:
    """Build the month mart clustered by product name, so product totals are mostly aggregated before the shuffle.

    Only hot product names are salted across tasks, using a hash of month, shop and barcode.
    """
    (hot_keys,) = lines.freqItems(["product_name"], HOT_KEY_SHARE).first()
    salt = when(
        col("product_name").isin(hot_keys), F.hash(*MONTH_KEYS) % HOT_KEY_SALT_BUCKETS
    ).alias("_lane")
    salted = lines.select(
        "product_name",
        "barcode",
        *LABEL_COLUMNS,
        "kitchen",
        *MEASURES,
        salt,
        "mo",
        "store",
    )
    presorted = sort_for_compression(
        dictionary_encode(salted, "store", shops),
        "product_name",
        "barcode",
        *MEASURES,
        "mo",
        "store",
    )
    aggregated = month_cells(
        presorted.repartition("product_name", "_lane"), *LABEL_COLUMNS, "_lane"
    )
    return decoded(
        aggregated.sortWithinPartitions("product_name", "barcode", "store", "mo"),
        "store",
        shops,
    )


def _write_month_mart(
    months: DataFrame, sources: Sources, warehouse: Warehouse
) -> DataFrame:
    stored = warehouse.replace(MONTH_MART, months.select(*MONTH_COLUMNS))
    _year_marker(sources, warehouse).touch()
    return stored


def _year_marker(sources: Sources, warehouse: Warehouse) -> Folder:
    """Return the path of the marker file that records the month mart's year, since the mart has no year column."""
    return warehouse.location(MONTH_MART) / f"_YEAR_{sources.year}"


def _stored_period(warehouse: Warehouse) -> Period:
    return Period(
        frozenset(map(date.fromisoformat, warehouse.partitions(LINE_MART, "sale_date")))
    )


def _has_all_marts(sources: Sources, warehouse: Warehouse) -> bool:
    return (
        warehouse.has_in_order(LINE_MART, MONTH_MART, CUBE_MART)
        and _year_marker(sources, warehouse).exists()
        and all(day.year == sources.year for day in _stored_period(warehouse).days)
    )
