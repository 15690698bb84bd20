"""Stock marts: current stock and recent sales per shop.

Reference dates come from the data rather than the system clock: stock uses the latest snapshot, and the
sales window ends at the latest sale. This prevents a delayed export from marking all stock as dead.
"""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, when

from shelfwise.concurrency import run_concurrently, threadsafe_cached_property
from shelfwise.conform import conform_shops, with_barcode_labels, with_wholesale
from shelfwise.functions.dates import timestamp_ntz_literal
from shelfwise.functions.numbers import null_to_zero, sum_or_zero
from shelfwise.operators.shaping import union_by_name
from shelfwise.operators.sizes import sort_for_compression
from shelfwise.slicing.filters import Slice
from shelfwise.sources.tables import Sources
from shelfwise.sources.warehouse import Warehouse

POSITION_MART = "stock_position_mart"
DEAD_MART = "dead_stock_mart"

RECENT_DAYS = 90
MONTH_DAYS = 30
# Smaller quantities are rounding residue from goods sold by weight and do not count as stock.
MIN_STOCK_QUANTITY = Decimal("0.001")


def is_in_stock() -> Column:
    """Return a predicate for snapshot rows with a quantity of at least `MIN_STOCK_QUANTITY`."""
    return col("quantity") >= MIN_STOCK_QUANTITY


def stock_value() -> Column:
    """Return a snapshot row's value at cost, treating a null cost as 0."""
    return col("quantity") * null_to_zero("cost_price")


def month_need() -> Column:
    """Return monthly demand at the recent sales rate, rounded up to whole units."""
    return ceil(col("sold90") * MONTH_DAYS / RECENT_DAYS).cast("bigint")


def latest_snapshot_date(sources: Sources) -> date | None:
    """Return the latest stock snapshot date, or None if there are no snapshots."""
    return sources.table("stock_snapshots").agg(F.max("snapshot_date")).first()[0]


def recent_sales(sources: Sources) -> DataFrame:
    """Sum units sold in the last `RECENT_DAYS` days by barcode, raw site name and product name.

    The product name is a grouping key because `min` on strings would force a sort-based aggregation of all lines.
    """
    lines = sources.table("receipt_lines")
    latest_sale = lines.agg(F.max("transaction_datetime")).first()[0]
    window_start = timestamp_ntz_literal(
        latest_sale - timedelta(days=RECENT_DAYS) if latest_sale else None
    )
    recent_lines = lines.filter(col("transaction_datetime") >= window_start).filter(
        "barcode IS NOT NULL"
    )
    return recent_lines.groupBy(
        "barcode", "store", col("product_name").alias("sold_name")
    ).agg(F.sum("quantity").alias("sold90"))


def current_stock(sources: Sources, as_of: date | None) -> DataFrame:
    """Return the snapshot rows for `as_of`. Name and cost are null for rows that are not in stock."""
    snapshot = (
        sources.table("stock_snapshots")
        .filter(col("snapshot_date") == as_of)
        .filter("barcode IS NOT NULL")
    )
    in_stock = is_in_stock()
    return snapshot.select(
        "barcode",
        "store",
        col("quantity").alias("stock"),
        when(in_stock, col("quantity")).alias("stock_positive"),
        when(in_stock, null_to_zero("cost_price")).alias("unit_cost"),
        when(in_stock, col("product_name")).alias("stock_name"),
    )


def build_stock_positions(
    sales: DataFrame, stock: DataFrame, sources: Sources
) -> DataFrame:
    """Build one row per barcode and shop present in `recent_sales` or `current_stock`.

    A union followed by one aggregation replaces a full outer join and needs a single shuffle.
    It also co-locates a barcode's few rows per site, so product names compress well in this and later shuffles.
    """
    aggregations = {
        "sold90": sum_or_zero("sold90"),
        "stock": sum_or_zero("stock"),
        "stock_positive": sum_or_zero("stock_positive"),
        "unit_cost": F.max("unit_cost"),
        "stock_name": F.min("stock_name"),
        "sold_name": F.min("sold_name"),
    }
    combined = sort_for_compression(
        conform_shops(union_by_name([sales, stock]), sources), "barcode"
    ).repartition("barcode")
    positions = combined.groupBy("barcode", "store").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    labelled = with_barcode_labels(with_wholesale(positions, sources), sources)
    return labelled.select(
        "barcode", "store", "wholesale", *aggregations, "category", "supplier"
    )


def dead_stock(positions: DataFrame) -> DataFrame:
    """Return in-stock positions with zero recent sales, net of refunds."""
    return positions.filter("stock_positive > 0 AND sold90 = 0").selectExpr(
        "barcode",
        "store",
        "stock_name AS product_name",
        "category",
        "supplier",
        "stock_positive AS quantity",
        "stock_positive * unit_cost AS value",
    )


class Stock:
    """Lazily built stock marts. Given a warehouse, each mart is written on first access and read back from it.

    With `reuse`, marts completed by an earlier run are read instead of rebuilt.
    """

    def __init__(
        self, sources: Sources, warehouse: Warehouse | None = None, reuse: bool = False
    ):
        self.sources = sources
        self._warehouse = warehouse
        self._reuse = reuse and warehouse is not None and _has_dated_marts(warehouse)

    @threadsafe_cached_property
    def as_of(self) -> date | None:
        """The snapshot date of the marts."""
        if self._reuse:
            stored_date = self._warehouse.noted(POSITION_MART, "as_of")
            return date.fromisoformat(stored_date) if stored_date else None
        return latest_snapshot_date(self.sources)

    @threadsafe_cached_property
    def positions(self) -> DataFrame:
        """Current stock and recent sales by barcode and shop."""
        if self._reuse:
            return self._warehouse.read(POSITION_MART)
        sales, as_of = run_concurrently(
            lambda: recent_sales(self.sources), lambda: self.as_of
        )
        return self._stored(
            POSITION_MART,
            build_stock_positions(
                sales, current_stock(self.sources, as_of), self.sources
            ),
        )

    @threadsafe_cached_property
    def dead(self) -> DataFrame:
        """In-stock positions with no recent net sales."""
        if self._reuse:
            return self._warehouse.read(DEAD_MART)
        return self._stored(DEAD_MART, dead_stock(self.positions))

    def dead_in(self, selection: Slice) -> DataFrame:
        """Return the dead stock positions that match `selection`."""
        return selection.of(self.dead, self.sources)

    def _stored(self, table: str, df: DataFrame) -> DataFrame:
        if self._warehouse:
            df = self._warehouse.replace(table, df)
            self._warehouse.note(table, "as_of", self.as_of)
        return df


def _has_dated_marts(warehouse: Warehouse) -> bool:
    return (
        warehouse.has_in_order(POSITION_MART, DEAD_MART)
        and warehouse.noted(POSITION_MART, "as_of") is not None
    )
