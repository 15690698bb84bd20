"""Entry points for the product reports. Each takes a SparkSession and the source data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.concurrency import run_concurrently
from shelfwise.inventory.marts import Stock
from shelfwise.operators.shaping import cast_decimals_to_double, union_with_label
from shelfwise.products import classes, identity, rankings
from shelfwise.sales.lines import sum_measures
from shelfwise.sales.marts import Sales
from shelfwise.slicing.filters import UNFILTERED, Slice
from shelfwise.slicing.sliced import load_filtered_sales
from shelfwise.sources.folders import materialise
from shelfwise.sources.tables import REPORT_YEAR, Sources
from shelfwise.suppliers.purchases import purchase_lines


def product_abc(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    selection: Slice = UNFILTERED,
) -> DataFrame:
    """Classify products by cumulative revenue share: A up to 80%, B up to 95% and C for the rest.

    `cum_share` is the combined share of all products with equal or higher revenue, so tied products get
    the same class.
    """
    sales = load_filtered_sales(Sources(spark, data_dir, year), selection)
    return cast_decimals_to_double(classes.abc(sales.by_product_and_shop()))


def product_xyz(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Classify products by monthly revenue variability: X for stable, Y for variable and Z for erratic.

    `variation` is the coefficient of variation over the product's months with sales, excluding the dataset's
    last month. Products sold in too few of those months are class Z, and products sold in none get "-".
    """
    sales = Sales(Sources(spark, data_dir, year))
    return classes.xyz(
        materialise(sales.totals("product_name", "mo").drop("profit", "quantity"))
    )


def abc_xyz_summary(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the product count, revenue and profit for each ABC/XYZ combination.

    Rows where `xyz` is "all" are subtotals for an ABC class.
    """
    monthly_sales = materialise(
        Sales(Sources(spark, data_dir, year)).totals("product_name", "mo")
    )
    abc, xyz = run_concurrently(
        lambda: classes.with_abc(sum_measures(monthly_sales, "product_name")),
        lambda: classes.xyz(monthly_sales),
    )
    return cast_decimals_to_double(classes.summarise_classes(abc, xyz))


def pareto_curve(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    selection: Slice = UNFILTERED,
) -> DataFrame:
    """Return points on the cumulative revenue curve, with products ranked by descending revenue.

    The curve is sampled at about 200 evenly spaced ranks. It can exceed 100% if some products have negative
    revenue.
    """
    sales = load_filtered_sales(Sources(spark, data_dir, year), selection)
    return classes.pareto_points(sales.totals("product_name"))


def abc_within_slices(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each product's ABC class per store and per category, to identify local best sellers."""
    sales = Sales(Sources(spark, data_dir, year))
    return cast_decimals_to_double(
        classes.abc_in_slices(materialise(sales.by_product_and_shop()))
    )


def top_product_months(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return monthly time series for the top 3500 products by sales and the top 3500 by purchases.

    `amount` and `gain` are revenue and profit when `source` is "sales", and cost and markup when it is "purchases".
    """
    sources = Sources(spark, data_dir, year)
    series_by_source = {
        "sales": rankings.top_product_series(
            materialise(Sales(sources).totals("product_name", "mo")),
            "revenue",
            "profit",
        ),
        "purchases": rankings.top_product_series(
            purchase_lines(sources), "amount", "markup"
        ),
    }
    return cast_decimals_to_double(union_with_label("source", series_by_source))


def product_store_cube(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return sales by product and store, with the revenue share of the top 4500 products.

    All products are included; `published` flags the top ones.
    """
    store_sales = materialise(
        Sales(Sources(spark, data_dir, year)).totals("product_name", "store")
    )
    return cast_decimals_to_double(rankings.build_store_cube(store_sales))


def product_cube_coverage(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    published: int = rankings.PUBLISHED_PRODUCTS,
) -> DataFrame:
    """Return each store's product count and revenue outside the chain's top `published` products."""
    store_sales = materialise(
        Sales(Sources(spark, data_dir, year)).totals("product_name", "store")
    )
    return cast_decimals_to_double(
        rankings.cube_coverage(rankings.build_store_cube(store_sales, published))
    )


def store_top_products(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    selection: Slice = UNFILTERED,
) -> DataFrame:
    """Return the top 30 products by revenue for each store."""
    sales = load_filtered_sales(Sources(spark, data_dir, year), selection)
    return cast_decimals_to_double(
        rankings.top_products_per_store(sales.by_product_and_shop())
    )


def loss_making_products(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    selection: Slice = UNFILTERED,
) -> DataFrame:
    """Return products sold below cost over the year, with the number of stores selling each at a loss."""
    sales = load_filtered_sales(Sources(spark, data_dir, year), selection)
    return cast_decimals_to_double(
        rankings.find_loss_making_products(sales.by_product_and_shop())
    )


def product_cards(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Summarise each product for buyers: ABC/XYZ classes, latest revenue change, top stores and dead stock.

    `change_pct` compares the product's last two months with sales, and `top_stores` lists up to eight stores
    by descending revenue.
    """
    sources = Sources(spark, data_dir, year)
    sales = Sales(sources)
    monthly_sales, dead_stock = run_concurrently(
        lambda: materialise(sales.totals("product_name", "mo")),
        lambda: Stock(sources).dead,
    )
    return cast_decimals_to_double(
        rankings.build_product_cards(
            monthly_sales, sales.totals("product_name", "store"), dead_stock
        )
    )


def attribution_conflicts(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """List product names with conflicting labels in the product matrix, so that it can be corrected.

    `moved_revenue` is the revenue reported under labels that differ from those of its own barcodes.
    """
    return cast_decimals_to_double(
        identity.find_label_conflicts(Sales(Sources(spark, data_dir, year)))
    )


def product_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group barcodes that identify the same product, following barcode and name changes transitively.

    Two barcodes are linked if they were ever sold under the same name. Each row has a barcode, the minimum
    barcode in its group, and the group's size and revenue.
    """
    return cast_decimals_to_double(
        identity.group_connected_barcodes(Sources(spark, data_dir))
    )
