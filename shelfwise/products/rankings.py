"""Top and loss-making products, the product-by-store cube, and product cards.

`store_sales` is aggregated by product name and store, with product labels where the report needs them;
`monthly_sales` is aggregated by product name and month.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from shelfwise.functions.numbers import percent, sum_or_zero, sum_columns
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.ranking import top_n, top_n_per_group
from shelfwise.products.classes import with_abc, xyz
from shelfwise.sales.lines import MEASURES, margin_pct
from shelfwise.sources.folders import materialise

# Top-N product limits for the product table, the monthly series and the per-store rankings.
PUBLISHED_PRODUCTS = 4500
SERIES_PRODUCTS = 3500
PRODUCTS_PER_STORE = 30
STORES_PER_CARD = 8


def top_product_series(
    df: DataFrame, amount_col: str, gain_col: str, limit: int = SERIES_PRODUCTS
) -> DataFrame:
    """Return monthly `amount`, `gain` and `quantity` for the top `limit` products by annual amount."""
    named_rows = df.filter("product_name IS NOT NULL").withColumnsRenamed(
        {amount_col: "amount", gain_col: "gain"}
    )
    top_products = top_n(
        named_rows.groupBy("product_name").agg(*sum_columns("amount")),
        limit,
        [desc("amount"), "product_name"],
    )
    top_product_rows = lookup_join(
        named_rows, top_products.select("product_name", "rank"), "product_name", "inner"
    )
    return top_product_rows.groupBy("product_name", "mo", "rank").agg(
        *sum_columns("amount", "gain", "quantity")
    )


def build_store_cube(
    store_sales: DataFrame, num_published: int = PUBLISHED_PRODUCTS
) -> DataFrame:
    """Flag the chain's top products by revenue and add their share of total revenue. Expects materialised input."""
    product_totals = store_sales.groupBy("product_name").agg(*sum_columns("revenue"))
    top_products = materialise(
        product_totals.orderBy(desc("revenue"), "product_name").limit(num_published)
    )
    covered_pct = percent(
        top_products.agg(F.sum("revenue")).scalar(),
        store_sales.agg(F.sum("revenue")).scalar(),
    )
    published_flags = top_products.select("product_name", lit(True).alias("published"))
    cube = lookup_join(store_sales, published_flags, "product_name").fillna(
        {"profit": 0, "published": False}
    )
    return cube.select(
        "product_name",
        "store",
        *MEASURES,
        "published",
        covered_pct.alias("covered_pct"),
    )


def cube_coverage(cube: DataFrame) -> DataFrame:
    """Return the count and revenue of unpublished products per store, from the output of `build_store_cube`."""
    is_unpublished = ~col("published")
    store_totals = cube.groupBy("store").agg(
        count("*").alias("products"),
        count_if(is_unpublished).alias("unpublished_products"),
        *sum_columns("revenue"),
        sum_or_zero("revenue", where=is_unpublished).alias("unpublished_revenue"),
    )
    return store_totals.withColumn(
        "covered_pct", percent(col("revenue") - col("unpublished_revenue"), "revenue")
    )


def top_products_per_store(
    store_sales: DataFrame, limit: int = PRODUCTS_PER_STORE
) -> DataFrame:
    """Return the top `limit` products by revenue for each store."""
    top_products = top_n_per_group(
        store_sales, limit, [desc("revenue"), "product_name"], ["store"]
    )
    return top_products.select(
        "store", "product_name", "rank", "category", "supplier", *MEASURES
    )


def find_loss_making_products(store_sales: DataFrame) -> DataFrame:
    """Return products with negative annual profit, with the number of stores selling each at a loss."""
    product_keys = ("product_name", "category", "supplier")
    is_loss = col("profit") < 0
    totals = store_sales.groupBy(*product_keys).agg(
        *sum_columns(*MEASURES),
        count("*").alias("stores"),
        count_if(is_loss).alias("losing_stores"),
    )
    return totals.filter(is_loss).select(
        *product_keys, *MEASURES, margin_pct(), "stores", "losing_stores"
    )


def build_product_cards(
    monthly_sales: DataFrame, store_sales: DataFrame, dead_stock: DataFrame
) -> DataFrame:
    """Return each product's ABC/XYZ classes, latest revenue change, top stores and dead stock.

    Expects materialised `monthly_sales`. The arrays collected per product have at most one entry per month or store.
    """
    months_desc = sort_array(collect_list(struct("mo", "revenue")), asc=False)
    revenue_history = monthly_sales.groupBy("product_name").agg(
        *sum_columns("revenue"), F.slice(months_desc, 1, 2).alias("latest")
    )
    ranked_stores = sort_array(collect_list(struct(-col("revenue"), "store")))
    top_stores = store_sales.groupBy("product_name").agg(
        F.slice(ranked_stores["store"], 1, STORES_PER_CARD).alias("top_stores")
    )
    dead_stock_totals = dead_stock.groupBy("product_name").agg(
        F.sum("value").alias("dead_value"), count_distinct("store").alias("dead_stores")
    )

    products = with_abc(revenue_history)
    for details in (xyz(monthly_sales), top_stores, dead_stock_totals):
        products = products.join(details, "product_name", "left")
    latest_month = get("latest", 0)
    previous_revenue = get("latest", 1)["revenue"]
    change_pct = when(
        previous_revenue > 0,
        percent(latest_month["revenue"] - previous_revenue, previous_revenue),
    )
    return products.fillna({"dead_value": 0, "dead_stores": 0}).select(
        "product_name",
        "revenue",
        "abc",
        "xyz",
        latest_month["mo"].alias("last_mo"),
        latest_month["revenue"].alias("last_revenue"),
        change_pct.alias("change_pct"),
        "top_stores",
        "dead_value",
        "dead_stores",
    )
