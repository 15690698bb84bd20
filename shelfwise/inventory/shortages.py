"""Lost sales from stockouts and assortment gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from shelfwise.functions.goods import DAILY_CATEGORIES, is_piece_goods
from shelfwise.functions.numbers import null_to_zero, ratio
from shelfwise.inventory.marts import month_need
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.ranking import with_rank
from shelfwise.sales.lines import MEASURES
from shelfwise.thresholds import DEFAULT_THRESHOLDS, Thresholds

GAP_MIN_STORES = 25


def out_of_stock(
    positions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return fast-selling retail positions that are out of stock, with availability at other retail shops."""
    stock = col("stock")
    piece_goods = is_piece_goods()
    # A barcode has one position per shop, so the window partitions are small.
    barcode_window = Window.partitionBy("barcode")
    network_columns = {
        "donor_stores": count_if(stock >= thresholds.elsewhere_min_stock).over(
            barcode_window
        ),
        "network_stock": F.sum(greatest(stock, lit(0))).over(barcode_window),
    }
    is_stockout = (col("sold90") >= thresholds.shortage_min_sold) & (stock <= 0)
    # Other positions only contribute their stock, so null out their detail columns to reduce shuffle size.
    detail_columns = {
        name: when(is_stockout, col(name))
        for name in ("store", "sold_name", "category", "supplier", "sold90")
    }
    retail_positions = (
        positions.filter("NOT wholesale")
        .withColumns(detail_columns)
        .withColumns(network_columns)
    )
    return retail_positions.filter(is_stockout).select(
        "barcode",
        "store",
        col("sold_name").alias("product_name"),
        "category",
        "supplier",
        "sold90",
        month_need().alias("month_need"),
        *network_columns,
        (col("donor_stores") > 0).alias("elsewhere"),
        piece_goods.alias("piece_goods"),
        (piece_goods & col("category").isin(*DAILY_CATEGORIES)).alias("daily_zero_ok"),
    )


def priced(
    shortages: DataFrame, product_totals: DataFrame, *label_columns: str
) -> DataFrame:
    """Estimate monthly losses for each piece-goods shortage from the product's yearly average price and margin."""
    sold_products = product_totals.filter("quantity > 0").select(
        "product_name", *MEASURES
    )
    unit_price = ratio("revenue", "quantity")
    return lookup_join(
        shortages.filter("piece_goods"), sold_products, "product_name"
    ).select(
        "barcode",
        "store",
        "product_name",
        *label_columns,
        "month_need",
        col("quantity").isNotNull().alias("priced"),
        unit_price.alias("unit_price"),
        null_to_zero(col("month_need") * unit_price).alias("lost_revenue"),
        null_to_zero(col("month_need") * ratio("profit", "quantity")).alias(
            "lost_profit"
        ),
    )


def find_assortment_gaps(
    product_shop_sales: DataFrame, min_stores: int = GAP_MIN_STORES
) -> DataFrame:
    """Find widely sold products that each shop does not sell, ranked by median revenue per shop.

    `product_shop_sales` holds materialised totals by product name and shop, so collected arrays have at most one
    entry per shop. Exploding each product's missing shops avoids a cross join of shops and products.
    """
    all_shops = product_shop_sales.agg(collect_set("store")).scalar()
    product_keys = ("product_name", "category", "supplier")
    products = (
        product_shop_sales.filter("revenue > 0")
        .groupBy(*product_keys)
        .agg(
            count("*").alias("selling_stores"),
            collect_list("store").alias("sellers"),
            sort_array(collect_list("revenue")).alias("revenues"),
        )
    )
    # Spark's built-in median returns a double, so floating-point error would break ties in the ranking.
    median = expr(
        "(revenues[(size(revenues) - 1) div 2] + revenues[size(revenues) div 2]) / 2"
    )
    common_products = products.filter(col("selling_stores") >= min_stores).withColumns(
        {"median_revenue": median, "lacking": array_except(all_shops, "sellers")}
    )
    gaps = common_products.select(
        explode("lacking").alias("store"),
        *product_keys,
        "selling_stores",
        "median_revenue",
    )
    ranked_gaps = with_rank(
        gaps, struct(-col("median_revenue"), "product_name"), within=["store"]
    )
    return ranked_gaps.withColumn("rank", col("rank").cast("int"))
