"""Market basket queries. Each takes a Spark session and the source data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.baskets import categories, network
from shelfwise.baskets.pairs import ItemBaskets, build_best_seller_shortlist
from shelfwise.baskets.substitutes import find_substitutes
from shelfwise.sales.marts import Sales
from shelfwise.sources.tables import REPORT_YEAR, Sources
from shelfwise.thresholds import DEFAULT_THRESHOLDS, Thresholds


def basket_item_pairs(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return all product pairs that meet minimum support, with their lift and kind of association.

    Lift is the ratio of observed co-occurrence to that expected by chance. `confidence_ab` is the percentage of
    receipts with product A that also contain product B. Bags, cups and other non-piece goods are excluded.
    """
    return ItemBaskets(Sales(Sources(spark, data_dir, year)), thresholds).pairs


def cross_sell_shortlist(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the most frequent best-seller pairs of each kind, for merchandisers to review.

    Each kind has a fixed limit so that variants of one product cannot dominate the list; `found`
    is the kind's pair count before that limit is applied.
    """
    return build_best_seller_shortlist(
        Sales(Sources(spark, data_dir, year)), thresholds
    )


def basket_category_pairs(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """How often each two categories share a receipt, compared with chance.

    A lift near 1 means that both are merely popular. `published` marks the forty most frequent pairs.
    """
    return categories.category_pairs(Sales(Sources(spark, data_dir, year)), thresholds)


def basket_anchor_products(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count co-purchase links per product; a stockout of a highly linked product also reduces other sales.

    `hub_strength` sums the receipt counts of the product's pairs among the 20 most frequent shortlist pairs.
    """
    baskets = ItemBaskets(Sales(Sources(spark, data_dir, year)), thresholds)
    return network.compute_anchor_products(baskets.links, baskets.shortlist())


def substitute_pairs(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return pairs of substitute products within a category, strongest evidence first.

    A pair qualifies if its `expected` co-occurrence by chance is high but its lift is below
    0.8. Pairs that never co-occur are included.
    """
    return find_substitutes(
        ItemBaskets(Sales(Sources(spark, data_dir, year)), thresholds)
    )


def basket_structure(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the share of single-product receipts and average receipt size and value, by shop and by category.

    A retail receipt's full value counts towards every category it contains; `uplift_pct` compares the
    resulting average with the chain average.
    """
    return categories.summarize_receipts(Sales(Sources(spark, data_dir, year)))


def frequent_baskets(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return frequent itemsets of two or more products.

    An itemset must appear on at least 30 receipts and at least 1 in 5000. `items` joins its barcodes with "|".
    """
    return ItemBaskets(
        Sales(Sources(spark, data_dir, year)), thresholds
    ).frequent_sets()


def basket_clusters(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return clusters of products connected by co-purchase links, as candidates for shelving together.

    There is one row per linked barcode; each cluster is identified by its minimum barcode.
    """
    return network.clusters(
        ItemBaskets(Sales(Sources(spark, data_dir, year)), thresholds).links
    )
