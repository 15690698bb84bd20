"""Entry points for supplier reports. Each takes a SparkSession and the source data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.ingest.current import open_sources_and_warehouse
from shelfwise.inventory.marts import Stock
from shelfwise.operators.shaping import cast_decimals_to_double
from shelfwise.sales.marts import Sales, PreaggregatedSales
from shelfwise.slicing.filters import UNFILTERED, Slice
from shelfwise.sources.tables import REPORT_YEAR, Sources
from shelfwise.suppliers import attribution, cards, directory, purchases, returns
from shelfwise.suppliers.purchases import purchase_lines


def purchase_line_mart(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the year's purchase lines with their site, counterparty, legal entity, brand and category.

    All sites are included because many deliveries go to the depot. The brand is looked up by barcode, falling
    back to the counterparty's brand.
    """
    return cast_decimals_to_double(
        purchases.write_purchase_mart(
            *open_sources_and_warehouse(spark, data_dir, output_dir, year)
        )
    )


def purchases_by_dimension(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return monthly purchases by brand, category, counterparty, legal entity and site.

    Site totals come from the ledger, which has no quantities; all other totals come from the purchase lines.
    """
    sources = Sources(spark, data_dir, year)
    return cast_decimals_to_double(
        purchases.summarise_purchases(purchase_lines(sources), sources)
    )


def sales_by_counterparty(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Attribute monthly sales to the counterparties that delivered the goods.

    Each barcode's sales are allocated in proportion to its purchases for the year. `exact_revenue` is revenue
    that needed no allocation; `purity_revenue` weights revenue by the squared share.
    """
    sources = Sources(spark, data_dir, year)
    return cast_decimals_to_double(
        attribution.attributed_sales(
            Sales(sources), purchase_lines(sources), "counterparty"
        )
    )


def sales_by_legal_entity(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Attribute monthly sales to legal entities, treating a renamed company's names as one entity."""
    sources = Sources(spark, data_dir, year)
    return cast_decimals_to_double(
        attribution.attributed_sales(Sales(sources), purchase_lines(sources), "entity")
    )


def supplier_month_views(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return monthly sales and purchases by brand, by counterparty and by legal entity."""
    sources = Sources(spark, data_dir, year)
    return cast_decimals_to_double(
        attribution.monthly_supplier_totals(
            PreaggregatedSales(sources), purchase_lines(sources)
        )
    )


def supplier_bridge(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return a bridge table from delivery note counterparties to assortment matrix brands, with purchase amounts."""
    return cast_decimals_to_double(
        purchases.bridge(purchase_lines(Sources(spark, data_dir, year)))
    )


def purchase_cover(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return purchase-to-sales ratios by category and by each supplier dimension.

    `cover_pct` is purchases as a percentage of revenue, and `cost_cover_pct` as a percentage of cost of goods
    sold. A `cost_cover_pct` above 100 means that stock is building up.
    """
    sources = Sources(spark, data_dir, year)
    return cast_decimals_to_double(
        attribution.purchases_to_sales_ratios(
            PreaggregatedSales(sources), purchase_lines(sources)
        )
    )


def supplier_negotiation_cards(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a scorecard per brand with its sales, purchases, returns, dead stock and effective margin.

    `real_margin_pct` adds the retro bonus to profit, using the brand's lowest rate in the supplier directory.
    """
    sources, warehouse = open_sources_and_warehouse(spark, data_dir, output_dir, year)
    cards_df = cards.build_negotiation_cards(
        PreaggregatedSales(sources), Stock(sources)
    )
    return cast_decimals_to_double(
        warehouse.report_set("negotiations").publish(
            "supplier_negotiation_cards", cards_df
        )
    )


def rename_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely counterparty renames with their confirmation status from the supplier directory.

    A pair qualifies if it shares barcodes and the old name's last delivery precedes the new name's first.
    Name similarity is not considered.
    """
    return directory.find_likely_renames(Sources(spark, data_dir))


def supplier_terms_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the supplier directory's free-text terms into a bonus percentage, delivery route and return policy."""
    return directory.parse_terms(Sources(spark, data_dir))


def returns_cube(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Aggregate returns to suppliers by month, site, category, brand and counterparty.

    `site_class` distinguishes shops, expired-goods sites and warehouses. `exchange` flags brands that exchange
    goods instead of refunding them.
    """
    return cast_decimals_to_double(returns.cube(Sources(spark, data_dir, year)))


def returns_by_dimension(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    selection: Slice = UNFILTERED,
) -> DataFrame:
    """Aggregate returns for each site scope, in total and by month, site, category and brand.

    All sales filters apply except ABC class, which returned goods do not have.
    """
    return cast_decimals_to_double(
        returns.summarise_returns(
            returns.cube(Sources(spark, data_dir, year), selection)
        )
    )


def returns_documents(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count return documents per site and month.

    A document can span many rows of `returns_cube`, so the count cannot be derived from the cube.
    """
    return returns.documents(Sources(spark, data_dir, year))


def supplier_returns_by_scope(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Report each brand's return terms and its returns from shops, shops plus expired-goods sites, and all sites."""
    sources = Sources(spark, data_dir, year)
    return cast_decimals_to_double(
        returns.summarise_by_supplier(returns.cube(sources), sources)
    )
