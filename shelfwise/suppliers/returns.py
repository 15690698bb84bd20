"""Supplier return reports.

Most of the return value comes from warehouses and expired-goods sites, so metrics are broken down
by site class and consumers choose the scope.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    month,
    sort_array,
    when,
)

from shelfwise.conform import with_site_class, with_trade_labels
from shelfwise.functions.dates import filter_by_year
from shelfwise.functions.goods import NO_BRAND
from shelfwise.functions.numbers import percent, sum_or_zero, sum_columns
from shelfwise.operators.grouping import (
    aggregate_by_grain,
    dimension_grains,
    with_dimension_member,
)
from shelfwise.operators.joins import reference_join
from shelfwise.operators.shaping import explode_by_conditions, with_empty_groups
from shelfwise.slicing.filters import UNFILTERED, Slice
from shelfwise.sources.tables import Sources
from shelfwise.suppliers.directory import return_terms
from shelfwise.suppliers.purchases import read_ledger

CUBE_KEYS = ("mo", "store", "site_class", "category", "supplier", "counterparty")
CUBE_MEASURES = ("amount", "retail_amount", "quantity", "lines")
SCOPES = {
    "retail": ("retail",),
    "retail_expired": ("retail", "expired"),
    "all": ("retail", "expired", "warehouse"),
}


def report_year_lines(sources: Sources) -> DataFrame:
    """Read the raw return lines for the report year."""
    return filter_by_year(sources.table("return_lines"), "doc_date", sources.year)


def cube(sources: Sources, selection: Slice = UNFILTERED) -> DataFrame:
    """Aggregate the year's returns by `CUBE_KEYS`. `exchange` flags in-kind exchanges, which are not refunded."""
    lines = selection.of(
        with_trade_labels(_get_lines_with_site_class(sources), sources), sources
    )
    aggregated = lines.groupBy(*CUBE_KEYS).agg(
        sum_or_zero("amount_purchase").alias("amount"),
        sum_or_zero("amount_retail").alias("retail_amount"),
        sum_or_zero("quantity").alias("quantity"),
        count("*").alias("lines"),
    )
    exchange_terms = (
        sources.table("supplier_directory")
        .filter("exchange_ok")
        .groupBy(col("matrix_supplier").alias("supplier"))
        .agg(
            bool_or(isnull("exchange_store")).alias("anywhere"),
            collect_set("exchange_store").alias("sites"),
        )
    )
    is_exchange = coalesce(
        col("anywhere") | array_contains("sites", col("store")), lit(False)
    )
    return reference_join(aggregated, exchange_terms, "supplier").select(
        *CUBE_KEYS, *CUBE_MEASURES, is_exchange.alias("exchange")
    )


def documents(sources: Sources) -> DataFrame:
    """Count distinct return documents by month and site. The count is not additive across cube cells."""
    by_month_and_site = _get_lines_with_site_class(sources).groupBy("mo", "store")
    return by_month_and_site.agg(
        count_distinct("doc_number").alias("documents"), count("*").alias("lines")
    )


def monthly_ledger_totals(sources: Sources) -> DataFrame:
    """Aggregate ledger returns by month, for reconciliation with the cube."""
    ledger = read_ledger(sources, "return").withColumnRenamed(
        "amount_retail", "retail_amount"
    )
    return ledger.groupBy("mo").agg(
        count_distinct("doc_number").alias("documents"),
        *sum_columns("amount", "retail_amount"),
    )


def summarise_returns(returns: DataFrame) -> DataFrame:
    """Roll up the cube for each of `SCOPES`: chain-wide, and by month, site, category and brand."""
    dimensions = {
        "month": "mo",
        "store": "store",
        "category": "category",
        "supplier": "supplier",
    }
    grains = {"network": ("scope",), **dimension_grains(dimensions, "scope")}
    aggregated = aggregate_by_grain(
        _explode_scopes(returns),
        grains,
        *sum_columns(*CUBE_MEASURES),
        _exchange_amount(),
    )
    member_totals = with_dimension_member(aggregated, dimensions).fillna(
        {"member": "all"}
    )
    return member_totals.select(
        "scope", "dimension", "member", *CUBE_MEASURES, "exchange_amount"
    )


def summarise_by_supplier(returns: DataFrame, sources: Sources) -> DataFrame:
    """Aggregate returns by brand for each of `SCOPES`, including its counterparties and return terms."""
    scoped_returns = _explode_scopes(returns)
    brand_totals = scoped_returns.groupBy("scope", "supplier").agg(
        *sum_columns("amount"),
        _exchange_amount(),
        *sum_columns("lines"),
        sort_array(collect_set("counterparty")).alias("counterparties"),
    )
    terms = return_terms(sources)
    return reference_join(brand_totals, terms, "supplier").select(
        *brand_totals.columns, *terms.drop("supplier").columns
    )


def site_class_totals(returns: DataFrame, sources: Sources) -> DataFrame:
    """Aggregate returns by site class, always including an "all" row reconciled against the ledger."""
    with_overall = returns.withColumn(
        "site_class", explode(array("site_class", lit("all")))
    )
    by_site_class = with_empty_groups(with_overall, "site_class", ["all"]).groupBy(
        "site_class"
    )
    totals = by_site_class.agg(
        *(sum_or_zero(measure).alias(measure) for measure in CUBE_MEASURES),
        _exchange_amount(),
        sum_or_zero("amount", where=col("supplier") == NO_BRAND).alias(
            "unmapped_amount"
        ),
    )
    ledger_amount = read_ledger(sources, "return").agg(sum_or_zero("amount")).scalar()
    with_ledger = totals.withColumn(
        "ledger_amount", when(col("site_class") == "all", ledger_amount)
    )
    return with_ledger.withColumn(
        "diff_pct", percent(col("amount") - col("ledger_amount"), "ledger_amount")
    )


def _explode_scopes(returns: DataFrame) -> DataFrame:
    scope_conditions = {
        scope: col("site_class").isin(*site_classes)
        for scope, site_classes in SCOPES.items()
    }
    return explode_by_conditions(returns, "scope", scope_conditions)


def _exchange_amount() -> Column:
    return sum_or_zero("amount", where=col("exchange")).alias("exchange_amount")


def _get_lines_with_site_class(sources: Sources) -> DataFrame:
    return with_site_class(report_year_lines(sources), sources).withColumn(
        "mo", month("doc_date")
    )
