"""Conform source records to the chain's canonical site, category and supplier names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from shelfwise.functions.goods import NO_BRAND, NO_CATEGORY, own_production_group
from shelfwise.functions.text import trimmed
from shelfwise.operators.joins import reference_join, lookup_join
from shelfwise.sources.tables import Sources


def conform_shops(
    df: DataFrame, sources: Sources, keep_others: bool = False
) -> DataFrame:
    """Keep rows whose `store` exactly matches a listed shop, map it to its canonical name and add `wholesale`.

    With `keep_others`, unmatched rows are retained with null in both columns.
    """
    shops = (
        sources.table("store_names")
        .filter("in_keep")
        .selectExpr("raw_store AS store", "canon", "wholesale")
    )
    joined = reference_join(df, shops, "store", "left" if keep_others else "inner")
    return joined.drop("store").withColumnRenamed("canon", "store")


def get_shop_names(sources: Sources) -> list[str]:
    """Return the sorted canonical names that `conform_shops` can produce."""
    return sorted(
        sources.table("store_names")
        .filter("in_keep")
        .agg(collect_set("canon"))
        .first()[0]
    )


def conform_all_sites(df: DataFrame, sources: Sources) -> DataFrame:
    """Trim `store` and map it to its canonical name; unknown sites keep their trimmed name.

    Trimming is more expensive than the scan, so it is applied only to the few rows without an exact match.
    """
    names = (
        sources.table("store_names")
        .filter(col("raw_store") == trimmed("raw_store"))
        .select("raw_store", "canon")
    )
    exact_joined = reference_join(df, names.toDF("store", "exact"), "store")
    with_fallback_key = exact_joined.withColumn(
        "store", when(isnull("exact"), trimmed("store"))
    )
    joined = reference_join(with_fallback_key, names.toDF("store", "canon"), "store")
    return joined.withColumn("store", coalesce("exact", "canon", "store")).drop(
        "exact", "canon"
    )


def with_wholesale(df: DataFrame, sources: Sources) -> DataFrame:
    """Add the `wholesale` flag. `store` must already be conformed."""
    return _with_site_flag(df, sources, "wholesale", "wholesale")


def with_shop_flag(df: DataFrame, sources: Sources) -> DataFrame:
    """Add the `shop` flag, true for sites included in sales reporting. `store` must already be conformed."""
    return _with_site_flag(df, sources, "in_keep", "shop")


def with_site_class(df: DataFrame, sources: Sources) -> DataFrame:
    """Add `site_class` (retail, expired or warehouse) and conform shop names; other site names are unchanged."""
    names = sources.table("store_names").selectExpr(
        "raw_store AS store", "canon", "kind", "in_keep"
    )
    is_shop = col("in_keep")
    site_class = when(col("kind").isin("expired", "warehouse"), col("kind")).when(
        is_shop, "retail"
    )
    conformed_cols = {
        "store": when(is_shop, col("canon")).otherwise(col("store")),
        "site_class": site_class.otherwise("warehouse"),
    }
    return (
        reference_join(df, names, "store")
        .withColumns(conformed_cols)
        .drop("canon", "kind", "in_keep")
    )


def with_matrix_entry(df: DataFrame, sources: Sources) -> DataFrame:
    """Add `in_matrix` and look up `category` and `supplier` in the assortment matrix (null if missing).

    The matrix may have duplicate barcodes, so the minimum of each column is taken to avoid join fan-out.
    """
    matrix_lookup = (
        sources.table("assortment_matrix")
        .groupBy("barcode")
        .agg(
            expr("min(category) AS category"),
            expr("min(supplier) AS supplier"),
            expr("true AS in_matrix"),
        )
    )
    return lookup_join(df, matrix_lookup, "barcode").withColumn(
        "in_matrix", isnotnull("in_matrix")
    )


def with_barcode_labels(df: DataFrame, sources: Sources) -> DataFrame:
    """Apply `with_matrix_entry` and fill null categories and suppliers with the not-in-matrix labels."""
    return with_matrix_entry(df, sources).fillna(
        {"category": NO_CATEGORY, "supplier": NO_BRAND}
    )


def with_goods_labels(df: DataFrame, sources: Sources) -> DataFrame:
    """Apply `with_barcode_labels`, deriving the category of own-production goods from the product name."""
    return with_barcode_labels(df, sources).withColumn(
        "category", coalesce(own_production_group(), "category")
    )


def with_trade_labels(lines: DataFrame, sources: Sources) -> DataFrame:
    """Enrich purchase or return lines with their category and three supplier attributes.

    `counterparty` is the name on the document, `entity` is the legal entity after a confirmed rename,
    and `supplier` is the barcode's brand, falling back to the counterparty's usual brand.
    """
    supplier_lookup = (
        sources.table("supplier_directory")
        .withColumnRenamed("incoming_supplier", "counterparty")
        .groupBy("counterparty")
        .agg(
            expr("min(renamed_to) FILTER (WHERE rename_confirmed) AS entity"),
            expr("min(matrix_supplier) AS usual_brand"),
        )
    )
    joined = reference_join(
        lines.withColumnRenamed("supplier", "counterparty"),
        supplier_lookup,
        "counterparty",
    )
    labels = {
        "entity": coalesce("entity", "counterparty"),
        "supplier": coalesce("supplier", "usual_brand", lit(NO_BRAND)),
        "category": coalesce(own_production_group(), "category", lit(NO_CATEGORY)),
    }
    return (
        with_matrix_entry(joined, sources)
        .withColumns(labels)
        .drop("usual_brand", "in_matrix")
    )


def _with_site_flag(
    df: DataFrame, sources: Sources, source_col: str, flag_col: str
) -> DataFrame:
    sites = (
        sources.table("store_names")
        .groupBy(col("canon").alias("store"))
        .agg(bool_or(source_col).alias(flag_col))
    )
    return reference_join(df, sites, "store").fillna({flag_col: False})
