"""Reports on the product segments that the owner monitors closely."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, desc, expr

from shelfwise.functions.goods import own_production_group
from shelfwise.operators.grouping import Grains, grain_keys
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.operators.shaping import explode_by_conditions, union_by_name
from shelfwise.products.classes import with_abc
from shelfwise.sales.lines import MEASURES, margin_pct
from shelfwise.sales.marts import Sales
from shelfwise.sales.receipts import count_receipts, summarise
from shelfwise.sources.folders import materialise

# Each focus group is a SQL condition on the line mart. Groups may overlap.
FOCUS_GROUPS = {
    "kitchen": "kitchen",
    "coffee": "category = 'Machine drinks' AND NOT wholesale",
    "hot_dog": "product_name RLIKE '(?is)hot.*dog' AND NOT wholesale",
    "wholesale": "wholesale",
}
FOCUS_PRODUCTS = 60
FOCUS_SECTIONS = {
    "total": (),
    "month": ("mo",),
    "store": ("store",),
    "product": ("product_name",),
    "product_month": ("product_name", "mo"),
}
KITCHEN_SECTIONS = {
    "total": (),
    "subgroup": ("subgroup",),
    "month": ("mo",),
    "store": ("store",),
    "store_month": ("store", "mo"),
    "product": ("product_name",),
    "product_store": ("product_name", "store"),
}
METRIC_COLUMNS = (*MEASURES, "margin_pct", "receipts", "skus", "stores")


def kitchen(sales: Sales) -> DataFrame:
    """Summarise deli and bakery sales for each of `KITCHEN_SECTIONS`, with ABC classes within the segment."""
    lines = sales.plain_lines.filter("kitchen").withColumn(
        "subgroup", own_production_group()
    )
    products, other_sections = _aggregate_sections(lines, KITCHEN_SECTIONS)
    report = union_by_name([with_abc(products), other_sections])
    return report.select(
        "section", "subgroup", "mo", "store", "product_name", *METRIC_COLUMNS, "abc"
    )


def summarise_focus_groups(
    sales: Sales, groups: Mapping[str, str] = FOCUS_GROUPS, top_n: int = FOCUS_PRODUCTS
) -> DataFrame:
    """Summarise each group's sales for each of `FOCUS_SECTIONS`. All groups share one scan of the lines."""
    lines = explode_by_conditions(
        sales.lines,
        "focus_group",
        {name: expr(condition) for name, condition in groups.items()},
    )
    products, other_sections = _aggregate_sections(
        lines,
        {section: ("focus_group", *keys) for section, keys in FOCUS_SECTIONS.items()},
    )
    top_products = top_n_per_group(
        products, top_n, [desc("revenue"), "product_name"], ["focus_group"]
    )
    return union_by_name([top_products, other_sections]).select(
        "focus_group", "section", "mo", "store", "product_name", *METRIC_COLUMNS
    )


def _aggregate_sections(
    lines: DataFrame, sections: Grains
) -> tuple[DataFrame, DataFrame]:
    """Compute metrics per section, split into the "product" section and all other sections."""
    projected = materialise(
        lines.select("transaction_id", "barcode", *grain_keys(sections), *MEASURES)
    )
    metrics = summarise(
        projected,
        count_receipts(projected, sections),
        sections,
        count_distinct("store").alias("stores"),
    )
    summary = materialise(
        metrics.select("*", margin_pct()).withColumnRenamed("grain", "section")
    )
    return summary.filter("section = 'product'"), summary.filter("section != 'product'")
