"""Cell-level invariants that published reports must satisfy for any input. A violation indicates a bad build."""

import json
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from shelfwise.functions.goods import NO_CATEGORY, NON_PIECE_CATEGORIES
from shelfwise.functions.numbers import sum_or_zero
from shelfwise.operators.grouping import select_dimension
from shelfwise.operators.shaping import (
    one_row,
    union_by_name,
    union_with_label,
    with_empty_groups,
)
from shelfwise.plans.daily import MissingReportError, require_reports
from shelfwise.plans.release import Edition
from shelfwise.sales.lines import conformed_lines
from shelfwise.sources.tables import Sources
from shelfwise.thresholds import Thresholds

# Two sums match if they differ by less than one cent plus the relative tolerance times their magnitude.
ABSOLUTE_TOLERANCE = 0.01
RELATIVE_TOLERANCE = 1e-9


def violations(edition: Edition, sources: Sources) -> DataFrame:
    """Count checked cells and violations for each invariant in a completed edition.

    The year, receipt line watermark and thresholds come from the edition's build record, so lines
    loaded after the build do not cause violations.
    """
    build_record = edition.reports.record()
    read_report = edition.read
    if build_record is None:
        raise MissingReportError(
            f"{edition.reports.folder.path} holds no finished set; run the daily build there."
        )
    require_reports(edition.reports, build_record.reports)
    watermark = lit(build_record.loaded_through).cast("timestamp_ntz")
    loaded_lines = sources.table("receipt_lines").filter(col("loaded_at") <= watermark)
    lines = conformed_lines(
        replace(sources, year=build_record.year).with_table(
            "receipt_lines", loaded_lines
        )
    )

    sum_checks = _build_sum_comparisons(
        read_report, lines.filter(col("sale_date") <= build_record.period_end)
    )
    row_checks = _build_pair_checks(
        read_report, Thresholds(**json.loads(build_record.thresholds))
    ) | _build_total_checks(read_report)
    row_checks["stale_list_is_fresh"] = one_row(sources.spark).select(
        lit(edition.is_fresh()).alias("holds")
    )
    abs_diff = F.abs(sum_or_zero("left") - sum_or_zero("right"))
    magnitude = F.abs(sum_or_zero("right"))
    within_tolerance = abs_diff < magnitude * RELATIVE_TOLERANCE + ABSOLUTE_TOLERANCE
    sum_results = (
        union_with_label("invariant", sum_checks)
        .groupBy("invariant", "cell")
        .agg(within_tolerance.alias("holds"))
    )
    results = union_by_name([sum_results, union_with_label("invariant", row_checks)])
    by_invariant = with_empty_groups(
        results, "invariant", sum_checks | row_checks
    ).groupBy("invariant")
    return by_invariant.agg(
        count("holds").alias("checked"), count_if(~col("holds")).alias("violations")
    )


def _build_sum_comparisons(
    read_report: Callable[[str], DataFrame], lines: DataFrame
) -> dict[str, DataFrame]:
    summary = read_report("sales_by_dimension")
    trends = read_report("dimension_month_trends")
    returns = read_report("returns_cube")
    monthly_sales = select_dimension(summary, "month").withColumnRenamed("month", "mo")
    monthly_shop_sales = select_dimension(trends, "store")
    category_cells = select_dimension(
        read_report("store_trend_cubes"), "category"
    ).filter("mo IS NOT NULL")
    supplier_returns = read_report("supplier_returns_by_scope").filter("scope = 'all'")
    category_returns = select_dimension(
        read_report("returns_by_dimension").filter("scope = 'all'"), "category"
    )
    site_class_returns = read_report("returns_totals").filter("site_class != 'all'")
    return {
        "shop_months_match_lines": _join_amounts(
            monthly_shop_sales, lines, ["store", "mo"]
        ),
        "shops_add_up_to_chain": _join_amounts(
            monthly_shop_sales, select_dimension(trends, "network"), ["mo"]
        ),
        "trends_match_summary": _join_amounts(
            select_dimension(trends, "supplier"),
            select_dimension(summary, "supplier"),
            ["supplier"],
        ),
        "category_cube_matches_trends": _join_amounts(
            category_cells, select_dimension(trends, "category"), ["category", "mo"]
        ),
        "product_cube_matches_shops": _join_amounts(
            read_report("product_store_cube"),
            select_dimension(summary, "store"),
            ["store"],
        ),
        "classes_match_products": _join_amounts(
            read_report("abc_xyz_summary").filter("xyz = 'all'"),
            read_report("product_abc"),
            ["abc"],
        ),
        "counterparties_lose_nothing": _join_amounts(
            read_report("sales_by_counterparty"), monthly_sales, ["mo"]
        ),
        "entities_lose_nothing": _join_amounts(
            read_report("sales_by_legal_entity"), monthly_sales, ["mo"]
        ),
        "returns_cube_holds_every_line": _join_amounts(
            returns, read_report("returns_documents"), ["mo", "store"], "lines"
        ),
        "return_scopes_match_cube": _join_amounts(
            supplier_returns, returns, ["supplier"], "amount"
        ),
        "return_categories_match_cube": _join_amounts(
            category_returns, returns, ["category"], "amount"
        ),
        "return_classes_match_cube": _join_amounts(
            site_class_returns, returns, ["site_class"], "amount"
        ),
    }


def _build_total_checks(
    read_report: Callable[[str], DataFrame],
) -> dict[str, DataFrame]:
    """Build checks on totals. Merging counterparties into entities must not add names or reduce exact revenue."""
    counterparties = read_report("sales_by_counterparty")
    entities = read_report("sales_by_legal_entity")
    counterparty_count = counterparties.agg(count_distinct("counterparty")).scalar()
    exact_revenue = counterparties.agg(sum_or_zero("exact_revenue")).scalar()
    avg_monthly_revenue = read_report("sales_months").agg(avg("revenue")).scalar()
    lost_revenue = sum_or_zero("lost_revenue")
    checks = {
        "entities_are_no_more_numerous": (
            entities,
            count_distinct("entity") <= counterparty_count,
        ),
        "entities_are_no_less_exact": (
            entities,
            sum_or_zero("exact_revenue") >= exact_revenue - ABSOLUTE_TOLERANCE,
        ),
        "lost_revenue_is_below_a_month": (
            read_report("lost_sales"),
            (lost_revenue == 0) | (lost_revenue < avg_monthly_revenue).eqNullSafe(True),
        ),
    }
    return {
        name: df.agg(condition.alias("holds"))
        for name, (df, condition) in checks.items()
    }


def _join_amounts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], measure: str = "revenue"
) -> DataFrame:
    """Union both tables' amounts as `left` and `right` columns, with the key values in a `cell` array."""
    cell = array(*(col(key).cast("string") for key in keys)).alias("cell")
    amount = col(measure).cast("double")
    return union_by_name(
        [
            left.select(cell, amount.alias("left")),
            right.select(cell, amount.alias("right")),
        ]
    )


def _build_pair_checks(
    read_report: Callable[[str], DataFrame], thresholds: Thresholds
) -> dict[str, DataFrame]:
    pairs = read_report("cross_sell_shortlist")
    categories = read_report("product_abc").select("product_name", "category")
    for side in "ab":
        pairs = pairs.join(
            categories.toDF(f"name_{side}", f"category_{side}"), f"name_{side}"
        )
    has_non_piece_category = arrays_overlap(
        array("category_a", "category_b"), lit(list(NON_PIECE_CATEGORIES))
    )
    return {
        "pair_kinds_fit_their_figures": pairs.select(
            _is_valid_pair_kind(thresholds).alias("holds")
        ),
        "category_pairs_are_piece_goods": read_report("basket_category_pairs").select(
            (~has_non_piece_category).alias("holds")
        ),
    }


def _is_valid_pair_kind(thresholds: Thresholds) -> Column:
    kind, lift = col("kind"), F.round("lift", 2)
    is_linked = lift >= thresholds.link_min_lift
    same_category = col("category_a") == col("category_b")
    both_categorised = ~array_contains(array("category_a", "category_b"), NO_CATEGORY)
    return (col("receipts") >= thresholds.pair_min_receipts) & (
        when(
            kind == "subs",
            (lift < thresholds.subs_max_lift) & same_category & both_categorised,
        )
        .when(kind == "none", ~is_linked)
        .when(kind == "cross", is_linked & ~same_category & both_categorised)
        .when(kind == "same", is_linked & same_category & both_categorised)
        .otherwise(is_linked)
    )
