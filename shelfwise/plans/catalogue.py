"""Registry of all published reports, grouped by job. To publish a new report, add an entry here.

Reports within a job are started in order, so the slowest are listed first. Expensive reports
with downstream dependents are materialised as Parquet.
"""

from collections.abc import Callable
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from shelfwise.baskets.categories import category_pairs
from shelfwise.baskets.pairs import build_best_seller_shortlist, count_shortlist_pairs
from shelfwise.ingest import matrix
from shelfwise.inventory import dead, moves, shortages, turnover, writeoffs
from shelfwise.plans import overview
from shelfwise.products import classes, rankings
from shelfwise.sales import segments, summaries, trends
from shelfwise.sources.folders import materialise
from shelfwise.suppliers import directory, purchases, returns
from shelfwise.suppliers.attribution import attributed_sales

if TYPE_CHECKING:
    from shelfwise.plans.build import Build

ReportRegistry = dict[str, Callable[["Build"], DataFrame]]

SALES_REPORTS: ReportRegistry = {
    "kitchen_report": lambda build: segments.kitchen(build.sales),
    "store_trend_cubes": lambda build: summaries.store_cubes(build.sales),
    "product_abc": lambda build: materialise(classes.abc(build.shop_cells)),
    "product_xyz": lambda build: classes.xyz(build.month_cells),
    "sales_headline": lambda build: summaries.headline_metrics(build.sales),
    "sales_by_dimension": lambda build: summaries.by_dimensions(build.sales),
    "dimension_month_trends": lambda build: trends.month_trends(build.sales),
    "trading_shops": lambda build: summaries.shops(build.sales),
    "product_store_cube": lambda build: rankings.build_store_cube(build.shop_cells),
    "stock_turnover": lambda build: turnover.compute_stock_turns(
        build.sources, build.sales.period
    ),
    "sales_months": lambda build: summaries.summarise_by_month(build.sales),
    "weekday_hour_heatmap": lambda build: summaries.build_heatmap(build.sales),
    "top_sold_product_months": lambda build: rankings.top_product_series(
        build.month_cells, "revenue", "profit"
    ),
    "store_top_products": lambda build: rankings.top_products_per_store(
        build.shop_cells
    ),
    "pareto_curve": lambda build: classes.pareto_points(build.rows("product_abc")),
    "abc_xyz_summary": lambda build: classes.summarise_classes(
        build.rows("product_abc"), build.rows("product_xyz")
    ),
    "product_cube_coverage": lambda build: rankings.cube_coverage(
        build.rows("product_store_cube")
    ),
}

INVENTORY_REPORTS: ReportRegistry = {
    "cross_sell_shortlist": lambda build: materialise(
        build_best_seller_shortlist(build.sales, build.thresholds)
    ),
    "basket_category_pairs": lambda build: category_pairs(
        build.sales, build.thresholds
    ),
    "move_plan": lambda build: materialise(
        moves.plan(build.move_offers, build.thresholds)
    ),
    "writeoff_summary": lambda build: materialise(writeoffs.summary(build.sources)),
    "writeoff_top_products": lambda build: writeoffs.get_top_writeoffs(build.sources),
    "shortage_list": lambda build: materialise(
        shortages.out_of_stock(build.stock.positions, build.thresholds)
    ),
    "dead_stock_items": lambda build: build.stock.dead,
    "dead_stock_summary": lambda build: dead.summary(build.stock.dead),
    "off_matrix_dead_stock": lambda build: dead.summarize_uncategorized_dead_stock(
        build.stock.dead
    ),
    "piece_shortages": lambda build: build.rows("shortage_list").filter("piece_goods"),
    "nonpiece_shortages": lambda build: build.rows("shortage_list").filter(
        "NOT piece_goods"
    ),
    "cross_sell_counts": lambda build: count_shortlist_pairs(
        build.rows("cross_sell_shortlist")
    ),
    "move_plan_audit": lambda build: materialise(
        moves.audit(build.move_offers, build.rows("move_plan"))
    ),
    "inventory_totals": lambda build: overview.inventory_totals(
        build.rows, build.stock.as_of
    ),
}

MATRIX_REPORTS: ReportRegistry = {
    "matrix_sheet_mirror": lambda build: matrix.build_sheet_mirror(
        build.sources.as_found("matrix_sheet")
    ),
    "matrix_status_counts": lambda build: matrix.count_by_status(
        build.rows("matrix_sheet_mirror")
    ),
}

PURCHASE_REPORTS: ReportRegistry = {
    "sales_by_counterparty": lambda build: materialise(
        attributed_sales(build.sales, build.purchases, "counterparty")
    ),
    "sales_by_legal_entity": lambda build: attributed_sales(
        build.sales, build.purchases, "entity"
    ),
    "purchases_by_dimension": lambda build: purchases.summarise_purchases(
        build.purchases, build.sources
    ),
    "top_purchased_product_months": lambda build: rankings.top_product_series(
        build.purchases, "amount", "markup"
    ),
    "supplier_bridge": lambda build: purchases.bridge(build.purchases),
    "purchase_coverage": lambda build: purchases.coverage(
        build.purchases, build.rows("sales_by_counterparty"), build.sources
    ),
}

RETURN_REPORTS: ReportRegistry = {
    "returns_cube": lambda build: materialise(returns.cube(build.sources)),
    "returns_documents": lambda build: returns.documents(build.sources),
    "returns_ledger_months": lambda build: returns.monthly_ledger_totals(build.sources),
    "return_terms": lambda build: directory.return_terms(build.sources),
    "supplier_returns_by_scope": lambda build: returns.summarise_by_supplier(
        build.rows("returns_cube"), build.sources
    ),
    "returns_by_dimension": lambda build: returns.summarise_returns(
        build.rows("returns_cube")
    ),
    "returns_totals": lambda build: returns.site_class_totals(
        build.rows("returns_cube"), build.sources
    ),
}

OVERVIEW_REPORTS: ReportRegistry = {
    "month_comparison": lambda build: trends.compare_months(build.sales),
    "loss_making_products": lambda build: rankings.find_loss_making_products(
        build.shop_cells
    ),
    "lost_sales": lambda build: shortages.priced(
        build.rows("shortage_list"), build.sales.totals("product_name")
    ),
    "category_net_profit": lambda build: writeoffs.net_profit(
        summaries.dimension_totals(build.sales, "category"),
        build.rows("writeoff_summary"),
    ),
    "overview_alerts": lambda build: overview.evaluate_alerts(build.report),
}

JOBS = (
    SALES_REPORTS,
    INVENTORY_REPORTS,
    MATRIX_REPORTS,
    PURCHASE_REPORTS,
    RETURN_REPORTS,
    OVERVIEW_REPORTS,
)
REPORTS: ReportRegistry = {
    name: builder for job in JOBS for name, builder in job.items()
}
