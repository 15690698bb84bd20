"""Totals and alerts for the overview page. Alerts are computed from published reports so they match what users see."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, lit, min_by, struct

from shelfwise.functions.goods import NO_CATEGORY
from shelfwise.functions.numbers import sum_or_zero
from shelfwise.inventory import shortages, writeoffs
from shelfwise.inventory.marts import Stock, dead_stock
from shelfwise.operators.shaping import union_by_name, union_with_label
from shelfwise.products import rankings
from shelfwise.sales.marts import Sales
from shelfwise.sales.summaries import dimension_totals
from shelfwise.sales.trends import compare_months
from shelfwise.slicing.filters import Slice
from shelfwise.slicing.sliced import filter_sales
from shelfwise.sources.folders import materialise

ReportReader = Callable[[str], DataFrame]


@dataclass(frozen=True, kw_only=True)
class AlertRule:
    """Triggers when any row of `report` matches `condition`. `subject` and `amount` are SQL expressions on that row."""

    severity: str
    report: str
    condition: str = "true"
    subject: str
    amount: str
    advice: str

    def cases(self, read_report: ReportReader) -> DataFrame:
        """Return one row per match, with its subject and monetary impact."""
        matched_df = read_report(self.report).filter(self.condition)
        return matched_df.select(
            lit(self.severity).alias("severity"),
            lit(self.report).alias("report"),
            lit(self.advice).alias("advice"),
            F.expr(self.subject).alias("subject"),
            F.expr(self.amount).cast("decimal(28,5)").alias("amount"),
        )


ALERT_RULES = {
    "sold_below_cost": AlertRule(
        severity="high",
        report="loss_making_products",
        subject="product_name",
        amount="-profit",
        advice="These products lost money over the year. Check their prices and promotions.",
    ),
    "shortages": AlertRule(
        severity="high",
        report="lost_sales",
        subject="coalesce(product_name, barcode)",
        amount="lost_revenue",
        advice="Good sellers are out of stock; the amount is the revenue lost per month. Order them.",
    ),
    "writeoffs_exceed_profit": AlertRule(
        severity="high",
        report="category_net_profit",
        condition="writeoffs > 0 AND net_profit < 0",
        subject="category",
        amount="-net_profit",
        advice="Write-offs leave these categories at a loss. Order less of them.",
    ),
    "dead_stock": AlertRule(
        severity="medium",
        report="dead_stock_items",
        subject="coalesce(product_name, barcode)",
        amount="value",
        advice="This stock has not sold for 90 days. Move, return or mark it down.",
    ),
    "falling_stores": AlertRule(
        severity="medium",
        report="month_comparison",
        condition="dimension = 'store' AND change_pct <= -10",
        subject="member",
        amount="base_revenue - revenue",
        advice="These shops lost a tenth of their revenue or more in the last complete month.",
    ),
    "falling_categories": AlertRule(
        severity="medium",
        report="month_comparison",
        condition="dimension = 'category' AND change_pct <= -10",
        subject="member",
        amount="base_revenue - revenue",
        advice="These categories lost a tenth of their revenue or more in the last complete month.",
    ),
    "sales_outside_matrix": AlertRule(
        severity="low",
        report="category_net_profit",
        condition=f"category = '{NO_CATEGORY}'",
        subject="category",
        amount="revenue",
        advice="This revenue has no category. Add its products to the product sheet.",
    ),
}

# Maps each inventory report to its totals, as {output column: SQL expression to sum}.
INVENTORY_TOTALS = {
    "dead_stock_items": {"dead_positions": "1", "dead_value": "value"},
    "off_matrix_dead_stock": {"off_matrix_barcodes": "1", "off_matrix_value": "value"},
    "move_plan_audit": {
        "moves": "if(stage = 'plan', pairs, 0)",
        "move_products": "if(stage = 'plan', products, 0)",
        "move_value": "if(stage = 'plan', value, 0)",
    },
    "piece_shortages": {"shortages": "1"},
    "nonpiece_shortages": {"nonpiece_shortages": "1"},
    "shortage_list": {"all_shortages": "1"},
    "cross_sell_shortlist": {"item_pairs": "1"},
    "basket_category_pairs": {"category_pairs": "if(published, 1, 0)"},
    "writeoff_summary": {"writeoff_amount": "if(section = 'category', amount, 0)"},
}


def evaluate_alerts(read_report: ReportReader) -> DataFrame:
    """Return one row per triggered alert, with its case count, total amount and the subject with the largest amount."""
    cases_df = union_with_label(
        "alert", {name: rule.cases(read_report) for name, rule in ALERT_RULES.items()}
    )
    alerts_df = cases_df.groupBy("alert", "severity", "report", "advice").agg(
        count("*").alias("cases"),
        F.sum("amount").alias("amount"),
        min_by("subject", struct(-col("amount"), "subject")).alias("worst_case"),
    )
    return alerts_df.select(
        "alert", "severity", "cases", "amount", "worst_case", "report", "advice"
    )


def build_alert_reports(
    sales: Sales, stock: Stock, filters: Slice
) -> dict[str, DataFrame]:
    """Build the input reports for the alerts with `filters` applied. These reports are not published."""
    sources = sales.sources
    filtered_sales = filter_sales(sales, filters)
    positions_df = materialise(stock.positions)
    dead_stock_df, shortages_df = (
        filters.of(builder(positions_df), sources)
        for builder in (dead_stock, shortages.out_of_stock)
    )
    writeoffs_df = writeoffs.summary(sources, filters)
    return {
        "loss_making_products": rankings.find_loss_making_products(
            filtered_sales.by_product_and_shop()
        ),
        "lost_sales": shortages.priced(shortages_df, sales.totals("product_name")),
        "category_net_profit": materialise(
            writeoffs.net_profit(
                dimension_totals(filtered_sales, "category"), writeoffs_df
            )
        ),
        "dead_stock_items": dead_stock_df,
        "month_comparison": materialise(compare_months(filtered_sales)),
    }


def inventory_totals(read_report: ReportReader, stock_as_of: date | None) -> DataFrame:
    """Compute `INVENTORY_TOTALS` as one row. Fails if piece and non-piece shortage counts do not sum to the total."""
    metrics_df = union_by_name(
        read_report(report_name).selectExpr(
            *(f"{expr} AS {metric}" for metric, expr in metric_exprs.items())
        )
        for report_name, metric_exprs in INVENTORY_TOTALS.items()
    )
    as_of = lit(stock_as_of).cast("date").alias("stock_as_of")
    totals_df = metrics_df.agg(
        as_of, *(sum_or_zero(metric).alias(metric) for metric in metrics_df.columns)
    )
    counts_match = F.expr("shortages + nonpiece_shortages = all_shortages")
    validated_df = totals_df.filter(
        assert_true(
            counts_match, "Splitting shortages by piece goods lost rows."
        ).isNull()
    )
    return validated_df.drop("all_shortages")
