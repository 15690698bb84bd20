"""Reconcile document lines with the accounting ledger.

Sales are compared at list price because lines do not include discounts. Purchases are compared for shops
only, since the lines for other sites are known to be incomplete.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    month,
    when,
)

from shelfwise.conform import conform_shops
from shelfwise.functions.dates import filter_by_year
from shelfwise.functions.numbers import Ratio, null_to_zero, sum_or_zero, sum_columns
from shelfwise.functions.text import first_matching_label
from shelfwise.operators.ranking import top_n
from shelfwise.operators.shaping import (
    union_by_name,
    union_with_label,
    with_empty_groups,
)
from shelfwise.sales.lines import line_revenue
from shelfwise.sources.tables import Sources
from shelfwise.suppliers.purchases import read_ledger

# Exclusive upper bound on the difference for each grade, as a fraction of the ledger amount.
GRADE_THRESHOLDS = {"ok": 0.005, "warn": 0.02}
# Monthly differences are graded as displayed (percent, two decimals); this is half a unit in the last place.
ROUNDING_MARGIN = 0.00005
WORST_STORE_MONTHS = 40

# Maps each flow to its (line table, date column, document number column).
FLOWS = {
    "sale": ("receipt_lines", "transaction_datetime", "transaction_id"),
    "purchase": ("purchase_lines", "incoming_datetime", "doc_number"),
    "return": ("return_lines", "doc_date", "doc_number"),
}


def union_lines_and_ledger(sources: Sources, flow: str) -> DataFrame:
    """Union a flow's document lines and ledger rows for the year; `ours` is true for document lines."""
    table, date_col, doc_number_col = FLOWS[flow]
    if flow == "sale":
        line_amount = line_revenue()
        ledger_amounts = ["amount_retail AS amount", "amount AS paid", "discount"]
    else:
        line_amount = col("amount_purchase")
        ledger_amounts = ["amount"]
    lines = filter_by_year(sources.table(table), date_col, sources.year).withColumns(
        {"mo": month(date_col), "amount": line_amount}
    )
    line_rows = lines.selectExpr(
        "true AS ours", f"{doc_number_col} AS doc_number", "mo", "store", "amount"
    )
    ledger_rows = read_ledger(sources, flow).selectExpr(
        "false AS ours", "doc_number", "mo", "store", *ledger_amounts
    )
    combined = union_by_name([line_rows, ledger_rows])
    return conform_shops(combined, sources) if flow == "purchase" else combined


def grade_difference(relative_diff: Ratio, margin: float = 0) -> Column:
    """Grade a relative difference against thresholds lowered by `margin`; null if the difference is undefined."""
    magnitude = abs(relative_diff)
    grade_rules = {
        grade: magnitude < round(threshold - margin, 9)
        for grade, threshold in GRADE_THRESHOLDS.items()
    }
    return first_matching_label({**grade_rules, "bad": magnitude >= 0})


def reconcile_by_month(sources: Sources) -> DataFrame:
    """Compare amounts and document counts with the ledger by flow and month, and grade the amount difference."""
    combined = union_with_label(
        "flow", {flow: union_lines_and_ledger(sources, flow) for flow in FLOWS}
    )
    side_totals = combined.groupBy("flow", "mo", "ours").agg(
        *sum_columns("amount", "paid", "discount"),
        count_distinct("doc_number").alias("docs"),
    )
    line_amount, ledger_amount = _sum_per_side("amount")
    line_docs, ledger_docs = _sum_per_side("docs")
    monthly_totals = side_totals.groupBy("flow", "mo").agg(
        line_amount,
        line_docs,
        ledger_amount,
        ledger_docs,
        F.sum("paid").alias("ledger_paid"),
        *sum_columns("discount"),
    )
    relative_diff = Ratio.of(
        null_to_zero("our_amount") - col("ledger_amount"), "ledger_amount"
    )
    fallback_status = when(col("flow") == "sale", "no ledger").otherwise("n/a")
    status = coalesce(grade_difference(relative_diff, ROUNDING_MARGIN), fallback_status)
    return monthly_totals.withColumns(
        {"diff_pct": relative_diff.percent(), "status": status}
    )


def scope(sources: Sources) -> DataFrame:
    """Return one row with the sales ledger's date range and the grading thresholds."""
    return read_ledger(sources, "sale").agg(
        lit(sources.year).alias("year"),
        F.min("doc_date").alias("sales_ledger_start"),
        F.max("doc_date").alias("sales_ledger_end"),
        *(
            lit(threshold * 100).alias(f"{grade}_below_pct")
            for grade, threshold in GRADE_THRESHOLDS.items()
        ),
    )


def reconcile_by_document(sources: Sources, flow: str) -> DataFrame:
    """Return the line amount, ledger amount and match status for each document number in a flow."""
    return with_match_status(sum_by_document(union_lines_and_ledger(sources, flow)))


def sum_by_document(df: DataFrame) -> DataFrame:
    """Sum the output of `union_lines_and_ledger` by document into `our_amount` and `ledger_amount`."""
    return df.fillna({"amount": 0}).groupBy("doc_number").agg(*_sum_per_side("amount"))


def with_match_status(documents: DataFrame) -> DataFrame:
    """Add a match `status` column to the output of `sum_by_document`."""
    line_amount = col("our_amount")
    ledger_amount = col("ledger_amount")
    grade = coalesce(
        grade_difference(Ratio(line_amount - ledger_amount, ledger_amount)), lit("bad")
    )
    status = first_matching_label(
        {
            "only_ours": ledger_amount.isNull(),
            "only_ledger": line_amount.isNull(),
            "ok": line_amount == ledger_amount,
        },
        grade,
    )
    return documents.withColumn("status", status)


def summarize_document_matches(sources: Sources) -> DataFrame:
    """Summarize matched and unmatched documents for purchases and returns."""
    flows = ["purchase", "return"]
    documents = union_with_label(
        "flow", {flow: reconcile_by_document(sources, flow) for flow in flows}
    )
    only_in_lines = col("status") == "only_ours"
    only_in_ledger = col("status") == "only_ledger"
    delta = col("our_amount") - col("ledger_amount")
    by_flow = with_empty_groups(documents, "flow", flows).groupBy("flow")
    return by_flow.agg(
        count(delta).alias("matched"),
        count_if(only_in_lines).alias("only_ours"),
        count_if(only_in_ledger).alias("only_ledger"),
        sum_or_zero("our_amount", where=only_in_lines).alias("only_ours_amount"),
        sum_or_zero("ledger_amount", where=only_in_ledger).alias("only_ledger_amount"),
        sum_or_zero(delta).alias("matched_delta"),
    )


def get_worst_store_months(
    sources: Sources, limit: int = WORST_STORE_MONTHS
) -> DataFrame:
    """Return the largest sales discrepancies by raw site name and month, for months the ledger covers."""
    combined = union_lines_and_ledger(sources, "sale")
    store_months = combined.groupBy("store", "mo").agg(
        *_sum_per_side("amount"),
        bool_or("ours").alias("sold"),
        bool_or(~col("ours")).alias("booked"),
    )
    covered = store_months.withColumn(
        "covered", bool_or("booked").over(Window.partitionBy("mo"))
    ).filter("covered")
    relative_diff = Ratio.of(col("our_amount") - col("ledger_amount"), "ledger_amount")
    discrepancies = covered.filter(
        (col("sold") != col("booked")) | (abs(relative_diff) > GRADE_THRESHOLDS["ok"])
    )
    abs_diff = F.abs(null_to_zero("our_amount") - null_to_zero("ledger_amount"))
    return top_n(discrepancies, limit, [abs_diff.desc(), "store", "mo"]).select(
        "store",
        "mo",
        "rank",
        "our_amount",
        "ledger_amount",
        relative_diff.percent().alias("diff_pct"),
    )


def _sum_per_side(measure: str) -> list[Column]:
    """Build the `our_<measure>` and `ledger_<measure>` sum expressions; a side with no rows sums to null."""
    return [
        expr(f"sum(if(ours, {measure}, NULL)) AS our_{measure}"),
        expr(f"sum(if(ours, NULL, {measure})) AS ledger_{measure}"),
    ]
