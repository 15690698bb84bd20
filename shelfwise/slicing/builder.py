"""Report builder that pivots a sales or purchase metric by two dimensions, with optional filters."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from shelfwise.concurrency import run_concurrently
from shelfwise.functions.numbers import percent, sum_or_zero
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.ranking import with_rank
from shelfwise.operators.shaping import union_with_label
from shelfwise.sales.lines import MEASURES
from shelfwise.sales.marts import Sales
from shelfwise.slicing.filters import UNFILTERED, Slice
from shelfwise.slicing.sliced import filter_sales
from shelfwise.sources.folders import materialise
from shelfwise.sources.warehouse import ReportSet
from shelfwise.suppliers.purchases import purchase_lines

METRICS = {"sales": MEASURES, "purchases": ("amount", "markup", "quantity")}
# Headings are pivoted into columns, so only low-cardinality dimensions are allowed.
COLUMN_DIMENSIONS = ("mo", "store", "category", "supplier")
ROW_DIMENSIONS = (*COLUMN_DIMENSIONS, "product_name", "barcode")
TABLE_COLUMNS = ("rank", "member", "total", "share_pct")


@dataclass(frozen=True)
class Request:
    """A pivot of `metric` from `source` over a month range, with `members` as rows and `headings` as columns."""

    source: str
    metric: str
    members: str
    headings: str = "mo"
    first_month: int = 1
    last_month: int = 12
    selection: Slice = UNFILTERED

    def __post_init__(self) -> None:
        choices = {
            "source": METRICS,
            "metric": METRICS.get(self.source, ()),
            "members": ROW_DIMENSIONS,
            "headings": COLUMN_DIMENSIONS,
        }
        for name, allowed in choices.items():
            if getattr(self, name) not in allowed:
                raise ValueError(f"{name} must be one of: {', '.join(allowed)}")


def build_reports(
    sales: Sales, requests: Mapping[str, Request], tables: ReportSet
) -> DataFrame:
    """Publish each report as a pivot table and return them all in long format, with member totals, shares and ranks."""
    if not all(re.fullmatch(r"\w[\w -]*", name) for name in requests):
        raise ValueError(
            "A report's name becomes its folder, so only letters, digits, spaces and dashes will do."
        )
    cells = union_with_label(
        "report", {name: _cells(sales, request) for name, request in requests.items()}
    )
    values_by_heading = map_from_entries(
        collect_list(struct("heading", "value"))
    ).alias("cells")
    member_totals = materialise(
        cells.groupBy("report", "member").agg(
            values_by_heading, F.sum("value").alias("total")
        )
    )

    grand_totals = materialise(
        member_totals.groupBy("report").agg(F.sum("total").alias("whole"))
    )
    ranked = with_rank(
        member_totals,
        struct(-col("total"), isnull("member"), "member"),
        within=["report"],
    )
    derived_columns = {
        "share_pct": percent("total", "whole"),
        "rank": col("rank").cast("int"),
    }
    rows = lookup_join(ranked, grand_totals, "report").withColumns(derived_columns)

    run_concurrently(
        *(
            partial(_publish_table, tables, name, rows.filter(col("report") == name))
            for name in requests
        )
    )
    return rows.select(
        "report",
        "member",
        explode("cells").alias("heading", "value"),
        "total",
        *derived_columns,
    )


def _cells(sales: Sales, request: Request) -> DataFrame:
    if request.source == "sales":
        df = filter_sales(sales, request.selection).facts
    else:
        df = request.selection.of(purchase_lines(sales.sources), sales.sources)
    keys = (
        expr(f"string({request.members}) AS member"),
        expr(f"string({request.headings}) AS heading"),
    )
    filtered = df.filter(col("mo").between(request.first_month, request.last_month))
    return filtered.groupBy(*keys).agg(
        sum_or_zero(request.metric).cast("decimal(28,5)").alias("value")
    )


def _publish_table(tables: ReportSet, name: str, rows: DataFrame) -> None:
    distinct_headings = rows.select(explode("cells")).agg(collect_set("key")).first()[0]
    headings = sorted(distinct_headings, key=lambda heading: heading.zfill(2))
    column_names = list(TABLE_COLUMNS)
    for column_name in headings:
        # Column names must be unique, ignoring case.
        while column_name.lower() in map(str.lower, column_names):
            column_name += "_"
        column_names.append(column_name)
    pivot_columns = (try_element_at("cells", lit(heading)) for heading in headings)
    tables.publish(
        name, rows.select(*TABLE_COLUMNS, *pivot_columns).toDF(*column_names)
    )
