"""Tests that summaries from stored marts reuse shared aggregates and match those computed from source tables."""

import pytest

from shelfwise.sales import summaries, trends
from shelfwise.sales.marts import LINE_MART, MONTH_MART, Sales, stored_sales
from shelfwise.sources.tables import Sources
from shelfwise.sources.warehouse import Warehouse
from tests.results import assert_same_rows, collect_by_key
from tests.rows import listing, sale


@pytest.mark.parametrize(
    "report", [summaries.by_dimensions, summaries.store_cubes, trends.month_trends]
)
def test_summaries_do_not_rescan_large_marts(spark, tables, report):
    lines = [
        sale(),
        sale("Nut"),
        sale(at="2026-04-01", receipt=2),
        sale(barcode=None, store="South", receipt=3),
    ]
    sources = Sources(
        spark, tables(receipt_lines=lines, assortment_matrix=[listing("Tea")])
    )
    summary_df = report(stored_sales(sources, Warehouse(spark)))
    assert not [
        file
        for file in summary_df.inputFiles()
        if LINE_MART in file or MONTH_MART in file
    ]
    assert_same_rows(summary_df.collect(), report(Sales(sources)).collect())


def test_receipt_spanning_two_months_counts_once_in_yearly_total(spark, tables):
    lines = [sale(at="2026-03-31 23:59"), sale(at="2026-04-01 00:01"), sale(receipt=2)]
    cubes_df = summaries.store_cubes(
        stored_sales(Sources(spark, tables(receipt_lines=lines)), Warehouse(spark))
    )
    assert collect_by_key(
        cubes_df.filter("dimension = 'category'"), "mo", "receipts"
    ) == {3: 2, 4: 1, None: 2}
