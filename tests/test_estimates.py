"""Tests for approximate distinct counts and quantiles against exact results."""

import math

import pytest

from shelfwise.sales import queries
from shelfwise.twins import build_sql_query
from tests.results import create_source_database, collect_by_key
from tests.rows import listing, sale

EXACT_SELECTIONS_SQL = """
    WITH categories AS (SELECT DISTINCT category AS other FROM mart)
    SELECT least(category, other) AS a, greatest(category, other) AS b, mo, count(DISTINCT transaction_id)
    FROM mart, categories
    GROUP BY GROUPING SETS ((a, b, mo), (a, b))"""
SORTED_TOTALS_SQL = """
    SELECT store, mo, list(total ORDER BY total)
    FROM (SELECT store, mo, round(sum(revenue), 5) AS total FROM mart GROUP BY store, mo, transaction_id)
    GROUP BY GROUPING SETS ((store, mo), (store))"""


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.1")


def query_line_mart(data_dir, sql):
    return (
        create_source_database(data_dir)
        .sql(f"WITH mart AS ({build_sql_query('sales_line_mart')}) FROM ({sql})")
        .fetchall()
    )


def test_receipt_with_both_categories_is_counted_once(spark, tables):
    lines = [
        sale("Tea"),
        sale("Tea"),
        sale("Nut"),
        sale("Nut", quantity=-1, receipt=2, at="2026-04-01"),
    ]
    assortment = [listing("Tea", "Drinks"), listing("Nut", "Snacks")]
    counts_df = queries.approx_receipt_counts(
        spark, tables(receipt_lines=lines, assortment_matrix=assortment)
    )
    assert collect_by_key(
        counts_df.filter("category_a = 'Drinks'"), "category_b mo", "receipts"
    ) == {
        ("Drinks", 3): 1,
        ("Drinks", None): 1,
        ("Snacks", 3): 1,
        ("Snacks", 4): 1,
        ("Snacks", None): 2,
    }


def test_approx_receipt_counts_are_within_three_percent(spark, data_dir):
    exact = {
        (a, b, month): receipts
        for a, b, month, receipts in query_line_mart(data_dir, EXACT_SELECTIONS_SQL)
    }
    estimates = collect_by_key(
        queries.approx_receipt_counts(spark, data_dir),
        "category_a category_b mo",
        "receipts",
    )
    assert estimates == pytest.approx(exact, rel=0.03, abs=1)


def test_quantiles_are_robust_to_outlier_receipt(spark, tables):
    lines = [
        sale(price=1, quantity=total, receipt=total)
        for total in [-5, *range(2, 100), 10**6]
    ]
    quantiles_df = queries.approx_receipt_quantiles(spark, tables(receipt_lines=lines))
    assert collect_by_key(quantiles_df, "mo", "receipts p50 p90 p99") == {
        3: (100, 50, 90, 99),
        None: (100, 50, 90, 99),
    }


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    totals = {
        (store, month): sorted_totals
        for store, month, sorted_totals in query_line_mart(data_dir, SORTED_TOTALS_SQL)
    }
    estimates = collect_by_key(
        queries.approx_receipt_quantiles(spark, data_dir),
        "store mo",
        "receipts p50 p90 p99",
    )
    assert estimates.keys() == totals.keys()
    for key, (count, *quantiles) in estimates.items():
        assert count == len(totals[key])
        for prob, estimate in zip((0.5, 0.9, 0.99), quantiles):
            allowed_range = totals[key][
                max(0, int((prob - 0.005) * count) - 1) : math.ceil(
                    (prob + 0.005) * count
                )
                + 1
            ]
            assert allowed_range[0] - 1e-6 <= estimate <= allowed_range[-1] + 1e-6
