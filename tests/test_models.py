"""Tests for price effects on synthetic data and for trained models on holdout data."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, to_date, when

from shelfwise.models import forecast, queries
from shelfwise.sources.tables import Sources
from tests.results import collect_by_key, values
from tests.rows import listing, sale


def test_daily_price_is_the_price_with_most_units_sold(spark, tables):
    daily_sales = [
        ("01", 10, 4),
        ("15", 8, 3),
        ("15", 10, 3),
        ("28", 8, 2),
        ("29", 9, 1),
    ]
    lines = [
        sale("Tea", price, units, at=f"2026-03-{day}")
        for day, price, units in daily_sales
    ]
    changes_df = queries.price_change_response(
        spark, tables(receipt_lines=[*lines, sale("Tea", 1, 99, store="Hall")])
    )
    assert collect_by_key(
        changes_df, "change_date", "price_pct units_before units_after complete"
    ) == {
        date(2026, 3, 15): (-20, 4, 8, True),
        date(2026, 3, 29): (12.5, 8, 1, False),
    }


def test_price_elasticity_recovers_known_coefficient(spark, tables):
    lines = []
    for week, price in enumerate([1, 2, 4] * 4):
        receipt_fields = dict(at=date(2026, 1, 5) + timedelta(weeks=week), receipt=week)
        lines += [sale("Elastic", price, 64 / price**2, **receipt_fields)]
        lines += [
            sale("Needed", price, **receipt_fields),
            sale("Fixed price", **receipt_fields),
        ]
    fits = collect_by_key(
        queries.price_elasticity(spark, tables(receipt_lines=lines)),
        "barcode",
        "weeks elasticity r_squared",
    )
    assert fits == {
        "Elastic": pytest.approx((12, -2, 1)),
        "Needed": (12, pytest.approx(0), None),
    }


def generate_steady_demand():
    """Generate 14 months of random sales at constant rates, including refunds, duplicates and null barcodes."""
    rng = random.Random(3)
    names = rng.choices([None, *map(str, range(60))], weights=range(1, 62), k=3000)
    lines = []
    for name in names:
        sale_date = date(2025, 6, 1) + timedelta(days=rng.randrange(420))
        store = rng.choice(["North", "South", "East", "West"])
        units = rng.choice([1, 1, 1, 2, 2, 0.35, 0, -1])
        lines.append(sale(name, quantity=units, store=store, at=sale_date))
    return lines + lines[:100]


@pytest.fixture(scope="module", params=["built", "sample"])
def sample(request, spark, sample_data, tables):
    use_generated = request.param == "built"
    return Sources(
        spark,
        (
            tables(receipt_lines=generate_steady_demand())
            if use_generated
            else str(sample_data / "sf0.01")
        ),
    )


@pytest.fixture(scope="module")
def backtest(sample):
    return collect_by_key(
        forecast.backtest(sample), "barcode store", "baseline actual forecast"
    )


def test_forecast_beats_baseline_on_holdout_month(backtest):
    rows = backtest.values()
    baseline_error = sum(
        (baseline - actual) ** 2 / (1 + abs(baseline)) for baseline, actual, _ in rows
    )
    forecast_error = sum(
        (predicted - actual) ** 2 / (1 + abs(baseline))
        for baseline, actual, predicted in rows
    )
    assert forecast_error < 0.97 * baseline_error
    assert min(predicted for *_, predicted in rows) >= 0


def test_holdout_month_does_not_leak_into_forecast(sample, backtest):
    lines_df = sample.table("receipt_lines")
    sale_date = to_date("transaction_datetime")
    is_holdout = sale_date > lines_df.agg(date_sub(F.max(sale_date), 30)).first()[0]
    modified_df = lines_df.withColumn(
        "quantity", when(is_holdout, 77).otherwise(col("quantity"))
    )
    forecasts = collect_by_key(
        forecast.backtest(sample.with_table("receipt_lines", modified_df)),
        "barcode store",
        "forecast",
    )
    assert forecasts == {key: predicted for key, (*_, predicted) in backtest.items()}


def test_forecast_without_history_uses_baseline_clipped_at_zero(spark, tables):
    lines = [
        sale("Tea", quantity=6),
        sale("Nut", quantity=-3),
        sale(barcode=None),
        sale("Old", at="2025-10-10"),
    ]
    forecast_df = queries.next_month_demand(spark, tables(receipt_lines=lines))
    assert collect_by_key(forecast_df, "barcode", "baseline forecast") == {
        "Tea": (2, 2),
        "Nut": (-1, 0),
    }


def test_forecast_diverges_gradually_from_baseline_as_training_data_grows(
    spark, tables
):
    def predict_demand(num_barcodes):
        """Return the forecast when each barcode sold three units in each of the last two months, above its baseline."""
        days = ("2026-02-01", "2026-03-10")
        lines = [
            sale(str(i), quantity=3, at=day)
            for i in range(num_barcodes)
            for day in days
        ]
        return values(
            queries.next_month_demand(spark, tables(receipt_lines=lines)), "forecast"
        )[0]

    forecast_1, forecast_99, forecast_100 = map(predict_demand, (1, 99, 100))
    assert 2 < forecast_1 < forecast_99 < forecast_100 < forecast_99 + 0.001


def test_category_suggestions_use_product_names_of_other_barcodes(spark, tables):
    labels = {
        "Green tea": "Drinks",
        "Black tea": "Drinks",
        "Salted nuts": "Snacks",
        "Mint tea": "Mislabelled",
    }
    matrix = [listing(name, category) for name, category in labels.items()]
    lines = [sale("  ROASTED NUTS "), sale("???"), sale(None, barcode="nameless")]
    suggestions_df = queries.category_suggestions(
        spark, tables(assortment_matrix=matrix, receipt_lines=lines)
    )
    suggested = collect_by_key(suggestions_df, "barcode", "suggested_category")
    assert suggested.keys() == {*labels, "  ROASTED NUTS ", "???"}
    assert (suggested["  ROASTED NUTS "], suggested["???"], suggested["Mint tea"]) == (
        "Snacks",
        "Drinks",
        "Drinks",
    )


def test_category_suggestion_excludes_own_label(spark, tables):
    suggestions_df = queries.category_suggestions(
        spark, tables(assortment_matrix=[listing("Tea")])
    )
    assert values(suggestions_df, "known_category suggested_category") == [
        ("Drinks", None)
    ]


def test_category_suggestions_meet_holdout_accuracy_threshold(spark, sample_data):
    labelled_df = queries.category_suggestions(
        spark, str(sample_data / "sf0.1")
    ).filter("known_category IS NOT NULL")
    assert (
        labelled_df.agg(expr("avg(int(known_category = suggested_category))")).first()[
            0
        ]
        >= 0.8
    )
