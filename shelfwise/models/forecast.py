"""Monthly demand forecasting for each barcode and retail store.

Most barcodes sell only a few units a month per store, so the store's last quarter is a noisy
baseline. A linear model combines it with more stable features: the store's past year, and the store's
share of the barcode's chain-wide sales. The model is trained on the month before the cutoff, with
features as of a month earlier, and then applied to the features as of the cutoff. It is a ridge
regression on the baseline's residuals, so with less history the forecast shrinks towards the baseline.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    expr,
    floor,
    greatest,
    inline,
    lit,
    struct,
    to_date,
)

from shelfwise.functions.numbers import ratio, sum_or_zero, sum_columns
from shelfwise.inventory.marts import MONTH_DAYS
from shelfwise.models.pricing import retail_lines
from shelfwise.operators.joins import lookup_join
from shelfwise.sources.folders import materialise
from shelfwise.sources.tables import Sources

# Feature lookback windows, in months.
WINDOW_MONTHS = {"month": 1, "quarter": 3, "year": 12}
FEATURE_COLUMNS = ("own_year", "chain_month", "chain_quarter", "chain_year")
# Quantities are summed as integer thousandths, which is exact and much cheaper than ten decimal sums.
QUANTITY_SCALE = 1000
# L2 regularisation strength, with about as much influence as ten typical training examples.
RIDGE_PENALTY = 5.0
# Fitted weights are rounded so that the order of summation cannot change a forecast.
WEIGHT_DIGITS = 6


def backtest(sources: Sources) -> DataFrame:
    """Forecast the last month of data from earlier lines, alongside the baseline and actual sales."""
    return forecast(sources, _last_sale_date(sources) - timedelta(days=MONTH_DAYS))


def forecast_next_month(sources: Sources) -> DataFrame:
    """Forecast the month after the last sale date, alongside the baseline."""
    return forecast(sources, _last_sale_date(sources)).drop("actual")


def forecast(sources: Sources, cutoff: date) -> DataFrame:
    """Forecast the month after `cutoff` for every barcode and store with lines in the quarter ending on that date."""
    history = materialise(_build_sales_history(sources, cutoff))
    prediction = _fit_linear_model(_build_examples(history.filter("months_back = 1")))
    return _build_examples(history.filter("months_back = 0")).select(
        "barcode",
        "store",
        "baseline",
        "actual",
        greatest(prediction, lit(0.0)).alias("forecast"),
    )


def _last_sale_date(sources: Sources) -> date:
    latest = (
        sources.table("receipt_lines")
        .agg(to_date(F.max("transaction_datetime")))
        .first()[0]
    )
    return latest or date(sources.year, 1, 1)


def _build_sales_history(sources: Sources, cutoff: date) -> DataFrame:
    """Aggregate each barcode's store and chain-wide sales over `WINDOW_MONTHS`, as of the cutoff and a month earlier."""
    age_months = floor(datediff(lit(cutoff), "day") / MONTH_DAYS)
    lines = retail_lines(sources).withColumns(
        {"age": age_months, "units": (col("quantity") * QUANTITY_SCALE).cast("bigint")}
    )
    grouped = lines.filter(col("age").between(-1, WINDOW_MONTHS["year"])).groupBy(
        "barcode", "store"
    )
    snapshots = grouped.agg(
        array(_history_snapshot(0), _history_snapshot(1)).alias("views")
    ).select("barcode", "store", inline("views"))
    # Each window partition has only one row per store.
    chain_window = Window.partitionBy("barcode", "months_back")
    return snapshots.withColumns(
        {
            f"chain_{period}": F.sum(period).over(chain_window)
            for period in WINDOW_MONTHS
        }
    ).filter("recent_lines > 0")


def _history_snapshot(months_back: int) -> Column:
    """Build a struct of sales aggregates as of `months_back` months before the cutoff; `actual` covers the next month."""
    conditions = {
        period: col("age").between(months_back, months_back + months - 1)
        for period, months in WINDOW_MONTHS.items()
    }
    return struct(
        lit(months_back).alias("months_back"),
        sum_or_zero("units", where=col("age") == months_back - 1).alias("actual"),
        count_if(conditions["quarter"]).alias("recent_lines"),
        *(
            sum_or_zero("units", where=in_period).alias(period)
            for period, in_period in conditions.items()
        ),
    )


def _build_examples(snapshot: DataFrame) -> DataFrame:
    """Compute `baseline`, `FEATURE_COLUMNS` and `actual`, all in units per month, from one history snapshot."""
    store_totals = snapshot.groupBy("store").agg(*sum_columns("recent_lines"))
    shares = store_totals.select(
        "store",
        ratio("recent_lines", snapshot.agg(F.sum("recent_lines")).scalar()).alias(
            "share"
        ),
    )
    return lookup_join(snapshot, materialise(shares), "store").select(
        "barcode",
        "store",
        _monthly_rate("actual", "month").alias("actual"),
        _monthly_rate("quarter", "quarter").alias("baseline"),
        _monthly_rate("year", "year").alias("own_year"),
        *(
            (col("share") * _monthly_rate(f"chain_{period}", period)).alias(
                f"chain_{period}"
            )
            for period in WINDOW_MONTHS
        ),
    )


def _monthly_rate(units_column: str, period: str) -> Column:
    return col(units_column) / (QUANTITY_SCALE * WINDOW_MONTHS[period])


def _fit_linear_model(examples: DataFrame) -> Column:
    """Fit a weighted ridge regression and return the prediction. Weighting stops high-variance best sellers dominating."""
    terms = [
        "1",
        "baseline",
        *(f"({feature} - baseline)" for feature in FEATURE_COLUMNS),
    ]
    moment_exprs = (
        f"coalesce(sum({row} * {column} / (1 + abs(baseline))), 0)"
        for row in terms
        for column in (*terms, "(actual - baseline)")
    )
    moments = np.reshape(examples.selectExpr(*moment_exprs).first(), (len(terms), -1))
    weights = np.linalg.solve(
        moments[:, :-1] + RIDGE_PENALTY * np.eye(len(terms)), moments[:, -1]
    ).round(WEIGHT_DIGITS)
    return sum(
        (expr(term) * weight for term, weight in zip(terms, weights.tolist())),
        col("baseline"),
    )
