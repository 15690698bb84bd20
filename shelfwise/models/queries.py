"""Model entry points. Each takes a SparkSession and the directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.models import categories, forecast, pricing
from shelfwise.operators.shaping import cast_decimals_to_double
from shelfwise.sources.tables import Sources


def price_change_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price change, with the units sold in the two weeks before and the two weeks after.

    A barcode's daily price is the one at which retail stores sold the most units. `complete` is false where the
    data does not cover all four weeks.
    """
    return cast_decimals_to_double(
        pricing.detect_price_changes(Sources(spark, data_dir))
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity: the percentage change in demand for a 1% change in price.

    This is the slope of a log-log regression on weekly sales, for barcodes with at least twelve weeks of sales
    and some price variation.
    """
    return pricing.estimate_elasticities(Sources(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast on the last 30 days per store and barcode, alongside the baseline and actual sales.

    The model uses only the lines before that period. `baseline` is the heuristic used by the stock transfer plan:
    one third of 90 days' sales.
    """
    return forecast.backtest(Sources(spark, data_dir))


def next_month_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast unit sales per retail store and barcode for the next 30 days."""
    return forecast.forecast_next_month(Sources(spark, data_dir))


def category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each barcode's category from its name, to fill in missing categories in the assortment matrix.

    A barcode's own label is excluded from its prediction, so the rows with a `known_category` measure the
    model's accuracy.
    """
    return categories.suggest_categories(Sources(spark, data_dir))
