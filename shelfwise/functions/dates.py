"""Expressions for shop-local dates and times, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def timestamp_ntz_literal(value: date | datetime | None) -> Column:
    """Return a `timestamp_ntz` literal, treating a date as midnight."""
    return lit(value.isoformat() if value else None).cast("timestamp_ntz")


def between(df: DataFrame, col_name: str, start: Column, end: Column) -> DataFrame:
    """Filter to rows from `start` (inclusive) to `end` (exclusive).

    The bounds are cast to the column's type, never the reverse, to preserve predicate pushdown.
    """
    time_col = col(col_name)
    data_type = df.schema[col_name].dataType
    return df.filter(
        (time_col >= start.cast(data_type)) & (time_col < end.cast(data_type))
    )


def filter_by_year(
    df: DataFrame, col_name: str, year: int, since: int | None = None
) -> DataFrame:
    """Filter to rows dated in `year`, or in the years from `since` through `year`."""
    return between(
        df, col_name, lit(f"{since or year}-01-01"), lit(f"{year + 1}-01-01")
    )
