"""The part of the report year that the data covers."""

import calendar
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr


def day_mask(date_col: str) -> Column:
    """Aggregate one month's rows into a bitmask, with a bit set for each day of the month present."""
    return expr(f"bit_or(shiftleft(1L, dayofmonth(`{date_col}`))) AS day_mask")


@dataclass(frozen=True)
class Period:
    """The dates within one year that have data."""

    days: frozenset[date]

    @classmethod
    def of(cls, df: DataFrame, date_col: Column | str) -> "Period":
        """Build the period from one year's rows, collecting at most 366 distinct dates."""
        return cls(
            frozenset(row[0] for row in df.select(date_col).distinct().collect())
        )

    @classmethod
    def of_masks(cls, df: DataFrame, year: int) -> "Period":
        """Build the period from one year's aggregates, which must have `mo` and `day_mask` columns."""
        masks = df.groupBy("mo").agg(bit_or("day_mask")).collect()
        return cls(
            frozenset(
                date(year, month, day)
                for month, mask in masks
                for day in range(32)
                if mask >> day & 1
            )
        )

    def within(self, months: Collection[int]) -> "Period":
        """Filter the period to the given months, keeping all days if `months` is empty."""
        return Period(
            frozenset(day for day in self.days if not months or day.month in months)
        )

    @property
    def start(self) -> date | None:
        """The first day, or None if the period is empty."""
        return min(self.days, default=None)

    @property
    def end(self) -> date | None:
        """The last day, or None if the period is empty."""
        return max(self.days, default=None)

    @property
    def months(self) -> list[int]:
        """The months that have data, in ascending order."""
        return sorted({day.month for day in self.days})

    @property
    def partial_month(self) -> int | None:
        """The last month if the data stops before month end, otherwise None."""
        end = self.end
        return (
            end.month
            if end and end.day < calendar.monthrange(end.year, end.month)[1]
            else None
        )

    @property
    def complete_months(self) -> list[int]:
        """The months usable for trends: all months with data except a partial last month."""
        return [month for month in self.months if month != self.partial_month]
