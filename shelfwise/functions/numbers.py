"""Expressions for money and quantities.

Amounts are summed, ranked and compared as decimals, so that results do not depend on
row order. Ratios are reported as doubles but compared with thresholds using exact arithmetic.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    signum,
    translate,
    try_divide,
    when,
)

from shelfwise.functions.text import trimmed

DECIMAL_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum for each column, aliased to the column's name; null for empty or all-null input."""
    return [expr(f"sum(`{column}`) AS `{column}`") for column in columns]


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value`, optionally only over rows matching `where`; 0 for empty or all-null input."""
    return null_to_zero(
        F.sum(value if where is None else when(where, as_column(value)))
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double; null if the denominator is null or 0."""
    return try_divide(
        call_function("double", numerator), call_function("double", denominator)
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `100 * numerator / denominator` as a double; null if the denominator is null or 0."""
    return ratio(as_column(numerator) * 100, denominator)


def round_float_error(value: Column | str) -> Column:
    """Round a double of moderate magnitude so that floating-point error does not push it across a threshold."""
    return F.round(value, 12)


@dataclass(frozen=True, eq=False)
class Ratio:
    """A ratio of two decimal columns, compared exactly with thresholds by cross-multiplying.

    Comparisons return null if the denominator is null or 0.
    """

    part: Column
    whole: Column

    @classmethod
    def of(cls, part: Column | str, whole: Column | str) -> "Ratio":
        """Create a ratio from two columns or column names."""
        return cls(as_column(part), as_column(whole))

    def percent(self) -> Column:
        """Return the ratio as a percentage of type double."""
        return percent(self.part, self.whole)

    def __abs__(self) -> "Ratio":
        return Ratio(F.abs(self.part), F.abs(self.whole))

    def __lt__(self, threshold: float) -> Column:
        return self._side_of(threshold) < 0

    def __le__(self, threshold: float) -> Column:
        return self._side_of(threshold) <= 0

    def __gt__(self, threshold: float) -> Column:
        return self._side_of(threshold) > 0

    def __ge__(self, threshold: float) -> Column:
        return self._side_of(threshold) >= 0

    def _side_of(self, threshold: float) -> Column:
        fraction = Fraction(str(threshold))
        difference = self.part * fraction.denominator - self.whole * fraction.numerator
        return try_divide(signum(difference), signum(self.whole))


def parse_number(text: Column, data_type: str = "double") -> Column:
    """Parse a decimal number, returning null for special values that Spark would accept, such as NaN."""
    return when(text.rlike(DECIMAL_NUMBER), text.try_cast(data_type))


def parse_displayed_number(text: Column | str) -> Column:
    """Parse a spreadsheet-formatted number, such as `1 204,50` or `35%`."""
    return parse_number(trimmed(translate(text, ", \xa0%", ".")))
