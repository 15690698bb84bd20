"""Column name resolution for tables and spreadsheets with externally defined headers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


class MissingColumnError(ValueError):
    """Raised when a table has no column matching a required field."""


def quoted_column(name: str) -> Column:
    """Return an escaped reference to a column whose name may contain dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def find_column(columns: Sequence[str], candidates: Sequence[str]) -> str:
    """Return the first exact match for a candidate, or else the first substring match, ignoring column name case."""
    exact_matches = [
        column
        for candidate in candidates
        for column in columns
        if candidate == column.lower()
    ]
    partial_matches = [
        column
        for candidate in candidates
        for column in columns
        if candidate in column.lower()
    ]
    if not partial_matches:
        raise MissingColumnError(
            f"None of the columns {list(columns)} is named like {list(candidates)}."
        )
    return (exact_matches or partial_matches)[0]


def select_by_name(
    df: DataFrame, field_candidates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Select one column per field by matching its candidate names, and alias it to the field name."""
    resolved_columns = {
        field: find_column(df.columns, candidates)
        for field, candidates in field_candidates.items()
    }
    return df.select(
        *(
            quoted_column(column).alias(field)
            for field, column in resolved_columns.items()
        )
    )
