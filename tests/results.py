"""Helpers for collecting and comparing query results."""

import json
import math
import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shelfwise.sources.schemas import SCHEMAS


def values(df: DataFrame, columns: str) -> list:
    """Collect the space-separated columns as a sorted list of tuples, or of scalars for a single column."""
    return [
        _unwrap_row(row)
        for row in sorted(df.select(*columns.split()).collect(), key=_nulls_first_key)
    ]


def collect_by_key(df: DataFrame, keys: str, columns: str) -> dict:
    """Collect a dict mapping `keys` to `columns` (both space-separated), asserting that keys are unique."""
    num_keys = len(keys.split())
    rows = df.select(*keys.split(), *columns.split()).collect()
    rows_by_key = {
        _unwrap_row(row[:num_keys]): _unwrap_row(row[num_keys:]) for row in rows
    }
    assert len(rows_by_key) == len(rows), "a key occurs twice"
    return rows_by_key


def published(output_dir: str, report: str) -> list[dict]:
    """Read the rows of a published report without using Spark."""
    files = sorted(Path(output_dir, report).glob("*.json"))
    assert files, f"{report} was not published"
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def get_shuffle_columns(df: DataFrame) -> list[tuple[set[str], set[str]]]:
    """Return the input columns and partitioning keys of each shuffle in the physical plan."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan.getvalue()
    )
    return [
        tuple(set(re.findall(r"(\w+)#", columns)) for columns in exchange)
        for exchange in exchanges
    ]


def create_source_database(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each source table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance and other values exactly."""
    assert len(actual) == len(expected)
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row):
        rounded = (
            value and round(value, 5)
            for i, value in enumerate(row)
            if i in float_indices
        )
        return _nulls_first_key(
            [
                *(value for i, value in enumerate(row) if i not in float_indices),
                *rounded,
            ]
        )

    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(map(_values_match, left, right)), f"{tuple(left)} != {right}"


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def _nulls_first_key(row) -> list:
    return [(value is not None, value if value is not None else 0) for value in row]


def _unwrap_row(row):
    return row[0] if len(row) == 1 else tuple(row)
