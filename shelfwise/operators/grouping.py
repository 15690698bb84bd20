"""Single-pass aggregation at multiple grains using grouping sets.

A grain is a named list of grouping columns. A dimension is a single-column grain whose values
appear in a report's shared `member` column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    create_map,
    element_at,
    expr,
    lit,
    shiftright,
)

from shelfwise.functions.numbers import sum_columns

Grains = Mapping[str, Sequence[str]]


def grain_keys(grains: Grains) -> list[str]:
    """Return the distinct grouping columns across all grains."""
    return list(dict.fromkeys(key for keys in grains.values() for key in keys))


def filter_known_grains(grains: Grains, known_grains: Grains) -> Grains:
    """Return the grains whose columns match a known grain, ignoring grain names and column order."""
    known_keys = set(map(frozenset, known_grains.values()))
    return {
        name: keys for name, keys in grains.items() if frozenset(keys) in known_keys
    }


def select_grains(
    agg_df: DataFrame, known_grains: Grains, requested_grains: Grains
) -> DataFrame:
    """Filter aggregates at the known grains to the requested ones, relabelling `grain` with the requested names."""
    known_names = {frozenset(keys): name for name, keys in known_grains.items()}
    renames = {
        known_names[frozenset(keys)]: name for name, keys in requested_grains.items()
    }
    return agg_df.filter(col("grain").isin(*renames)).replace(renames, subset="grain")


def aggregate_by_grain(
    rows: DataFrame, grains: Grains, *measures: Column, label_col: str = "grain"
) -> DataFrame:
    """Aggregate at each grain; grouping columns outside a row's grain are null.

    The label is derived from the grouping ID, so a null in the data is never mistaken for a coarser grain.
    """
    keys = grain_keys(grains)
    ids_and_names = []
    for name, grain in grains.items():
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain
        )
        ids_and_names += [lit(grouping_id), lit(name)]
    grain_name = element_at(create_map(*ids_and_names), F.grouping_id())
    grouped = rows.groupingSets([list(grain) for grain in grains.values()], *keys)
    return grouped.agg(grain_name.alias(label_col), *measures)


def count_ids(
    rows: DataFrame, grains: Grains, ids: str, name: str, summing: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact distinct count of the integer column `ids` at each grain, and sum the `summing` columns.

    Each bucket of 64 consecutive IDs is encoded as a bitmap, so nearby IDs are combined before the
    shuffle. With sparse IDs, the cost is the same as a regular distinct count.
    """
    bits_df = rows.withColumns(
        {"_run": shiftright(ids, 6), "_bit": expr(f"shiftleft(1L, int(`{ids}` & 63))")}
    )
    bucket_grains = {grain: (*keys, "_run") for grain, keys in grains.items()}
    bitmaps_df = aggregate_by_grain(
        bits_df, bucket_grains, bit_or("_bit").alias("_mask"), *sum_columns(*summing)
    )
    return bitmaps_df.groupBy("grain", *grain_keys(grains)).agg(
        F.sum(bit_count("_mask")).alias(name), *sum_columns(*summing)
    )


def dimension_grains(dimensions: Mapping[str, str], *per: str) -> Grains:
    """Build one grain per dimension, consisting of its column followed by the `per` columns."""
    return {name: (column, *per) for name, column in dimensions.items()}


def with_dimension_member(
    agg_df: DataFrame, dimensions: Mapping[str, str]
) -> DataFrame:
    """Rename `grain` to `dimension` and coalesce the dimension columns into the string column `member`."""
    member = coalesce(*(expr(f"string(`{column}`)") for column in dimensions.values()))
    other_cols = [
        column
        for column in agg_df.columns
        if column not in ("grain", *dimensions.values())
    ]
    return agg_df.withColumn("member", member).select(
        expr("grain AS dimension"), "member", *other_cols
    )


def aggregate_by_dimension(
    rows: DataFrame,
    dimensions: Mapping[str, str] | Sequence[str],
    *measures: Column,
    per: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by each dimension separately, returning `dimension`, `member`, the `per` columns and the measures.

    `dimensions` is either a list of columns or a mapping from dimension name to column.
    """
    if not isinstance(dimensions, Mapping):
        dimensions = {column: column for column in dimensions}
    return with_dimension_member(
        aggregate_by_grain(rows, dimension_grains(dimensions, *per), *measures),
        dimensions,
    )


def select_dimension(report_df: DataFrame, dimension: str) -> DataFrame:
    """Filter an `aggregate_by_dimension` result to one dimension and rename `member` to that dimension's name."""
    return (
        report_df.filter(col("dimension") == dimension)
        .drop("dimension")
        .withColumnRenamed("member", dimension)
    )
