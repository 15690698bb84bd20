"""Helpers for combining DataFrames and reshaping them into reports."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit, when
from pyspark.sql.types import DecimalType, DoubleType, StructType


def one_row(spark: SparkSession) -> DataFrame:
    """Return a single-row DataFrame for selecting literals."""
    return spark.range(0, 1, numPartitions=1)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, adding each one's name as the leading column `label_col`."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def merge_on_keys(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge DataFrames with unique keys and disjoint value columns, like a null-safe full outer join."""
    union_df = union_by_name(dfs)
    agg_exprs = (
        expr(f"max(`{column}`) AS `{column}`")
        for column in union_df.columns
        if column not in keys
    )
    return union_df.groupBy(*keys).agg(*agg_exprs)


def with_empty_groups(
    df: DataFrame, label_col: str, group_names: Iterable[str]
) -> DataFrame:
    """Append a placeholder row of nulls for each group, so that grouping by `label_col` includes empty groups."""
    return union_by_name(
        [
            df,
            one_row(df.sparkSession).select(
                explode(lit(list(group_names))).alias(label_col)
            ),
        ]
    )


def explode_by_conditions(
    df: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in `label_col`."""
    labels = array(*(when(condition, name) for name, condition in conditions.items()))
    matched_df = df.filter(reduce(operator.or_, conditions.values()))
    return matched_df.withColumn(label_col, explode(labels)).filter(
        col(label_col).isNotNull()
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, the type that charts and notebooks expect."""
    schema = StructType()
    for field in df.schema:
        schema.add(
            field.name,
            DoubleType() if isinstance(field.dataType, DecimalType) else field.dataType,
        )
    return df.to(schema)
