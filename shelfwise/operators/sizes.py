"""Helpers for size-based execution decisions and for reducing shuffle size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    lit,
    spark_partition_id,
)


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for a DataFrame without triggering a job.

    The estimate is the size of the underlying files times `spark.sql.sources.fileCompressionFactor`. Spark
    multiplies sizes across a join, so a derived DataFrame is estimated as small only once it is materialised.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """True if the table is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_in_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` to parallelise expensive per-row work if the input is small enough to be a single split."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
        if is_broadcastable(df)
        else df
    )


def sort_for_compression(df: DataFrame, *keys: str) -> DataFrame:
    """Sort within partitions before a shuffle, so that long repeated values are adjacent and compress well."""
    # The always-true filter stops Spark from eliminating a sort that the next join or aggregation does not need.
    return df.sortWithinPartitions(*keys).filter(spark_partition_id() >= 0)


def dictionary_encode(
    df: DataFrame, column: str, dictionary: Sequence[str]
) -> DataFrame:
    """Replace each string with its 1-based index in a small dictionary of all values, to reduce sort and shuffle cost."""
    return df.withColumn(
        column, array_position(_string_array(dictionary), col(column)).cast("int")
    )


def decoded(df: DataFrame, column: str, dictionary: Sequence[str]) -> DataFrame:
    """Reverse `dictionary_encode`. Fails if an original value was missing from the dictionary."""
    return df.withColumn(column, element_at(_string_array(dictionary), col(column)))


def _string_array(values: Sequence[str]) -> Column:
    return lit(list(values)).cast("array<string>")
