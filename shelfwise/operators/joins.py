"""Joins between lookup tables and fact tables whose join keys may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from shelfwise.operators.sizes import is_broadcastable, estimate_size_in_bytes
from shelfwise.sources.folders import materialise

ADAPTIVE_SKEW_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)
REFERENCE_BROADCAST_BYTES = 2**20


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup_df` to `fact_df` without sending all rows of a hot key to a single task.

    Broadcasts `lookup_df` if it is within the broadcast threshold, and otherwise falls back to `skew_join`.
    `how` must be a join type that does not preserve unmatched rows of `lookup_df`.
    """
    if is_broadcastable(lookup_df):
        return fact_df.join(
            broadcast(lookup_df), on if isinstance(on, str) else list(on), how
        )
    return skew_join(fact_df, lookup_df, on, how)


def skew_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table that grows with the fact table, leaving the broadcast decision to the planner.

    Each side is shuffled once. Adaptive query execution (AQE) splits skewed fact partitions across tasks
    by size and replicates only the matching lookup partition. This requires the join to have its own
    shuffles, which no upstream or downstream aggregation depends on; the extra join key ensures that.
    If AQE skew joins are disabled, hot keys are detected by counting rows and then salted.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if all(
        fact_df.sparkSession.conf.get(setting) == "true"
        for setting in ADAPTIVE_SKEW_SETTINGS
    ):
        extra_key = (
            F.hash(
                col(keys[0]).try_cast(lookup_df.schema[keys[0]].dataType.simpleString())
            )
            % 2
        )
        fact_df, lookup_df = fact_df.withColumn(
            "_lane", extra_key
        ), lookup_df.withColumn("_lane", extra_key)
    else:
        fact_df, lookup_df = _salt_join_keys(fact_df, lookup_df, keys)
    return fact_df.join(lookup_df, [*keys, "_lane"], how).drop("_lane")


def reference_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Join a manually maintained table, broadcasting up to `REFERENCE_BROADCAST_BYTES` even if the session limit is lower."""
    if estimate_size_in_bytes(lookup_df) <= REFERENCE_BROADCAST_BYTES:
        return fact_df.join(broadcast(lookup_df), on, how)
    return lookup_join(fact_df, lookup_df, on, how)


def _salt_join_keys(
    fact_df: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt each key in proportion to its fact row count, and replicate its lookup rows for each salt value (`_lane`).

    Salting by input partition ID also spreads duplicate rows, and produces the same salts when a task is retried.
    """
    num_partitions = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts_df = materialise(fact_df.groupBy(*keys).agg(count("*").alias("_rows")))
    num_salts = ceil(
        col("_rows") * num_partitions / key_counts_df.agg(F.sum("_rows")).scalar()
    ).cast("int")
    # Safe to broadcast: fewer than `num_partitions` keys can exceed the average partition size.
    hot_keys_df = broadcast(
        key_counts_df.select(*keys, num_salts.alias("_lanes")).filter("_lanes > 1")
    )
    fact_df, lookup_df = (
        df.join(hot_keys_df, keys, "left").fillna(1, "_lanes")
        for df in (fact_df, lookup_df)
    )
    return (
        fact_df.withColumn("_lane", spark_partition_id() % col("_lanes")).drop(
            "_lanes"
        ),
        lookup_df.withColumn(
            "_lane", explode(sequence(lit(0), col("_lanes") - 1))
        ).drop("_lanes"),
    )
