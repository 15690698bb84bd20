"""Distributed ranking and running totals that avoid sorting an entire table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfwise.functions.numbers import null_to_zero, sum_columns
from shelfwise.operators.joins import lookup_join
from shelfwise.sources.folders import materialise

SortOrder = Sequence[Column | str]

RANGE_KEYS = ("_group", "_range")


def top_n(df: DataFrame, n: int, order_by: SortOrder) -> DataFrame:
    """Return the top `n` rows with their `rank`. Each task emits only its local top `n`."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, n: int, order_by: SortOrder, within: Sequence[str]
) -> DataFrame:
    """Return the top `n` rows per group with their `rank`. Spark applies the group limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("rank", row_number).filter(col("rank") <= n)


def with_rank(df: DataFrame, sort_key: Column, within: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based `rank` within each group, in ascending order of `sort_key`, which must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition, which requires one shuffle.
    """
    position_cols = {
        "_group": _group(within),
        "_range": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    ranges_df = materialise(df.orderBy(*within, sort_key).withColumns(position_cols))
    stats_df = ranges_df.groupBy(*RANGE_KEYS).agg(
        count("*").alias("_rows"), F.min("_row").alias("_first_row")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy("_group").orderBy("_range")
    ) - col("_rows")
    offsets_df = materialise(
        stats_df.select(
            *RANGE_KEYS, (preceding_count - col("_first_row") + 1).alias("_shift")
        )
    )
    return lookup_join(ranges_df, offsets_df, RANGE_KEYS).select(
        *df.columns, (col("_row") + col("_shift")).alias("rank")
    )


def with_running_totals(
    df: DataFrame, measures: Sequence[str], sort_key: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add each measure's cumulative sum by `sort_key` (`running_<measure>`) and total (`total_<measure>`) per group.

    Rows with equal sort keys share the same running total. Sort keys and measures must be non-null. The input
    is read twice, so materialise it first if it is expensive to compute.

    Rows are range-partitioned into similarly sized partitions, so a large group, or even a large set of tied
    rows, spans many of them. Cumulative sums are computed per partition and then adjusted by offsets; only one
    summary row per partition and group is exchanged to compute those offsets.
    """
    keyed_df = df.withColumns({"_group": _group(within), "_key": sort_key})
    partitioned_df = keyed_df.repartitionByRange(*within, "_key", xxhash64(*df.columns))
    local_window = Window.partitionBy(*RANGE_KEYS).orderBy("_key")
    local_sums = {
        f"running_{measure}": F.sum(measure).over(local_window) for measure in measures
    }
    # Range boundaries are sampled, so materialise the partitioned data before it is read twice.
    ranges_df = materialise(
        partitioned_df.withColumn("_range", spark_partition_id()).withColumns(
            local_sums
        )
    )

    tie_spans_ranges = col("_key") == col("_next_key")
    total_cols = []
    for measure in measures:
        tie_offset = null_to_zero(when(tie_spans_ranges, col(f"_tied_{measure}")))
        running_total = (
            col(f"_earlier_{measure}") + col(f"running_{measure}") + tie_offset
        )
        total_cols += [running_total.alias(f"running_{measure}"), f"total_{measure}"]
    return lookup_join(
        ranges_df, _range_offsets(ranges_df, measures), RANGE_KEYS
    ).select(*df.columns, *total_cols)


def _group(within: Sequence[str]) -> Column:
    """Combine the grouping columns into a single null-safe join key."""
    return struct(*within) if within else lit(0)


def _range_offsets(ranges_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the running-total offsets and group totals for each range partition.

    `_earlier_<measure>` is the sum over all preceding partitions. `_next_key` is the first sort key of the
    next partition, and `_tied_<measure>` is the sum for that key over all following partitions.
    """
    first_key_sums = (
        min_by(f"running_{measure}", "_key").alias(f"_opening_{measure}")
        for measure in measures
    )
    stats_df = ranges_df.groupBy(*RANGE_KEYS).agg(
        F.min("_key").alias("_first_key"), *sum_columns(*measures), *first_key_sums
    )

    group_window = Window.partitionBy("_group")
    ordered_window = group_window.orderBy("_range")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    reverse_tie_window = Window.partitionBy("_group", "_first_key").orderBy(
        desc("_range")
    )
    offset_cols = {"_next_key": lead("_first_key").over(ordered_window)}
    for measure in measures:
        offset_cols[f"total_{measure}"] = F.sum(measure).over(group_window)
        offset_cols[f"_earlier_{measure}"] = null_to_zero(
            F.sum(measure).over(preceding_window)
        )
        offset_cols[f"_tied_{measure}"] = lead(f"_tie_{measure}").over(ordered_window)
    tie_sums = {
        f"_tie_{measure}": F.sum(f"_opening_{measure}").over(reverse_tie_window)
        for measure in measures
    }
    return (
        stats_df.repartition("_group")
        .withColumns(tie_sums)
        .withColumns(offset_cols)
        .select(*RANGE_KEYS, *offset_cols)
    )
