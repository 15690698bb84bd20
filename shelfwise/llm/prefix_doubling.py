"""Build a suffix array and longest common prefix (LCP) array by prefix doubling on DataFrames (Manber and Myers, 1993).

After k doublings, each suffix has a lexicographic name for its first 2^k symbols: an id that sorts in
the same order as the prefix. Doubling a prefix is local to its sequence, but assigning names requires
shuffles, so each pass doubles twice before naming (Dementiev et al., 2008). Prefixes are deduplicated
before sorting, so even a very frequent prefix costs only one row. Each pass's name table is retained:
it maps a name to its component names, so the LCP of two suffixes can be computed by descending through
the tables without reading their symbols.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    when,
)

from shelfwise.operators.joins import skew_join
from shelfwise.sources.folders import materialise

# Sentinel name for positions past the end of a sequence; it sorts before all other names.
END = -1
DOUBLINGS_PER_PASS = 2
# Columns holding the previous pass's names, which form a prefix when concatenated in this order.
PART_COLUMNS = tuple(f"part_{i}" for i in range(2**DOUBLINGS_PER_PASS))
# `monotonically_increasing_id` starts each partition's ids at a multiple of this value.
IDS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array with its LCP values.

    `suffixes` maps each `position` to the `rank` of its suffix. Ranks have gaps, and equal suffixes share a rank.
    `entries` maps each `rank` to its `lcp`: the length of its longest common prefix with the preceding rank.
    """

    suffixes: DataFrame
    entries: DataFrame


def suffix_array(symbols: DataFrame) -> SuffixArray:
    """Sort all suffixes of multiple sequences. `symbols` is read twice, so materialise it if it is expensive to compute.

    Each row has a `sequence`, a globally unique `position` that increases within each sequence, and a
    `symbol`, which must be a non-negative long.
    """
    max_length = symbols.groupBy("sequence").count().agg(F.max("count")).first()[0] or 0
    sequence_window = Window.partitionBy("sequence").orderBy("position")
    suffixes = symbols.select("sequence", "position", col("symbol").alias("name"))
    levels, n_distinct = [], None
    while True:
        part_length = len(PART_COLUMNS) ** len(levels)
        parts = (
            lead("name", i * part_length, END).over(sequence_window).alias(part)
            for i, part in enumerate(PART_COLUMNS)
        )
        prefixes = materialise(suffixes.select("sequence", "position", *parts))
        sorted_prefixes = (
            prefixes.select(*PART_COLUMNS).distinct().orderBy(*PART_COLUMNS)
        )
        levels.append(
            materialise(
                sorted_prefixes.withColumn("name", monotonically_increasing_id())
            )
        )
        suffixes = skew_join(prefixes, levels[-1], PART_COLUMNS, "inner")
        # Stop early once the distinct prefix count is unchanged, since later passes cannot increase it.
        if len(PART_COLUMNS) * part_length >= max_length or n_distinct == (
            n_distinct := levels[-1].count()
        ):
            return SuffixArray(
                suffixes.select("position", col("name").alias("rank")),
                _compute_lcp(levels),
            )


def _compute_lcp(levels: list[DataFrame]) -> DataFrame:
    """Compute the LCP of adjacent names `a` and `b` by descending into their first mismatching part at each level."""
    pairs = _with_previous_name(levels[-1]).selectExpr(
        "name AS rank", "name AS a", "previous AS b", "0 AS lcp"
    )
    mismatch_indices = (
        when(get("parts_a", i) != get("parts_b", i), i)
        for i in range(len(PART_COLUMNS))
    )
    # An exhausted suffix has null parts and adds nothing more to the common prefix.
    n_equal_parts = coalesce(*mismatch_indices, lit(0))
    for level, names in reversed(list(enumerate(levels))):
        for side in "ab":
            pairs = skew_join(
                pairs,
                names.select(array(*PART_COLUMNS), "name").toDF(f"parts_{side}", side),
                side,
            )
        pairs = pairs.select(
            "rank",
            *(get(f"parts_{side}", n_equal_parts).alias(side) for side in "ab"),
            (col("lcp") + n_equal_parts * len(PART_COLUMNS) ** level).alias("lcp"),
        )
    return pairs.select("rank", "lcp")


def _with_previous_name(names: DataFrame) -> DataFrame:
    """Pair each `name` with the `previous` one. Only a partition's first row needs a cross-partition lookup."""
    name = col("name")
    local_pairs = names.filter(name % IDS_PER_PARTITION > 0).select(
        name, (name - 1).alias("previous")
    )
    partition_bounds = names.groupBy(
        (name - name % IDS_PER_PARTITION).alias("first")
    ).agg(F.max(name).alias("last"))
    return local_pairs.union(
        partition_bounds.select("first", lag("last").over(Window.orderBy("first")))
    )
