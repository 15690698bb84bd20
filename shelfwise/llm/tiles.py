"""Split all-pairs comparisons within groups into tiles of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, expr, greatest, least, lit, pmod, xxhash64

from shelfwise.operators.joins import lookup_join
from shelfwise.sources.folders import materialise

TILE_KEY = ("low_part", "high_part")


def assign_blocks(
    members: DataFrame, group_cols: Sequence[str], member_col: str, block_size: int
) -> DataFrame:
    """Hash-partition each group into `parts` blocks of about `block_size` members, with the block index in `part`.

    Singleton groups have no pairs to compare and are dropped.
    """
    group_sizes = members.groupBy(*group_cols).count().filter("count > 1")
    block_counts = materialise(
        group_sizes.select(*group_cols, ceil(col("count") / block_size).alias("parts"))
    )
    member_hash = xxhash64(member_col)
    block_cols = {
        "lot": member_hash,
        "part": pmod(member_hash, "parts"),
        "skip_from": lit(0),
        "skipped": lit(0),
    }
    return lookup_join(members, block_counts, group_cols, "inner").withColumns(
        block_cols
    )


def replicate_to_tiles(blocks: DataFrame) -> DataFrame:
    """Replicate each row from `assign_blocks` to every tile (`TILE_KEY`) pairing its block with itself or another.

    A row is not paired with the `skipped` consecutive blocks starting at `skip_from`.
    """
    replicated = blocks.filter("skipped < parts").withColumn(
        "met", expr("explode(sequence(0, parts - skipped - 1))")
    )
    other_block = expr("IF(met < skip_from, met, met + skipped)")
    return replicated.withColumns(
        {
            "low_part": least("part", other_block),
            "high_part": greatest("part", other_block),
        }
    )
