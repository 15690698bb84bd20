"""Mix sources to target weights, interleaved so that any range of the training order also follows those weights.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count. The
training order is a sequence of slots. Slot i maps to the i-th van der Corput point (i with its bits
reversed) and is assigned to the source whose interval contains that point. A source's n-th slot
then holds its n-th block. Unlike random sampling, this keeps every source within a few blocks of its
target proportion throughout, and matches that proportion exactly at the end.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    conv,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfwise.llm.corpus import (
    DOC_KEY,
    WORD_PATTERN,
    pack_documents,
    spread,
    unpack_documents,
)
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.ranking import with_rank, with_running_totals
from shelfwise.sources.folders import materialise

Weights = Mapping[str | None, float] | Sequence[float]

# Minimum number of bins for the point range. Binning turns the point-to-source range join into an equi-join.
MIN_BINS = 1024


@dataclass(frozen=True)
class MixPlan:
    """Per-document word counts and the training schedule for a source mix.

    `documents` has each row's `doc_id` and `source`, plus `size`, `source_size`, `target` and `taken` in words.
    `schedule` has one row per document segment in a block: the block's `slot` (slots ascend in
    training order, with gaps), `doc_id`, `source`, `epoch`, `first_word` (zero-based) and `words`.
    Both also include the `DOC_KEY` columns and `row`, a unique id for the input row.
    """

    documents: DataFrame
    schedule: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times the corpus word count, allocated across `source` values by weight.

    `weights` is either a mapping from source to weight (unlisted sources get zero) or a sequence assigned
    round-robin to the sources in name order. Each target is capped at `max_epochs` times the source
    size, and the excess is redistributed by weight. A source contributes its target rounded to a whole
    word, so its last document may be truncated. The result is deterministic for the same rows and seed.

    A null source is treated as its own source and sorts last. Null or blank texts have no words and are
    never selected. Duplicate rows all count, a null doc_id is a regular id, and other columns are ignored.
    """
    word_count = (
        coalesce(regexp_count("doc.text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    doc_sizes = pack_documents(spread(docs)).select(
        *DOC_KEY, "doc.doc_id", _source_join_key(), word_count
    )
    doc_sizes = materialise(doc_sizes.withColumn("row", monotonically_increasing_id()))

    sources = materialise(
        _with_weights(
            materialise(
                doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
            ),
            weights,
        )
    )
    sources = sources.withColumn("target", _target_words(sources, budget, max_epochs))
    sources = sources.withColumn("quota", F.round("target").cast("long"))
    sized_docs = lookup_join(doc_sizes, sources, "origin").withColumn(
        "source", col("origin.source")
    )

    schedule = _build_blocks(sized_docs, block_words, seed).join(
        _assign_slots(sources, block_words), ["source_no", "block"]
    )
    schedule = schedule.select(
        "slot",
        "doc_id",
        "source",
        "epoch",
        "first_word",
        "words",
        "size",
        *DOC_KEY,
        "row",
    )
    doc_usage = sized_docs.join(
        schedule.groupBy("row").agg(F.sum("words").alias("taken")), "row", "left"
    ).fillna(0, "taken")
    return MixPlan(
        doc_usage.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "taken",
            *DOC_KEY,
            "row",
        ),
        schedule,
    )


def apply_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the rows of `docs` in training order, repeated once for each time the mix selects them.

    Texts are never truncated: a partially selected document is included if at least half of it is selected.
    """
    selections = mix.schedule.groupBy(
        *DOC_KEY, struct("source").alias("origin"), "row", "epoch", "size"
    )
    selections = selections.agg(
        F.min("slot").alias("slot"), F.sum("words").alias("words")
    ).filter("2 * words >= size")
    unique_docs = (
        pack_documents(docs)
        .select("*", _source_join_key())
        .dropDuplicates([*DOC_KEY, "origin"])
    )
    return unpack_documents(
        selections.join(unique_docs, [*DOC_KEY, "origin"]).orderBy(
            "slot", "epoch", *DOC_KEY
        )
    )


def van_der_corput(index: Column, bits: int) -> Column:
    """Return the van der Corput point at `index`, in units of 2^-bits."""
    return conv(reverse(lpad(F.bin(index), bits, "0")), 2, 10).cast("long")


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("doc.source").alias("source")).alias("origin")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source_name = col("origin.source")
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below zero.")
    ranked_sources = with_rank(sources, source_name.asc_nulls_last()).withColumnRenamed(
        "rank", "source_no"
    )
    if isinstance(weights, Mapping):
        weight = coalesce(
            *(
                when(source_name.eqNullSafe(key), value)
                for key, value in zip(weights, values)
            ),
            lit(0.0),
        )
    else:
        weight = lit(values)[(col("source_no") - 1) % len(values)]
    return ranked_sources.withColumn("weight", weight)


def _target_words(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute targets by water-filling: increase words per unit of weight until uncapped sources absorb the excess."""
    capacity = col("source_size") * float(max_epochs)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= words_per_weight * weight
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return least(capacity, words_per_weight * weight)
        words_per_weight = next_words_per_weight


def _assign_slots(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign a `source_no` and `block` to each `slot`.

    The point range is measured in blocks and rounded up to a power of two, so each block gets exactly
    one point. Points past the last block match no source, which leaves gaps in the slot numbers.
    """
    block_counts = sources.filter("quota > 0").select(
        "source_no", ceil(col("quota") / block_words).alias("blocks")
    )
    n_sources, n_blocks = block_counts.agg(
        count("*"), coalesce(F.sum("blocks"), lit(1))
    ).first()
    bits = n_blocks.bit_length()
    bin_width = n_blocks // max(n_sources, MIN_BINS) + 1

    running_totals = with_running_totals(block_counts, ["blocks"], col("source_no"))
    bins = running_totals.selectExpr(
        "source_no", "running_blocks - blocks AS low", "running_blocks AS high"
    )
    bins = materialise(
        bins.selectExpr(
            "*",
            f"explode(sequence(low DIV {bin_width}, (high - 1) DIV {bin_width})) AS bin",
        )
    )
    slots = (
        sources.sparkSession.range(2**bits)
        .toDF("slot")
        .withColumn("point", van_der_corput(col("slot"), bits))
    )
    assignments = lookup_join(
        slots.selectExpr("*", f"point DIV {bin_width} AS bin"), bins, "bin", "inner"
    )
    assignments = assignments.filter("low <= point AND point < high").select(
        "source_no", "slot"
    )
    return with_rank(assignments, col("slot"), ["source_no"]).selectExpr(
        "source_no", "rank - 1 AS block", "slot"
    )


def _build_blocks(sized_docs: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each source's documents into per-block segments, reshuffling the documents for every epoch."""
    epochs = sequence(lit(1), ceil(col("quota") / col("source_size")).cast("int"))
    doc_epochs = sized_docs.filter("size > 0 AND quota > 0").withColumn(
        "epoch", explode(epochs)
    )
    doc_epochs = doc_epochs.select(
        *DOC_KEY, "row", "doc_id", "source", "source_no", "quota", "size", "epoch"
    )
    sort_key = struct(
        "epoch", xxhash64(lit(seed), "epoch", *DOC_KEY).alias("lot"), *DOC_KEY, "row"
    )
    doc_ranges = with_running_totals(doc_epochs, ["size"], sort_key, ["source_no"])
    doc_ranges = doc_ranges.selectExpr(
        "*", "running_size - size AS start", "least(running_size, quota) AS stop"
    )

    block = expr(
        f"explode(sequence(start DIV {block_words}, (stop - 1) DIV {block_words}))"
    )
    segment_start = greatest("start", col("block") * block_words)
    word_count = least("stop", (col("block") + 1) * block_words) - segment_start
    segments = doc_ranges.filter("start < stop").withColumn("block", block)
    return segments.withColumns(
        {"first_word": segment_start - col("start"), "words": word_count}
    )
