"""Deduplication of repeated runs of lines, using only DataFrame functions.

Lines are encoded as ids. A unique line cannot be part of a repeat, so it only delimits segments of
candidate lines. Identical segments have identical suffixes, so each distinct segment is sorted only
once. In the suffix array of those segments, all occurrences of a run form a contiguous interval in
which the longest common prefix (LCP) meets the minimum run length. The minimum LCP in the interval
gives the longest run shared by all its members, which is removed from all but the earliest.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    bit_xor,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from shelfwise.llm.corpus import (
    DOC_KEY,
    WHITE_SPACE,
    pack_documents,
    spread,
    unpack_documents,
)
from shelfwise.llm.prefix_doubling import suffix_array
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.ranking import with_running_totals
from shelfwise.sources.folders import materialise

# Matches a line break followed by a non-blank line.
LINE_BREAK = r"\n(?=[^\S\n]*+\S)"
# The two halves of a 128-bit hash.
DIGEST_COLUMNS = ("high", "low")
# Join key for corresponding lines of identical segments: the segment hash and the number of remaining lines.
SUFFIX_KEY = (*DIGEST_COLUMNS, "length")


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 2, long_line: int = 200
) -> DataFrame:
    """Remove from `text` each run of at least `min_lines` lines that also starts earlier in the corpus.

    A line of at least `long_line` characters counts as a run on its own, extended by any lines that
    follow all its occurrences. Earlier means a smaller doc_id, or an earlier line of the same document.
    Runs never span documents, may overlap, and are detected on the original input, so the first
    occurrence of every line is kept. Lines are trimmed and compared by a 128-bit hash. Blank lines
    are treated as part of the preceding line.

    Adds `n_lines`, `n_removed_lines` and `removed_runs`, the maximal removed runs as zero-based line
    ranges from `start` to `stop` (exclusive). Other columns pass through unless an output column has
    the same name. Null or blank text has no lines and is unchanged; text with all lines removed becomes
    empty. A null doc_id sorts last. Repeated rows count as one document, not as duplicates of each other.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1.")
    lines = _find_repeated_lines(pack_documents(spread(docs)), min_lines, long_line)
    # The runs grow with the corpus, so they are not broadcast; a shuffle hash join avoids sorting the texts.
    rows = pack_documents(docs).join(
        materialise(_merged(_find_duplicate_runs(lines))).hint("shuffle_hash"),
        list(DOC_KEY),
        "left",
    )

    text = col("doc.text")
    runs = coalesce("runs", array().cast("array<struct<start: int, stop: int>>"))
    return unpack_documents(
        rows,
        text=when(col("runs").isNull(), text).otherwise(_remove_runs(text, runs)),
        n_lines=coalesce(
            array_size(
                F.filter(split(text, LINE_BREAK), lambda line: _trim_line(line) != "")
            ),
            lit(0),
        ),
        n_removed_lines=aggregate(
            runs, lit(0), lambda total, run: total + run.stop - run.start
        ),
        removed_runs=runs,
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(WHITE_SPACE))


def _find_repeated_lines(docs: DataFrame, min_lines: int, long_line: int) -> DataFrame:
    """Return the repeated lines, encoded as symbols, of the segments that are long enough to contain a run.

    `needed` and `length` are the minimum and maximum length of a run starting at the line.
    `DIGEST_COLUMNS` hold the hash of the whole segment, and `place` is the sort key for corpus order.
    """
    exploded = docs.select(
        *DOC_KEY, posexplode(split("doc.text", LINE_BREAK)).alias("line_no", "line")
    )
    indexed = exploded.withColumns(
        {"line": _trim_line(col("line")), "position": monotonically_increasing_id()}
    )
    lines = materialise(
        indexed.filter("line != ''").select(
            *DOC_KEY,
            "line_no",
            "position",
            xxhash64("line").alias("high"),
            xxhash64(lit(0), "line").alias("low"),
            when(substring("line", max(long_line, 1), 1) != "", 1)
            .otherwise(min_lines)
            .alias("needed"),
        )
    )
    line_counts = lines.groupBy(*DIGEST_COLUMNS).agg(
        count("*").alias("copies"), F.min("position").alias("symbol")
    )
    repeated = lookup_join(
        lines, line_counts.filter("copies > 1"), DIGEST_COLUMNS, "inner"
    )

    position = col("position")
    row_window = Window.partitionBy("row").orderBy(position)
    rows = repeated.withColumn("row", position - col("line_no"))
    segments = rows.withColumn("sequence", position - row_number().over(row_window))
    segment_window = Window.partitionBy("row", "sequence")
    is_long_enough = count("*").over(segment_window) >= F.min("needed").over(
        segment_window
    )
    annotated = segments.withColumns(
        {
            "length": F.max(position).over(segment_window) - position + 1,
            "useful": is_long_enough,
        }
    )
    digest = (
        bit_xor(xxhash64(name, "length")).over(segment_window).alias(name)
        for name in DIGEST_COLUMNS
    )
    sort_key = struct(*DOC_KEY, "line_no").alias("place")
    return materialise(
        annotated.filter("useful").select(
            sort_key, "position", "symbol", "needed", "length", *digest
        )
    )


def _find_duplicate_runs(lines: DataFrame) -> DataFrame:
    """Return the line range [`start`, `stop`) of every occurrence of a run except the first."""
    earliest = F.min("position").alias("position"), F.min("place").alias("first")
    deduplicated = materialise(
        lines.groupBy(*SUFFIX_KEY, "symbol", "needed").agg(*earliest)
    )
    suffix_index = suffix_array(
        deduplicated.selectExpr("position + length AS sequence", "position", "symbol")
    )
    ranks = materialise(
        deduplicated.join(suffix_index.suffixes, "position").select(
            *SUFFIX_KEY, "rank", "needed", "first"
        )
    )
    suffixes = ranks.groupBy("rank", "needed", "length").agg(
        F.min("first").alias("first")
    )

    is_start = col("lcp") < col("needed")
    shared_length = when(is_start, col("length")).otherwise(col("lcp")).cast("int")
    entries = suffixes.join(suffix_index.entries, "rank").withColumns(
        {"opens": is_start.cast("int"), "shared": shared_length}
    )
    entries = with_running_totals(materialise(entries), ["opens"], col("rank"))
    entries = materialise(
        entries.select(
            "rank", col("running_opens").alias("interval"), "first", "shared", "needed"
        )
    )
    intervals = entries.groupBy("interval", "needed").agg(
        *(F.min(name).alias(name) for name in ("first", "shared"))
    )

    runs = lookup_join(
        entries.select("rank", "interval"),
        intervals.filter("shared >= needed"),
        "interval",
        "inner",
    )
    runs = lookup_join(ranks.select(*SUFFIX_KEY, "rank"), runs, "rank", "inner")
    duplicates = lookup_join(
        lines.select(*SUFFIX_KEY, "place"), runs, SUFFIX_KEY, "inner"
    ).filter("place != first")
    return duplicates.select("place.*", "shared").selectExpr(
        *DOC_KEY, "line_no AS start", "line_no + shared AS stop"
    )


def _merged(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent duplicate ranges into a sorted `runs` array per document."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = duplicates.distinct().withColumn(
        "opens", coalesce(col("start") > prev_max_stop, lit(True))
    )
    numbered = flagged.withColumn("run", count_if("opens").over(doc_window))
    runs = numbered.groupBy(*DOC_KEY, "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return runs.groupBy(*DOC_KEY).agg(
        sort_array(collect_list(struct("start", "stop"))).alias("runs")
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    removed_indices = flatten(
        transform(runs, lambda run: sequence(run.start, run.stop - 1))
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    # Bind the lines to a lambda argument so that the text is split once rather than once per line.
    return transform(array(split(text, LINE_BREAK)), join_remaining_lines)[0]
