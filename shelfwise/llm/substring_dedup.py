"""Exact substring deduplication (Lee et al., 2022) using suffix arrays built by external induced sorting.

A suffix array only finds duplicates within its own shard, so the corpus is sharded by content rather
than by document. Each text is split into `segments`, which are partitioned by anchor so that all
segments sharing a window are co-located.

The first shuffle carries only segment hashes, not text. Identical segments are deduplicated map-side
and again within their shard, so a passage with a million copies is sorted once. Segments with a unique
anchor cannot contain duplicates and are skipped. The bytes of the rest are then fetched, concatenated
in corpus order and suffix-sorted, and only the first position of each longest common prefix (LCP)
interval is kept.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    lit,
    make_valid_utf8,
    nullif,
    struct,
)

from shelfwise.llm.arrays import (
    change_mask,
    split_batches,
    to_list_array,
    lengths_to_offsets,
    ranges,
    runs,
)
from shelfwise.llm.corpus import DOC_KEY, MAX_ID, pack_documents, spread, text_bytes
from shelfwise.llm.induced_sorting import SortedSuffixes, sort_suffixes
from shelfwise.llm.segments import (
    SEGMENT_DTYPE,
    SPAN_DTYPE,
    DocumentBatch,
    is_repeated,
    merge_spans,
    split_duplicates,
)
from shelfwise.llm.spill import AppendBuffer, Workspace
from shelfwise.sources.folders import Folder, materialise

SPAN_SCHEMA = "key_id long, key_hash long, start int, stop int"
BATCH_BYTES = 4 * 2**20
# An anchor is hot if it occurs at least this often in the sample. The sample fraction is derived from `crowd`.
HOT_ANCHOR_SAMPLE_HITS = 16
# Anchors beyond this limit each account for under a millionth of the segments, so they are not split.
MAX_HOT_ANCHORS = 2**20


def drop_repeated_substrings(
    docs: DataFrame,
    length: int = 100,
    shard_bytes: int = 32 * 2**20,
    crowd: int = 2048,
    spill_dir: str | None = None,
    resident_bytes: int = Workspace.resident_bytes,
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also occurs earlier in the corpus.

    Earlier means a smaller doc_id, or a smaller offset in the same document. Substrings never cross
    document boundaries, may overlap, and are matched against the original input. Each output row has
    `doc_id`, `n_bytes`, the maximal `removed` spans [`start`, `stop`), the `kept` bytes, and those bytes
    decoded as `text`, with any partially removed character replaced by U+FFFD.

    One shard is created per `shard_bytes` of text. A hot anchor, one with at least roughly `crowd`
    segments and a millionth of all segments, is split across all shards. Arrays larger than
    `resident_bytes` spill to `spill_dir`, which must be mounted on the executors and defaults to the
    checkpoint directory. None of these settings affects the result.

    Null text is treated as empty, and a null doc_id sorts last. Duplicate rows count as one document,
    not as copies of each other. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < length <= 2**16:
        raise ValueError("length must be between 1 and 65536 bytes.")
    spark = docs.sparkSession
    space = Workspace(
        spill_dir or Folder.scratch(spark, "spill").mounted_path(), resident_bytes
    )
    texts = pack_documents(spread(docs)).select(
        *DOC_KEY, text_bytes("doc.text").alias("utf8")
    )
    corpus_bytes = texts.agg(F.sum(F.length("utf8"))).first()[0] or 0
    num_shards = max(
        corpus_bytes // shard_bytes + 1, spark.sparkContext.defaultParallelism
    )
    num_partitions = min(
        num_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    hot_anchors = _find_hot_anchors(
        texts, length, max(crowd, corpus_bytes // length // MAX_HOT_ANCHORS)
    )
    # Task output depends on row order, so sort to keep it deterministic across retries.
    sorted_texts = texts.sortWithinPartitions(*DOC_KEY)
    partition_fn = partial(_partition_segments, length, num_shards, hot_anchors)
    sharded = sorted_texts.mapInArrow(
        partition_fn, "shard int, segments binary, copies binary"
    ).repartitionById(num_partitions, "shard")
    classified = materialise(
        sharded.sortWithinPartitions("shard").mapInArrow(
            _deduplicate_segments, f"{SPAN_SCHEMA}, shard int"
        )
    )

    # Both joins below reuse this shuffle of the texts.
    texts = texts.repartition(*DOC_KEY)
    candidates = texts.dropDuplicates(DOC_KEY).join(
        _collect_spans_by_document(classified.filter("shard IS NOT NULL")),
        list(DOC_KEY),
    )
    segment_bytes = candidates.mapInArrow(
        _fetch_bytes, f"{SPAN_SCHEMA}, shard int, utf8 binary"
    )
    sorted_segments = segment_bytes.repartitionById(
        num_partitions, "shard"
    ).sortWithinPartitions("shard", *DOC_KEY, "start")
    duplicates = sorted_segments.mapInArrow(
        partial(_find_repeats, length, space), SPAN_SCHEMA
    )

    spans = _collect_spans_by_document(
        duplicates.union(classified.filter("shard IS NULL").drop("shard"))
    )
    result = texts.join(spans, list(DOC_KEY), "left")
    result = result.mapInArrow(
        _remove_spans_from_batches,
        "key_id long, n_bytes long, start array<int>, stop array<int>, kept binary",
    )
    return result.select(
        nullif("key_id", lit(MAX_ID)).alias("doc_id"),
        "n_bytes",
        arrays_zip("start", "stop").alias("removed"),
        "kept",
        make_valid_utf8(col("kept").cast("string")).alias("text"),
    )


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*DOC_KEY).agg(
        collect_list(struct(*spans.drop(*DOC_KEY).columns)).alias("spans")
    )


def _find_hot_anchors(texts: DataFrame, length: int, crowd: int) -> np.ndarray:
    """Return the most frequent anchors in a sample, in ascending order. They only affect load balancing."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "utf8", BATCH_BYTES):
            yield pa.record_batch(
                {"anchor": DocumentBatch(batch, length).cut()[2].view(np.int64)}
            )

    counts = (
        texts.sample(min(HOT_ANCHOR_SAMPLE_HITS / crowd, 1.0), 0)
        .mapInArrow(extract_anchors, "anchor long")
        .groupBy("anchor")
        .count()
    )
    hot_anchors = (
        counts.filter(col("count") >= HOT_ANCHOR_SAMPLE_HITS)
        .orderBy(desc("count"), "anchor")
        .limit(MAX_HOT_ANCHORS)
    )
    return np.sort(hot_anchors.toArrow()["anchor"].to_numpy().view(np.uint64))


def _partition_segments(
    length: int, shards: int, crowded: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each batch, yield one row of serialised segments per shard and one row of duplicates found map-side."""
    for batch in split_batches(batches, "utf8", BATCH_BYTES):
        segments, duplicates = DocumentBatch(batch, length).segments(shards, crowded)
        segments = segments[np.argsort(segments["shard"], kind="stable")]
        shard_groups = [segments[start:stop] for start, stop in runs(segments["shard"])]
        arbitrary_shard = (
            batch["key_id"][0].as_py() ^ batch["key_hash"][0].as_py()
        ) % shards
        yield pa.record_batch(
            {
                "shard": pa.array(
                    [
                        *(int(group["shard"][0]) for group in shard_groups),
                        arbitrary_shard,
                    ],
                    pa.int32(),
                ),
                "segments": [*(group.tobytes() for group in shard_groups), b""],
                "copies": [
                    *[b""] * len(shard_groups),
                    merge_spans(duplicates).tobytes(),
                ],
            }
        )


def _group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    shard_batches = (
        batch[start:stop]
        for batch in batches
        for start, stop in runs(batch["shard"].to_numpy())
    )
    return groupby(shard_batches, lambda shard_batch: shard_batch["shard"][0].as_py())


def _deduplicate_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the segments to suffix-sort with their `shard`, and exact duplicate spans with a null `shard`."""
    for shard, shard_batches in _group_by_shard(batches):
        shard_table = pa.Table.from_batches(shard_batches)
        segments = np.frombuffer(
            b"".join(shard_table["segments"].to_pylist()), SEGMENT_DTYPE
        )
        first_indices, duplicate_indices = split_duplicates(segments)
        outputs = [
            (
                segments[first_indices[is_repeated(segments["anchor"][first_indices])]],
                shard,
            ),
            (merge_spans(segments[duplicate_indices]), None),
            (
                np.frombuffer(b"".join(shard_table["copies"].to_pylist()), SPAN_DTYPE),
                None,
            ),
        ]
        for spans, output_shard in outputs:
            yield _spans_to_batch(spans).append_column(
                "shard", pa.repeat(pa.scalar(output_shard, pa.int32()), len(spans))
            )


def _spans_to_batch(spans: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.ascontiguousarray(spans[name]) for name in SPAN_DTYPE.names}
    )


def _fetch_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "utf8", BATCH_BYTES):
        texts, rows = batch["utf8"].to_pylist(), batch["spans"].value_parent_indices()
        starts, stops, shards = batch["spans"].flatten().flatten()
        locations = zip(
            *(column.to_numpy().tolist() for column in (rows, starts, stops))
        )
        segment_bytes = pa.array(
            [texts[row][start:stop] for row, start, stop in locations], pa.binary()
        )
        columns = [
            *batch.select(DOC_KEY).take(rows).columns,
            starts,
            stops,
            shards,
            segment_bytes,
        ]
        yield pa.record_batch(columns, names=[*SPAN_DTYPE.names, "shard", "utf8"])


def _find_repeats(
    length: int, space: Workspace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort each shard and yield the spans of windows that duplicate an earlier window."""
    for _, shard_batches in _group_by_shard(batches):
        text, is_window, spans, offsets = _assemble_shard(shard_batches, length, space)
        is_duplicate = mark_duplicate_windows(
            sort_suffixes(text, length, space), is_window, length, space
        )
        for block in space.blocks(len(text)):
            boundaries = block.start + np.flatnonzero(
                np.diff(is_duplicate[block], prepend=False, append=False)
            )
            segment_indices = np.searchsorted(offsets, boundaries[::2], "right") - 1
            duplicates = spans[segment_indices]
            shift = duplicates["start"] - offsets[segment_indices]
            duplicates["start"], duplicates["stop"] = (
                boundaries[::2] + shift,
                boundaries[1::2] + shift + length - 1,
            )
            yield _spans_to_batch(duplicates)


def _assemble_shard(
    shard_batches: Iterable[pa.RecordBatch], length: int, space: Workspace
) -> list[np.ndarray]:
    """Return a shard's concatenated bytes, a mask of windows that fit in a segment, and the segment spans and offsets."""
    buffers = text, is_window, spans, offsets = [
        AppendBuffer(space, dtype) for dtype in (np.uint8, bool, SPAN_DTYPE, np.int64)
    ]
    for batch in shard_batches:
        segments = np.rec.fromarrays(
            [batch[name].to_numpy() for name in SPAN_DTYPE.names], SPAN_DTYPE
        )
        batch_offsets = lengths_to_offsets(segments.stop - segments.start)
        window_mask = np.zeros(batch_offsets[-1], bool)
        window_mask[ranges(batch_offsets[:-1], np.diff(batch_offsets) - length + 1)] = (
            True
        )
        offsets.extend(len(text.items) + batch_offsets[:-1])
        text.extend(np.frombuffer(b"".join(batch["utf8"].to_pylist()), np.uint8))
        is_window.extend(window_mask)
        spans.extend(segments)
    return [buffer.items for buffer in buffers]


def mark_duplicate_windows(
    suffix_array: SortedSuffixes, is_window: np.ndarray, length: int, space: Workspace
) -> np.ndarray:
    """Mark all but the earliest window in each LCP interval. An interval may span multiple blocks."""
    is_duplicate = space.zeros(len(is_window), bool)
    running_min = np.empty(0, np.int64)
    for block in space.blocks(len(is_window)):
        positions = np.concatenate([running_min, suffix_array.suffixes[block]])
        intervals = np.concatenate(
            [0 * running_min, np.cumsum(suffix_array.common[block] < length)]
        )
        last_interval = intervals[-1]
        is_valid = is_window[positions]
        positions = positions[is_valid]
        intervals = intervals[is_valid]
        is_start = change_mask(intervals)
        min_positions = np.minimum.reduceat(positions, np.flatnonzero(is_start))
        is_duplicate[positions[positions != min_positions[np.cumsum(is_start) - 1]]] = (
            True
        )
        running_min = min_positions[intervals[is_start] == last_interval]
    return is_duplicate


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "utf8", BATCH_BYTES):
        texts = batch["utf8"].to_pylist()
        boundaries = np.cumsum(batch["spans"].value_lengths().fill_null(0).to_numpy())[
            :-1
        ]
        starts, stops = (
            np.split(field.to_numpy(), boundaries)
            for field in batch["spans"].flatten().flatten()
        )
        starts, stops, remaining_bytes = zip(*map(_remove_spans, texts, starts, stops))
        yield pa.record_batch(
            {
                "key_id": batch["key_id"],
                "n_bytes": [len(text) for text in texts],
                "start": to_list_array(starts, np.int32),
                "stop": to_list_array(stops, np.int32),
                "kept": pa.array(remaining_bytes, pa.binary()),
            }
        )


def _remove_spans(
    text: bytes, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Merge overlapping or adjacent spans and return their starts, their stops and the text without them."""
    if not len(starts):
        return starts, stops, text
    starts, stops = np.sort(starts), np.sort(stops)
    has_gap = starts[1:] > stops[:-1]
    starts, stops = starts[np.append(True, has_gap)], stops[np.append(has_gap, True)]
    return (
        starts,
        stops,
        b"".join(
            text[low:high] for low, high in zip([0, *stops], [*starts, len(text)])
        ),
    )
