"""Split texts into segments so that identical byte windows always get the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004): the minimum hash of the k-grams it
contains. It depends only on the window's bytes. A segment is a run of consecutive windows that share
the same occurrence of their anchor, so the windows within a segment are all distinct.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from shelfwise.llm.arrays import change_mask, lengths_to_offsets, ranges

# The byte range [start, stop) of the document with this key.
SPAN_FIELDS = [
    ("key_id", "<i8"),
    ("key_hash", "<i8"),
    ("start", "<i4"),
    ("stop", "<i4"),
]
SPAN_DTYPE = np.dtype(SPAN_FIELDS)
SEGMENT_DTYPE = np.dtype(
    [("shard", "<u4"), *SPAN_FIELDS, ("anchor", "<u4"), ("digest", "<u8")]
)

# Number of windows hashed per chunk, sized to keep the working set in the CPU cache.
CHUNK_SIZE = 2**15
POSITION_MASK = np.uint64(2**24 - 1)


class DocumentBatch:
    """A batch of documents (`key_id`, `key_hash`, `utf8`) to split into windows of `length` bytes."""

    def __init__(self, docs: pa.RecordBatch, length: int):
        texts = docs["utf8"].to_pylist()
        self._docs, self._length = docs, length
        self._bytes = b"".join(texts)
        self._offsets = lengths_to_offsets([len(text) for text in texts])

    def cut(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's start and stop offsets in the concatenated texts, and its anchor."""
        empty_chunk = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, np.uint64),
        )
        starts, stops, anchors = map(
            np.concatenate, zip(empty_chunk, *self._cut_chunks())
        )
        in_single_doc = stops <= self._offsets[self._document_at(starts) + 1]
        return starts[in_single_doc], stops[in_single_doc], anchors[in_single_doc]

    def segments(
        self, num_shards: int, hot_anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch's distinct segments and their duplicates.

        A segment whose anchor is in `hot_anchors` is split into individual windows, each anchored by
        its own hash. This avoids shard skew from text that occurs in many different contexts.
        """
        starts, stops, anchors = self.cut()
        segments = self._records(starts, stops, anchors, num_shards)
        first_indices, duplicate_indices = split_duplicates(segments)
        is_hot = _isin_sorted(anchors[first_indices], hot_anchors)
        hot_indices = first_indices[is_hot]
        window_starts = ranges(
            starts[hot_indices],
            stops[hot_indices] - starts[hot_indices] - self._length + 1,
        )
        windows = self._records(
            window_starts, window_starts + self._length, None, num_shards
        )
        first_window_indices, duplicate_window_indices = split_duplicates(windows)
        return (
            np.concatenate(
                [segments[first_indices[~is_hot]], windows[first_window_indices]]
            ),
            np.concatenate(
                [segments[duplicate_indices], windows[duplicate_window_indices]]
            ),
        )

    def _cut_chunks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        data = np.frombuffer(self._bytes, np.uint8)
        length = self._length
        # Longer anchors match by chance less often; shorter ones produce fewer segments.
        anchor_length = max(3 * length // 8, 1)
        boundaries = np.sort(
            np.concatenate([self._offsets, self._offsets - length + 1])
        )
        for offset in range(0, len(data) - length + 1, CHUNK_SIZE):
            hashes = _rolling_reduce(
                data[offset : offset + CHUNK_SIZE + length - 1].astype(np.uint64),
                anchor_length,
                _hash_pair,
            )
            hashes = _mix_hashes(hashes)
            packed_hashes = hashes & ~POSITION_MASK | np.arange(
                len(hashes), dtype=np.uint64
            )
            minimizers = _rolling_reduce(
                packed_hashes,
                length - anchor_length + 1,
                lambda left, right, _: np.minimum(left, right),
            )
            is_start = change_mask(minimizers)
            is_start[
                boundaries[
                    slice(
                        *np.searchsorted(boundaries, [offset, offset + len(is_start)])
                    )
                ]
                - offset
            ] = True
            starts = np.flatnonzero(is_start)
            stops = np.append(starts[1:], len(is_start)) + length - 1
            yield offset + starts, offset + stops, _mix_hashes(
                hashes[minimizers[starts] & POSITION_MASK]
            )

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets, positions, "right") - 1

    def _records(
        self,
        starts: np.ndarray,
        stops: np.ndarray,
        anchors: np.ndarray | None,
        num_shards: int,
    ) -> np.ndarray:
        records = np.empty(len(starts), SEGMENT_DTYPE)
        doc_indices = self._document_at(starts)
        texts = map(
            self._bytes.__getitem__, map(slice, starts.tolist(), stops.tolist())
        )
        records["digest"] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(starts)
        )
        anchors = records["digest"] if anchors is None else anchors
        records["anchor"], records["shard"] = (
            anchors.astype(np.uint32),
            (anchors >> 32) % num_shards,
        )
        records["start"], records["stop"] = (
            starts - self._offsets[doc_indices],
            stops - self._offsets[doc_indices],
        )
        for key in ("key_id", "key_hash"):
            records[key] = self._docs[key].to_numpy()[doc_indices]
        return records


def split_duplicates(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each segment's first occurrence and the indices of its later duplicates.

    Segments are matched on anchor and digest. A location that appears twice due to a duplicate row counts once.
    """
    has_repeated_digest = is_repeated(segments["digest"])
    candidates = np.flatnonzero(has_repeated_digest)
    fields = [
        segments[name][candidates]
        for name in ("digest", "anchor", "key_id", "key_hash", "start")
    ]
    order = np.lexsort(fields[::-1])
    fields, candidates = [field[order] for field in fields], candidates[order]
    is_first = change_mask(*fields[:2])
    return (
        np.concatenate([np.flatnonzero(~has_repeated_digest), candidates[is_first]]),
        candidates[~is_first & change_mask(*fields)],
    )


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans per document. Stops must be non-decreasing when sorted by start."""
    spans = spans[list(SPAN_DTYPE.names)][
        np.lexsort([spans["start"], spans["key_hash"], spans["key_id"]])
    ].astype(SPAN_DTYPE)
    is_start = change_mask(spans["key_id"], spans["key_hash"])
    is_start[1:] |= spans["start"][1:] > spans["stop"][:-1]
    merged = spans[is_start]
    merged["stop"] = spans["stop"][np.roll(is_start, -1)]
    return merged


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width at each step."""
    reach = 1
    while reach < width:
        shift = min(reach, width - reach)
        values = combine(values[:-shift], values[shift:], reach)
        reach = reach + shift
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray, reach: int) -> np.ndarray:
    return left * np.uint64(xxhash.xxh64_intdigest(b"", reach) | 1) + right


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix each hash's bits with an XOR shift, then multiply by 2^64 / golden ratio (Fibonacci hashing)."""
    return (hashes ^ hashes >> 32) * np.uint64(0x9E3779B97F4A7C15)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values, "right") > np.searchsorted(
        sorted_values, values
    )
