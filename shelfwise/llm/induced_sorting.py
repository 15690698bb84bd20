"""External-memory construction of suffix and longest common prefix (LCP) arrays by induced sorting (SA-IS).

Based on Nong, Zhang and Chan (2009) and Bingmann, Fischer and Osipov (2013). A suffix is *S-type* if it
sorts before the next one and *L-type* otherwise. An *LMS* suffix, or seed, is an S-type suffix that
follows an L-type one. Once the LMS suffixes are sorted, one priority queue pass places each L-type
suffix when its successor is popped, and a reverse pass does the same for the S-type suffixes. The LMS
suffixes are sorted by ranking the LMS substrings and recursively sorting the reduced text.

Each queue entry stores its LCP with the previous entry. For two suffixes pushed consecutively into a
bucket, the LCP is their first symbol plus the minimum LCP popped in between. Lengths are in bytes at
every level, so they propagate up through the recursion. Only the first entry of a bucket or of a bulk
push needs a direct text comparison with its neighbour.

All arrays are allocated from the workspace and processed in blocks, so memory use does not grow with the text.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfwise.llm.arrays import change_mask
from shelfwise.llm.spill import AppendBuffer, SuffixQueue, Workspace


@dataclass(frozen=True)
class SortedSuffixes:
    """Suffix and LCP arrays. `common[i]` is the LCP of `suffixes[i - 1]` and `suffixes[i]`; `common` has one extra item."""

    suffixes: np.ndarray
    common: np.ndarray

    def reversed(self) -> "SortedSuffixes":
        """Return a view of both arrays in reverse order."""
        return SortedSuffixes(self.suffixes[::-1], self.common[::-1])


def sort_suffixes(
    text: np.ndarray, max_lcp: int, workspace: Workspace
) -> SortedSuffixes:
    """Sort all suffixes of a byte array. LCP values are capped at `max_lcp` bytes."""
    return _RecursionLevel(
        text, 256, None, _LcpResolver(text, max_lcp, workspace), workspace
    ).sorted()


class _LcpResolver:
    """Computes LCP values by direct text comparison, for entries marked with the `unknown` sentinel."""

    def __init__(self, text: np.ndarray, max_lcp: int, workspace: Workspace):
        self.depth = max_lcp
        self.unknown = max_lcp + 1
        self.dtype = np.min_scalar_type(max_lcp + 1)
        self.length = len(text)
        padded = workspace.zeros(len(text) + max_lcp, np.uint8)
        padded[: len(text)] = text
        self._windows = sliding_window_view(padded, max_lcp)

    def measured(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mismatches = np.ones((len(left), self.depth + 1), bool)
        np.not_equal(self._windows[left], self._windows[right], out=mismatches[:, :-1])
        return np.minimum(
            mismatches.argmax(axis=1), self.length - np.maximum(left, right)
        )


class _RecursionLevel:
    """One level of the SA-IS recursion. `starts` holds each symbol's byte offset, or None at the top level."""

    def __init__(
        self,
        symbols: np.ndarray,
        alphabet_size: int,
        starts: np.ndarray | None,
        resolver: _LcpResolver,
        workspace: Workspace,
    ):
        self.starts = starts
        self.prefixes = resolver
        self.space = workspace
        self.index_type = np.int32 if resolver.length < 2**31 else np.int64
        self.bucket_count = 2 * alphabet_size
        self.buckets = self._classify(symbols)
        seeds = AppendBuffer(workspace, self.index_type)
        for block in workspace.blocks(len(symbols)):
            seeds.extend(self._only_seeds(np.arange(block.start, block.stop)))
        self.seeds = seeds.items

    def sorted(self) -> SortedSuffixes:
        return self._induce(self._sorted_seeds(), measure=True)

    def _classify(self, symbols: np.ndarray) -> np.ndarray:
        """Compute each suffix's bucket: twice its first symbol, plus one if it is S-type."""
        buckets = self.space.zeros(len(symbols), np.min_scalar_type(self.bucket_count))
        next_bucket = -2
        for block in self.space.blocks(len(symbols)):
            reversed_symbols = np.concatenate(
                [[next_bucket >> 1], symbols[::-1][block]], dtype=np.int64
            )
            deltas = np.diff(
                reversed_symbols,
                prepend=reversed_symbols[0] + (1 if next_bucket & 1 else -1),
            )
            last_change = np.maximum.accumulate(np.arange(len(deltas)) * (deltas != 0))
            buckets[::-1][block] = (2 * reversed_symbols + (deltas[last_change] < 0))[
                1:
            ]
            next_bucket = int(buckets[-block.stop])
        return buckets

    def _only_seeds(self, suffixes: np.ndarray) -> np.ndarray:
        return suffixes[
            (self.buckets[suffixes] & 1 > self.buckets[suffixes - 1] & 1)
            & (suffixes > 0)
        ]

    def _bytes_at(self, suffixes: np.ndarray) -> np.ndarray:
        return suffixes if self.starts is None else self.starts[suffixes]

    def _sorted_seeds(self) -> SortedSuffixes:
        workspace, num_seeds = self.space, len(self.seeds)
        unknown_lcp = np.broadcast_to(
            self.prefixes.dtype.type(self.prefixes.unknown), num_seeds + 1
        )
        substring_order = self._seeds_in(
            self._induce(SortedSuffixes(self.seeds, unknown_lcp), measure=False)
        )
        reduced_text, num_ranks = self._name_stretches(substring_order)
        if num_ranks == num_seeds:
            return SortedSuffixes(substring_order, unknown_lcp)

        starts = workspace.zeros(num_seeds, self.index_type)
        for block in workspace.blocks(num_seeds):
            starts[block] = self._bytes_at(self.seeds[block])
        reduced = _RecursionLevel(
            reduced_text, num_ranks, starts, self.prefixes, workspace
        ).sorted()
        for block in workspace.blocks(num_seeds):
            reduced.suffixes[block] = self.seeds[reduced.suffixes[block]]
        return reduced

    def _seeds_in(self, order: SortedSuffixes) -> np.ndarray:
        seeds = AppendBuffer(self.space, self.index_type)
        for block in self.space.blocks(len(order.suffixes)):
            seeds.extend(self._only_seeds(order.suffixes[block]))
        return seeds.items

    def _name_stretches(self, substring_order: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the reduced text (the rank of each LMS substring) and the number of distinct ranks."""
        workspace, num_seeds = self.space, len(self.seeds)
        # LMS positions are never adjacent, so position // 2 is a unique key.
        seed_indices = workspace.zeros(
            len(self.buckets) // 2 + 1, np.min_scalar_type(num_seeds)
        )
        for block in workspace.blocks(num_seeds):
            seed_indices[self.seeds[block] // 2] = np.arange(block.start, block.stop)
        reduced_text = workspace.zeros(num_seeds, self.index_type)
        last_rank = 0
        for block in workspace.blocks(num_seeds - 1):
            neighbours = seed_indices[
                substring_order[block.start : block.stop + 1] // 2
            ].astype(np.int64)
            ranks = last_rank + np.cumsum(
                ~self._same_stretches(neighbours[:-1], neighbours[1:])
            )
            reduced_text[neighbours[1:]], last_rank = ranks, int(ranks[-1])
        return reduced_text, min(last_rank + 1, num_seeds)

    def _same_stretches(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of LMS substrings by seed index, including the next LMS symbol. The last one never matches."""
        is_equal = np.maximum(left, right) < len(self.seeds) - 1
        left_pos = self.seeds[left]
        right_pos = self.seeds[right]
        lengths = self.seeds[left + is_equal] - left_pos
        is_equal &= lengths == self.seeds[right + is_equal] - right_pos
        pending, offset = np.flatnonzero(is_equal), 0
        while len(pending):
            is_equal[pending] = matches = (
                self.buckets[left_pos[pending] + offset]
                == self.buckets[right_pos[pending] + offset]
            )
            pending = pending[matches & (lengths[pending] > offset)]
            offset = offset + 1
        return is_equal

    def _induce(self, seeds: SortedSuffixes, measure: bool) -> SortedSuffixes:
        """Induce the L-type suffixes from the LMS suffixes, then the S-type suffixes from the L-type ones."""
        bucket_sizes = self._count(
            self.buckets[block] for block in self.space.blocks(len(self.buckets))
        )
        forward_sizes = self._count(
            self.buckets[self.seeds[block]]
            for block in self.space.blocks(len(self.seeds))
        )
        forward_sizes[::2] = bucket_sizes[::2]
        l_type = self._sweep(seeds, forward_sizes, falling=False, measure=measure)
        return self._sweep(
            l_type.reversed(), bucket_sizes[::-1], falling=True, measure=measure
        ).reversed()

    def _count(self, bucket_blocks) -> np.ndarray:
        counts = self.space.zeros(self.bucket_count, np.int64)
        for buckets in bucket_blocks:
            np.add.at(counts, buckets, 1)
        return counts

    def _sweep(
        self,
        source: SortedSuffixes,
        capacities: np.ndarray,
        falling: bool,
        measure: bool,
    ) -> SortedSuffixes:
        """Run one induction pass. In either direction, source suffixes have odd priorities and induced ones even."""

        def select_by_parity(
            suffixes: np.ndarray, parity: int
        ) -> tuple[np.ndarray, np.ndarray]:
            buckets = self.buckets[suffixes]
            priorities = self.bucket_count - 1 - buckets if falling else buckets
            indices = np.flatnonzero((priorities & 1 == parity) & (suffixes >= 0))
            indices = indices[np.argsort(priorities[indices], kind="stable")]
            return indices, priorities[indices]

        queue = SuffixQueue(
            self.space, capacities, self.index_type, self.prefixes.dtype
        )
        if not falling and len(self.buckets):
            # The empty suffix sorts first and induces the last suffix of the text.
            queue.push(
                self.buckets[-1:],
                np.array([len(self.buckets) - 1]),
                self.prefixes.unknown,
            )
        for block in self.space.blocks(len(source.suffixes)):
            indices, priorities = select_by_parity(source.suffixes[block], parity=1)
            lcp = np.where(
                change_mask(priorities),
                self.prefixes.unknown,
                source.common[block][indices],
            )
            queue.push(priorities, source.suffixes[block][indices], lcp)
        for popped in queue.pops():
            predecessors = queue.suffixes[popped] - 1
            indices, priorities = select_by_parity(predecessors, parity=0)
            induced = predecessors[indices]
            lcp = (
                self._carried(
                    self._completed(queue, popped), indices, priorities, induced
                )
                if measure
                else 0
            )
            queue.push(priorities, induced, lcp)
        queue.common[0] = 0
        return SortedSuffixes(queue.suffixes, queue.common)

    def _completed(self, queue: SuffixQueue, popped: slice) -> np.ndarray:
        """Return the LCP values of the popped entries, resolving unknown ones in place."""
        slots = popped.start + np.flatnonzero(
            queue.common[popped] == self.prefixes.unknown
        )
        previous = queue.suffixes[np.maximum(slots - 1, 0)]
        queue.common[slots] = self.prefixes.measured(
            self._bytes_at(previous), self._bytes_at(queue.suffixes[slots])
        )
        return queue.common[popped]

    def _carried(
        self,
        popped_lcp: np.ndarray,
        indices: np.ndarray,
        priorities: np.ndarray,
        induced: np.ndarray,
    ):
        """Derive the LCP values of induced suffixes from `popped_lcp`. `indices` locates the entries that induced them."""
        lcp = np.full(len(indices), self.prefixes.unknown, self.prefixes.dtype)
        same_bucket = np.flatnonzero(priorities[1:] == priorities[:-1])
        if len(same_bucket):
            min_lcp = np.minimum.reduceat(
                np.append(popped_lcp, popped_lcp[:1]), indices + 1
            )[same_bucket]
            symbol_width = self._bytes_at(induced[same_bucket] + 1) - self._bytes_at(
                induced[same_bucket]
            )
            lcp[same_bucket + 1] = np.minimum(
                symbol_width + min_lcp, self.prefixes.depth
            )
        return lcp
