"""Arrays and a priority queue that spill to disk when they are too large for a task's memory."""

from collections.abc import Iterator
from dataclasses import dataclass
from tempfile import TemporaryFile

import numpy as np
from numpy.typing import DTypeLike

from shelfwise.llm.arrays import change_mask


@dataclass(frozen=True)
class Workspace:
    """Array allocator that spills arrays larger than `resident_bytes` to memory-mapped files in `folder`.

    Arrays are read `block` items at a time. The files are anonymous, so they are cleaned up when their
    arrays are freed or the task is lost.
    """

    folder: str | None
    resident_bytes: int = 64 * 2**20
    block: int = 2**16

    def zeros(self, length: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array."""
        if length * np.dtype(dtype).itemsize <= self.resident_bytes:
            return np.zeros(length, dtype)
        if self.folder is None:
            raise RuntimeError(
                "A shard has outgrown memory. Give a `spill_dir` that the executors have mounted."
            )
        with TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def blocks(self, length: int) -> Iterator[slice]:
        """Return consecutive slices of up to `block` items covering an array of this length."""
        return (
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        )


class AppendBuffer:
    """A growable, append-only array."""

    def __init__(self, workspace: Workspace, dtype: DTypeLike):
        self._space = workspace
        self._store = workspace.zeros(0, dtype)
        self.items = self._store

    def extend(self, values: np.ndarray) -> None:
        """Append values, growing the backing array if needed."""
        old_size = len(self.items)
        new_size = len(self.items) + len(values)
        if new_size > len(self._store):
            self._store = self._space.zeros(new_size + new_size // 2, self._store.dtype)
            self._store[:old_size] = self.items
        self._store[old_size:new_size] = values
        self.items = self._store[:new_size]


class SuffixQueue:
    """A monotone priority queue of (suffix, longest common prefix) tuples, FIFO within each priority.

    The number of tuples per priority is known in advance, so each priority has a contiguous bucket in
    the backing arrays. Pushes append to their buckets, and pops scan all buckets once, sequentially.
    """

    def __init__(
        self,
        workspace: Workspace,
        capacities: np.ndarray,
        suffix_dtype: DTypeLike,
        lcp_dtype: DTypeLike,
    ):
        self._block = workspace.block
        self._tails = workspace.zeros(len(capacities) + 1, np.int64)
        np.cumsum(capacities, out=self._tails[1:])
        self.suffixes = workspace.zeros(self._tails[-1], suffix_dtype)
        self.suffixes[:] = -1
        self.common = workspace.zeros(self._tails[-1] + 1, lcp_dtype)

    def push(
        self, priorities: np.ndarray, suffixes: np.ndarray, lcp: np.ndarray | int
    ) -> None:
        """Enqueue tuples, which must be sorted by priority."""
        run_starts = np.flatnonzero(change_mask(priorities))
        counts = (
            np.append(run_starts[1:], len(priorities))[: len(run_starts)] - run_starts
        )
        slots = np.repeat(
            self._tails[priorities[run_starts]] - run_starts, counts
        ) + np.arange(len(priorities))
        self._tails[priorities[run_starts]] += counts
        self.suffixes[slots], self.common[slots] = suffixes, lcp

    def pops(self) -> Iterator[slice]:
        """Dequeue in batches, yielding slices of tuples that no later push can precede."""
        start, lookahead = 0, self._block
        while start < len(self.suffixes):
            is_unfilled = self.suffixes[start : start + lookahead] < 0
            count = int(is_unfilled.argmax()) or len(is_unfilled)
            yield slice(start, start + count)
            start = start + count
            lookahead = min(4 * count + 256, self._block)
