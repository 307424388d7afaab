"""Arrays and queues that spill to a task's local disk when they exceed a memory budget.

Spill files are anonymous and are cleaned up with the task, like Spark's own sort spills.
"""

import struct
import tempfile
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.typing import DTypeLike

_NO_EXTENT = -1


@dataclass(frozen=True)
class Workspace:
    """A memory budget of about ``memory_bytes`` for the arrays, queues and chunks of one sort."""

    memory_bytes: int = 128 << 20

    @property
    def array_bytes(self) -> int:
        """The in-memory size limit for a single array or queue."""
        return self.memory_bytes // 8

    @property
    def chunk(self) -> int:
        """The number of items processed per chunk."""
        return min(max(self.memory_bytes // 1024, 4), 1 << 20)

    def chunks(self, count: int) -> list[slice]:
        """Return slices that split ``count`` items into chunks."""
        return [
            slice(start, min(start + self.chunk, count))
            for start in range(0, count, self.chunk)
        ]

    def zeros(self, count: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds ``array_bytes``."""
        if count * np.dtype(dtype).itemsize <= self.array_bytes:
            return np.zeros(count, dtype)
        with tempfile.TemporaryFile() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=count))

    def gather(self, arrays: Iterable[np.ndarray], dtype: DTypeLike) -> np.ndarray:
        """Concatenate arrays into one, memory-mapped if it exceeds ``array_bytes``."""
        spool = Spool(self, dtype)
        for array in arrays:
            spool.append(array)
        return spool.finish()


class Spool:
    """An append-only array of unknown length that spills to disk when it grows too large."""

    def __init__(self, workspace: Workspace, dtype: DTypeLike) -> None:
        self._dtype = dtype
        self._limit = workspace.array_bytes
        self._file = tempfile.SpooledTemporaryFile(self._limit)

    def append(self, items: np.ndarray) -> None:
        self._file.write(items.astype(self._dtype, copy=False).tobytes())

    def finish(self) -> np.ndarray:
        """Close the spool and return all appended items as a read-only array."""
        with self._file as file:
            size = file.tell()
            file.seek(0)
            if size <= self._limit:
                return np.frombuffer(file.read(), self._dtype)
            return np.asarray(np.memmap(file, self._dtype, "r"))


class BucketQueue:
    """A disk-backed monotone priority queue of 64-bit items.

    Bucket ``b`` holds keys in the range ``[bounds[b], bounds[b + 1])``. Buckets are drained in
    ascending order, each in FIFO order. While draining, items may be pushed to the current
    bucket or a later one.

    On disk a bucket is a linked list of extents, each with a header holding the next extent's
    offset and its own size, so spilled data needs only two in-memory offsets per bucket.
    """

    def __init__(self, bounds: np.ndarray, workspace: Workspace) -> None:
        self._bounds, self._workspace = bounds, workspace
        self._first_extent, self._last_extent = (
            [_NO_EXTENT] * len(bounds) for _ in range(2)
        )
        self._in_memory: list[deque[np.ndarray]] = [deque() for _ in bounds[1:]]
        self._held_bytes = 0
        self._file = None

    def close(self) -> None:
        if self._file:
            self._file.close()

    def push(self, keys: np.ndarray, items: np.ndarray) -> None:
        """Enqueue items. ``keys`` must be sorted in ascending order."""
        offsets = np.searchsorted(keys, self._bounds)
        nonempty_buckets = np.flatnonzero(np.diff(offsets)).tolist()
        offsets = offsets.tolist()
        for bucket in nonempty_buckets:
            self._in_memory[bucket].append(
                items[offsets[bucket] : offsets[bucket + 1]].copy()
            )
        self._held_bytes += items.nbytes
        if self._held_bytes > self._workspace.array_bytes:
            self._spill()

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield (bucket index, items). A bucket that fits in one chunk is never split."""
        for bucket in range(len(self._in_memory)):
            while self._has_items(bucket):
                parts, count = [], 0
                while self._has_items(bucket) and count < self._workspace.chunk:
                    parts.append(self._pop(bucket))
                    count += len(parts[-1])
                yield bucket, np.concatenate(parts)

    def _has_items(self, bucket: int) -> bool:
        return self._first_extent[bucket] != _NO_EXTENT or bool(self._in_memory[bucket])

    def _pop(self, bucket: int) -> np.ndarray:
        """Pop up to one chunk of the bucket's oldest items."""
        if self._first_extent[bucket] != _NO_EXTENT:
            self._file.seek(self._first_extent[bucket])
            self._first_extent[bucket], size = struct.unpack("qq", self._file.read(16))
            return np.frombuffer(self._file.read(size), np.int64)
        items = self._in_memory[bucket].popleft()
        chunk_size = self._workspace.chunk
        if len(items) > chunk_size:
            self._in_memory[bucket].appendleft(items[chunk_size:])
        self._held_bytes -= items[:chunk_size].nbytes
        return items[:chunk_size]

    def _spill(self) -> None:
        self._file = self._file or tempfile.TemporaryFile()
        for bucket, parts in enumerate(self._in_memory):
            if parts:
                items = np.concatenate(parts)
                parts.clear()
                for chunk_slice in self._workspace.chunks(len(items)):
                    self._add_extent(bucket, items[chunk_slice])
        self._held_bytes = 0

    def _add_extent(self, bucket: int, items: np.ndarray) -> None:
        offset = self._file.seek(0, 2)
        self._file.write(struct.pack("qq", _NO_EXTENT, items.nbytes) + items.tobytes())
        if self._first_extent[bucket] == _NO_EXTENT:
            self._first_extent[bucket] = offset
        else:
            self._file.seek(self._last_extent[bucket])
            self._file.write(struct.pack("q", offset))
        self._last_extent[bucket] = offset
