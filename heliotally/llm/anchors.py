"""Split texts into segments so that identical byte windows can be routed to the same shard.

A window's *anchor* is its minimizer: the short substring with the smallest hash. It depends only
on the window's content. Consecutive windows with the same anchor form a *segment*. Every window
of a text belongs to exactly one segment.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from heliotally.llm.arrays import flatten_bytes, run_start_mask

_HASH_MULTIPLIERS = np.random.PCG64(1).random_raw(256 + 16) | 1
_BYTE_HASHES = _HASH_MULTIPLIERS[:256]
_FACTORS = _HASH_MULTIPLIERS[256:]
_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)


class Segments(NamedTuple):
    """Parallel arrays of each segment's source row, byte range, anchor offset and anchor hash."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchor_starts: np.ndarray
    anchors: np.ndarray


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of ``length`` bytes over texts."""

    length: int

    @property
    def anchor_length(self) -> int:
        """A power of two near a third of the window: long enough to be rare in unrelated texts."""
        return 1 << max(self.length // 3, 1).bit_length() - 1

    @property
    def anchor_places(self) -> int:
        """The number of possible anchor start offsets within a window."""
        return self.length - self.anchor_length + 1

    def pieces(self, texts: pa.Array) -> Segments:
        """Split binary texts into ordered segments. Texts shorter than a window produce none."""
        data, offsets = flatten_bytes(texts)
        window_count = len(data) - self.length + 1
        change_batches = [np.empty((3, 0), np.int64)]
        for start in range(0, window_count, _WINDOW_BATCH_SIZE):
            change_batches.append(self._anchor_changes(data, start))
        changes = np.concatenate(change_batches, axis=1)
        first_windows, anchor_starts, anchors = changes[:, run_start_mask(changes[1])]
        last_windows = np.append(first_windows, window_count)[1:] - 1

        rows = np.searchsorted(offsets, anchor_starts, "right") - 1
        text_starts = offsets[rows]
        starts = np.maximum(first_windows, text_starts) - text_starts
        ends = np.minimum(last_windows + self.length, offsets[rows + 1]) - text_starts
        has_full_window = ends - starts >= self.length
        columns = rows, starts, ends, anchor_starts - text_starts, anchors
        return Segments(*(column[has_full_window] for column in columns))

    def _anchor_changes(self, data: np.ndarray, start: int) -> np.ndarray:
        """Return the window offset, anchor offset and hash for each anchor change in one batch."""
        hashes = _BYTE_HASHES.take(
            data[start : start + _WINDOW_BATCH_SIZE + self.length - 1]
        )
        for power in range(self.anchor_length.bit_length() - 1):
            hashes = hashes[: -(1 << power)] * _FACTORS[power] + hashes[1 << power :]
        # Pack the position into the low bits so that ties resolve to the leftmost hash.
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < self.anchor_places:
            step = min(width, self.anchor_places - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        changes = np.flatnonzero(run_start_mask(minima))
        positions = (minima[changes] & _POSITION_MASK).astype(np.int64)
        return np.stack(
            [start + changes, start + positions, hashes[positions].view(np.int64)]
        )
