"""External-memory induced sorting (SA-IS) of a shard's suffixes, with longest common prefixes (LCP).

A suffix is *L-type* if the next one is smaller, and *S-type* otherwise. An *LMS* suffix (stored in
``valleys``) is an S-type suffix preceded by an L-type one. Once the LMS suffixes are sorted, an
ascending pass induces the order of the L-type suffixes and a descending pass that of the S-type
ones. LMS suffixes are sorted by naming the LMS substrings and recursively sorting the suffixes of
the reduced string (Nong, Zhang and Chan 2009).

Each pass pops (position, LCP) tuples from a disk-backed priority queue and pushes the tuples of
their predecessors (Bingmann, Fischer and Osipov 2013), one bucket at a time. The text and the
other arrays of a recursion level are memory-mapped when they are large.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import chain
from typing import NamedTuple

import numpy as np

from heliotally.llm.arrays import run_start_mask
from heliotally.llm.spill import BucketQueue, Workspace

_LCP_BITS = 16
_INDEX_BITS = 22
MAX_LCP = (1 << _LCP_BITS) - 2


class Suffixes(NamedTuple):
    """A chunk of sorted suffixes. ``common`` holds each suffix's LCP with the previous one."""

    positions: np.ndarray
    common: np.ndarray

    def take(self, selection: np.ndarray) -> "Suffixes":
        return Suffixes(self.positions[selection], self.common[selection])

    def packed(self) -> np.ndarray:
        return self.positions << _LCP_BITS | self.common


def _unpack_suffixes(items: np.ndarray) -> Suffixes:
    return Suffixes(items >> _LCP_BITS, items.astype(np.uint16))


def _suffixes_with_zero_lcp(positions: np.ndarray) -> Suffixes:
    return Suffixes(positions, np.zeros(len(positions), np.uint16))


def descending_suffixes(
    symbols: np.ndarray, alphabet_size: int, cap: int, workspace: Workspace
) -> Iterator[Suffixes]:
    """Stream the suffix array in descending order, with LCP values capped at ``cap`` symbols.

    Symbols are integers below ``alphabet_size``. The sort order is exact regardless of ``cap``.
    """
    if not 0 <= cap <= MAX_LCP:
        raise ValueError(f"common prefixes can be counted up to {MAX_LCP} symbols")
    if len(symbols):
        level = _RecursionLevel(symbols, alphabet_size, workspace)
        yield from level.induce(level.sorted_valleys(cap), cap)


def with_previous(stream: Iterable[Suffixes]) -> Iterator[tuple[Suffixes, np.ndarray]]:
    """Yield each chunk with its positions lagged by one. The very first suffix is paired with itself."""
    last = None
    for chunk in stream:
        if len(chunk.positions):
            first = chunk.positions[:1] if last is None else last
            yield chunk, np.concatenate([first, chunk.positions[:-1]])
            last = chunk.positions[-1:]


def _reverse_stream(
    stream: Iterable[Suffixes], workspace: Workspace
) -> Iterator[Suffixes]:
    """Yield the suffixes in reverse order, realigning their LCP values."""
    items = workspace.gather((chunk.packed() for chunk in stream), np.int64)
    carried_lcp = np.zeros(1, np.uint16)
    for part in reversed(workspace.chunks(len(items))):
        positions, lcp = _unpack_suffixes(items[part][::-1])
        yield Suffixes(positions, np.concatenate([carried_lcp, lcp[:-1]]))
        carried_lcp = lcp[-1:]


def _stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one chunk's sorted keys and their original indices. Much faster than a stable argsort."""
    packed = np.sort(keys.astype(np.int64) << _INDEX_BITS | np.arange(len(keys)))
    return packed >> _INDEX_BITS, packed & ((1 << _INDEX_BITS) - 1)


class _LcpInducer:
    """Derives the LCP values of induced suffixes from those of the suffixes scanned so far.

    Two suffixes pushed consecutively under the same key share their first symbol, so their LCP
    is one plus the minimum LCP over the range between their two successors.
    """

    def __init__(self, cap: int) -> None:
        self._cap = cap
        # The minimum LCP scanned since each key's last push. Keys with a minimum of 0 are omitted.
        self._keys = np.empty(0, np.int64)
        self._least = np.empty(0, np.uint16)

    def advance(
        self, scanned_lcp: np.ndarray, source_indices: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Return LCPs for the predecessors of the suffixes at ``source_indices``, sorted by key."""
        first = np.flatnonzero(run_start_mask(keys))
        last = np.append(first, len(keys))[1:] - 1
        starts = np.roll(source_indices, 1) + 1
        starts[first] = 0
        sparse_table = self._minimum_table(scanned_lcp)
        lcp = self._minimum(sparse_table, starts, source_indices)
        _, old_indices, new_indices = np.intersect1d(
            self._keys, keys[first], True, return_indices=True
        )
        carried_min = np.zeros(len(first), np.uint16)
        carried_min[new_indices] = self._least[old_indices]
        lcp[first] = np.minimum(lcp[first], carried_min)

        self._least[old_indices] = 0
        min_since_push = self._minimum(
            sparse_table, source_indices[last] + 1, len(scanned_lcp)
        )
        min_lcp = np.concatenate(
            [np.minimum(self._least, scanned_lcp.min()), min_since_push]
        )
        self._keys = np.concatenate([self._keys, keys[first]])[min_lcp > 0]
        self._least = min_lcp[min_lcp > 0]
        return np.minimum(lcp + 1, self._cap)

    def _minimum_table(self, values: np.ndarray) -> np.ndarray:
        """Build a sparse table for range minimum queries. Row ``r`` covers ranges of length ``2**r``."""
        size = len(values) + 1
        table = np.full((size.bit_length(), size), self._cap, np.uint16)
        table[0, :-1] = values
        for row in range(len(table) - 1):
            step = 1 << row
            np.minimum(
                table[row, :-step], table[row, step:], out=table[row + 1, :-step]
            )
        return table

    @staticmethod
    def _minimum(
        table: np.ndarray, first: np.ndarray, last: np.ndarray | int
    ) -> np.ndarray:
        row = np.frexp((last - first + 1).astype(np.float32))[1].astype(np.int64) - 1
        row_offset = row * table.shape[1]
        return np.minimum(
            table.take(row_offset + first),
            table.take(row_offset + last + 1 - (1 << row)),
        )


class _RecursionLevel:
    """The text at one recursion level. A position's *code* is twice its symbol, plus one if S-type."""

    def __init__(
        self, symbols: np.ndarray, alphabet_size: int, workspace: Workspace
    ) -> None:
        self.workspace = workspace
        self.size = len(symbols)
        self.top_code = 2 * alphabet_size - 1
        self.codes = self._classify(symbols)
        self.bounds = self._bucket_bounds()
        self.valleys = workspace.gather(self._find_valleys(), np.int64)

    def _classify(self, symbols: np.ndarray) -> np.ndarray:
        codes = self.workspace.zeros(self.size, np.min_scalar_type(-self.top_code - 1))
        next_code = -2
        for part in reversed(self.workspace.chunks(self.size)):
            chunk_symbols = symbols[part].astype(codes.dtype)
            # A run of equal symbols takes its type from the first nonzero difference after it.
            diffs = np.append(
                np.diff(chunk_symbols, append=next_code >> 1),
                1 if next_code & 1 else -1,
            )
            run_ends = np.flatnonzero(diffs)
            is_s_type = np.repeat(diffs[run_ends] > 0, np.diff(run_ends, prepend=-1))
            codes[part] = 2 * chunk_symbols + is_s_type[:-1]
            next_code = int(codes[part.start])
        return codes

    def _bucket_bounds(self) -> np.ndarray:
        """Give each frequent code its own bucket, and group rare ones into buckets of at most one chunk."""
        counts = self.workspace.zeros(self.top_code + 1, np.int64)
        for part in self.workspace.chunks(self.size):
            np.add.at(counts, self.codes[part], 1)
        target_size = min(max(self.size // 48, 4096), self.workspace.chunk // 2)
        bounds, total = [np.array([0, len(counts)])], 0
        for part in self.workspace.chunks(len(counts)):
            running_total = total + np.cumsum(counts[part])
            ends_bucket = (
                running_total // target_size
                != (running_total - counts[part]) // target_size
            )
            bounds.append(part.start + np.flatnonzero(ends_bucket) + 1)
            bounds.append(part.start + np.flatnonzero(counts[part] >= target_size))
            total = running_total[-1]
        return np.unique(np.concatenate(bounds))

    def _find_valleys(self) -> Iterator[np.ndarray]:
        for part in self.workspace.chunks(self.size - 1):
            is_s_type = self.codes[part.start : part.stop + 1] & 1
            yield part.start + 1 + np.flatnonzero(is_s_type[1:] > is_s_type[:-1])

    def compare(
        self, left: np.ndarray, right: np.ndarray, cap: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP of each pair of suffixes, up to ``cap``, by comparing the text directly."""
        lcp = np.minimum(self.size - np.maximum(left, right), cap)
        pending, num_compared = np.flatnonzero(lcp > 0), 0
        while len(pending):
            # Few pairs remain as the prefixes get longer, so each iteration can compare more symbols.
            offsets = num_compared + np.arange(
                max(1, min(2 * num_compared + 8, 4096 // len(pending)))
            )
            left_codes = self.codes.take(left[pending, None] + offsets, mode="clip")
            right_codes = self.codes.take(right[pending, None] + offsets, mode="clip")
            is_mismatch = (left_codes ^ right_codes) > 1
            mismatch_rows = np.flatnonzero(is_mismatch.any(axis=1))
            pairs = pending[mismatch_rows]
            lcp[pairs] = np.minimum(
                lcp[pairs], num_compared + is_mismatch[mismatch_rows].argmax(axis=1)
            )
            num_compared += len(offsets)
            pending = pending[lcp[pending] > num_compared]
        return lcp

    def induce(self, lms_suffixes: Iterable[Suffixes], cap: int) -> Iterator[Suffixes]:
        """Induce all suffixes in descending order from the LMS suffixes in ascending order."""
        last_suffix = _suffixes_with_zero_lcp(np.array([self.size - 1]))
        scanned = _InductionPass(self, cap, ascending=True).run(
            chain([last_suffix], lms_suffixes)
        )
        l_suffixes = (
            chunk.take(self.codes[chunk.positions] & 1 == 0) for chunk in scanned
        )
        return _InductionPass(self, cap, ascending=False).run(
            _reverse_stream(l_suffixes, self.workspace)
        )

    def sorted_valleys(self, cap: int) -> Iterator[Suffixes]:
        """Return the LMS suffixes in ascending order."""
        names, num_names = self._name_stretches()
        if num_names < len(names):
            reduced_suffixes = descending_suffixes(
                names, num_names, cap, self.workspace
            )
        else:
            positions = self.workspace.zeros(num_names, np.int64)
            for part in self.workspace.chunks(num_names):
                positions[num_names - 1 - names[part]] = np.arange(
                    part.start, part.stop
                )
            reduced_suffixes = (
                _suffixes_with_zero_lcp(positions[part])
                for part in self.workspace.chunks(num_names)
            )
        return _reverse_stream(self._expand(reduced_suffixes, cap), self.workspace)

    def _name_stretches(self) -> tuple[np.ndarray, int]:
        """Return the dense rank (name) of each LMS substring and the number of distinct names."""
        last_index = len(self.valleys) - 1
        names = self.workspace.zeros(last_index + 1, np.min_scalar_type(-self.size))
        num_names = 0
        for (indices, _), previous in with_previous(self._stretches_descending()):
            starts = self.valleys[indices]
            previous_starts = self.valleys[previous]
            lengths = self.valleys.take(indices + 1, mode="clip") - starts + 1
            previous_lengths = (
                self.valleys.take(previous + 1, mode="clip") - previous_starts + 1
            )
            # The last LMS substring extends to the end of the text. Only it has a length of 1 here.
            may_be_equal = (lengths == previous_lengths) & (indices != previous)
            is_new = (
                self.compare(starts, previous_starts, lengths * may_be_equal) < lengths
            )
            names[indices] = num_names + np.cumsum(is_new)
            num_names += int(is_new.sum())
        for part in self.workspace.chunks(len(names)):
            names[part] = num_names - names[part]
        return names, num_names

    def _stretches_descending(self) -> Iterator[Suffixes]:
        """Yield indices into ``valleys`` in descending LMS substring order. Seeds need not be sorted."""
        parts = self.workspace.chunks(len(self.valleys))
        lms_ordinals = self.workspace.zeros(
            self.size, np.min_scalar_type(len(self.valleys))
        )
        for part in parts:
            lms_ordinals[self.valleys[part]] = np.arange(part.start, part.stop) + 1
        for chunk in self.induce(
            (_suffixes_with_zero_lcp(self.valleys[part]) for part in parts), cap=0
        ):
            ordinals = lms_ordinals[chunk.positions]
            yield _suffixes_with_zero_lcp(ordinals[ordinals > 0].astype(np.int64) - 1)

    def _expand(
        self, reduced_suffixes: Iterable[Suffixes], cap: int
    ) -> Iterator[Suffixes]:
        """Map suffixes of the reduced string to LMS suffixes, converting LCPs from names to symbols."""
        for (indices, reduced_lcp), previous in with_previous(reduced_suffixes):
            starts = self.valleys[indices]
            known_lcp = np.minimum(self.valleys[indices + reduced_lcp] - starts, cap)
            extra_lcp = self.compare(
                starts + known_lcp, self.valleys[previous] + known_lcp, cap - known_lcp
            )
            yield Suffixes(starts, (known_lcp + extra_lcp).astype(np.uint16))


class _InductionPass:
    """One induced-sorting pass over a level. Keys are codes, inverted in a descending pass, so the
    queue always pops the smallest key and the suffixes to be induced always have even keys.
    """

    def __init__(self, level: _RecursionLevel, cap: int, ascending: bool) -> None:
        self._level = level
        self._cap = cap
        self._ascending = ascending
        self._bounds = (
            level.bounds if ascending else level.top_code + 1 - level.bounds[::-1]
        )
        self._queue = BucketQueue(self._bounds, level.workspace)
        self._prefixes = _LcpInducer(cap)
        self._last_key, self._last_position = -1, 0

    def run(self, seeds: Iterable[Suffixes]) -> Iterator[Suffixes]:
        """Yield the seed suffixes merged with all the suffixes they induce."""
        with closing(self._queue) as queue:
            for chunk in seeds:
                keys, order = _stable_sort(self._keys(chunk.positions))
                queue.push(keys, chunk.packed()[order])
            for bucket, items in queue.drain():
                low, high = self._bounds[bucket : bucket + 2].tolist()
                if high - low == 1:
                    chunk, keys, needs_lcp = (
                        _unpack_suffixes(items),
                        np.array([low]),
                        False,
                    )
                    min_key = low
                else:
                    chunk, keys, needs_lcp = self._settle(items, high)
                    min_key = high
                if self._cap:
                    self._complete_prefixes(chunk, keys, needs_lcp)
                self._push_predecessors(chunk, min_key)
                yield chunk

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        codes = self._level.codes.take(positions)
        return codes if self._ascending else self._level.top_code - codes

    def _settle(
        self, items: np.ndarray, high: int
    ) -> tuple[Suffixes, np.ndarray, np.ndarray]:
        """Sort a multi-key bucket in memory, including the suffixes induced into the same bucket."""
        induced = _suffixes_with_zero_lcp(
            self._induced_below(_unpack_suffixes(items).positions, high)
        )
        merged = np.concatenate([items, induced.packed()])
        keys, order = _stable_sort(self._keys(merged >> _LCP_BITS))
        return _unpack_suffixes(merged[order]), keys, order >= len(items)

    def _induced_below(self, positions: np.ndarray, high: int) -> np.ndarray:
        """Return the chains of predecessors with keys below ``high``, ranked by pointer doubling."""

        def find_extendable(chain_ends: np.ndarray) -> np.ndarray:
            keys = self._keys(chain_ends - 1)
            return np.flatnonzero((keys & 1 == 0) & (keys < high) & (chain_ends > 0))

        roots = positions[find_extendable(positions)]
        layers = [roots]
        successors = [np.arange(len(roots))]
        layer_start = 0
        while len(extendable := find_extendable(layers[-1])):
            successors.append(layer_start + extendable)
            layer_start += len(layers[-1])
            layers.append(layers[-1][extendable] - 1)
        nodes = np.concatenate(layers)
        pointers = np.concatenate(successors)
        # Within a key, queued suffixes keep their order and sort before those induced here.
        tiebreaker = np.minimum(np.arange(len(nodes)), len(roots))
        ranks = self._keys(nodes).astype(np.int64) << _INDEX_BITS | tiebreaker
        for _ in range((len(layers) - 1).bit_length()):
            ranks = np.unique(ranks, return_inverse=True)[1]
            ranks = ranks << _INDEX_BITS | ranks[pointers]
            pointers = pointers[pointers]
        return nodes[len(roots) :][np.argsort(ranks[len(roots) :])]

    def _complete_prefixes(
        self, chunk: Suffixes, keys: np.ndarray, needs_lcp: np.ndarray | bool
    ) -> None:
        """Compute LCPs that are missing or at key boundaries. Queued LCPs are only valid within a key."""
        key_xor = keys ^ np.concatenate([[self._last_key], keys[:-1]])
        chunk.common[np.flatnonzero(key_xor > 1)] = 0
        indices = np.flatnonzero((key_xor == 1) | (needs_lcp & (key_xor == 0)))
        previous = np.where(
            indices > 0, chunk.positions[indices - 1], self._last_position
        )
        chunk.common[indices] = self._level.compare(
            chunk.positions[indices], previous, self._cap
        )
        if self._last_key < 0:
            chunk.common[0] = 0
        self._last_key, self._last_position = keys[-1], chunk.positions[-1]

    def _push_predecessors(self, chunk: Suffixes, min_key: int) -> None:
        keys = self._keys(chunk.positions - 1)
        source_indices = np.flatnonzero(
            (keys & 1 == 0) & (keys >= min_key) & (chunk.positions > 0)
        )
        keys, order = _stable_sort(keys[source_indices])
        source_indices = source_indices[order]
        lcp = (
            self._prefixes.advance(chunk.common, source_indices, keys)
            if self._cap
            else 0
        )
        self._queue.push(
            keys, Suffixes(chunk.positions[source_indices] - 1, lcp).packed()
        )
