"""Tests for suffix array construction and substring deduplication, against brute force."""

import os
import random
import tracemalloc
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliotally.llm.anchors import ByteWindows
from heliotally.llm.repeats import RepeatSearchConfig, remove_repeats
from heliotally.llm.spill import BucketQueue, Workspace
from heliotally.llm.suffix_array import descending_suffixes, with_previous
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sorted_tuples,
    generate_text,
)


@settings(max_examples=60, deadline=None)
@given(
    st.one_of(st.binary(max_size=60), st.text("ab", max_size=60).map(str.encode)),
    st.integers(1, 5),
    st.sampled_from([1, 7, 1000]),
    st.sampled_from([256, 16 << 10, 1 << 27]),
)
def test_suffix_order_and_lcp_match_naive_sort(pattern, copies, max_lcp, memory_bytes):
    text = pattern * copies
    chunks = list(
        descending_suffixes(
            np.frombuffer(text, np.uint8), 256, max_lcp, Workspace(memory_bytes)
        )
    )
    order = sorted(range(len(text)), key=lambda pos: text[pos:], reverse=True)
    lcp = [
        len(os.path.commonprefix([text[a : a + max_lcp], text[b:]]))
        for a, b in pairwise(order)
    ]
    assert [pos for chunk in chunks for pos in chunk.positions] == order
    assert [length for chunk in chunks for length in chunk.common][1:] == lcp


def test_shard_sort_peak_memory_is_below_half_the_suffix_array_size():
    text = (generate_text(1, 100_000) * 2).encode()
    num_suffixes = 0
    tracemalloc.start()
    stream = descending_suffixes(
        np.frombuffer(text, np.uint8), 256, 99, Workspace(4 << 20)
    )
    for (positions, lcp), prev_positions in with_previous(stream):
        num_suffixes += len(positions)
        lower, upper = (
            text[pos : pos + 99] for pos in (positions[-1], prev_positions[-1])
        )
        assert lower <= upper and lcp[-1] == len(os.path.commonprefix([lower, upper]))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert num_suffixes == len(text)
    assert peak_bytes < 4 << 20 < 8 * len(text) / 2


def test_bucket_queue_preserves_fifo_order_across_spills():
    queue = BucketQueue(np.array([0, 1, 5]), Workspace(memory_bytes=256))
    for item in range(0, 40, 2):
        queue.push(np.array([0, 3]), np.array([item, item + 1]))
    popped = [(bucket, item) for bucket, items in queue.drain() for item in items]
    queue.close()
    assert popped == sorted((item % 2, item) for item in range(40))


@pytest.mark.parametrize("length", [1, 2, 13, 200])
def test_windows_are_covered_exactly_once_and_equal_windows_share_anchor(length):
    texts = [
        generate_text(1, 7000).encode(),
        b"",
        b"ab" * 150,
        b"x",
        generate_text(1, 7000).encode()[77:],
    ]
    anchor_by_window, windows = {}, []
    for row, start, end, _, anchor in zip(*ByteWindows(length).pieces(pa.array(texts))):
        for pos in range(start, end - length + 1):
            windows.append((row, pos))
            assert (
                anchor_by_window.setdefault(texts[row][pos : pos + length], anchor)
                == anchor
            )
    assert windows == [
        (r, pos) for r, t in enumerate(texts) for pos in range(len(t) - length + 1)
    ]


def brute_force_remove_repeats(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[pos : pos + min_bytes] for t in texts for pos in range(len(t) - min_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - min_bytes + 1):
            if counts[text[pos : pos + min_bytes]] > 1:
                repeat_mask[pos : pos + min_bytes] = True
        runs = (
            list(run)
            for is_repeat, run in groupby(range(len(text)), repeat_mask.item)
            if is_repeat
        )
        retained_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        yield doc_id, retained_bytes, [(run[0], run[-1] + 1) for run in runs]


def check(spark, rows, config):
    result_rows = remove_repeats(documents(spark, rows), config).collect()
    actual = (
        (row.doc_id, bytes(row.kept), [*map(tuple, row.removed)]) for row in result_rows
    )
    assert sorted_tuples(actual) == sorted_tuples(
        brute_force_remove_repeats(rows, config.min_bytes)
    )


def test_remove_repeats_matches_brute_force_on_duplicates_overlaps_and_edge_cases(
    spark,
):
    passage = generate_text("passage", 90, "bb")
    original = generate_text("original", 400)
    texts = [
        original,
        original[:900] + "#" + original[901:],
        f"{generate_text(1, 50)} {passage} {generate_text(2, 50)} {passage}",
        f"<{generate_text(3, 60)[:200]}>",
        f"({generate_text(3, 60)[:200]})",
        f"<{generate_text(4, 60)[:199]}>",
        f"({generate_text(4, 60)[:199]})",
        "z" * 200,
        "y" * 201,
        "on and " * 5000,
        generate_text(5, 60)[:150],
        generate_text(5, 60)[150:300],
        generate_text(5, 60),
    ]
    check(
        spark,
        [*enumerate(texts), *EDGE_CASE_DOCUMENTS],
        RepeatSearchConfig(memory_bytes=1 << 20),
    )


def test_splitting_skewed_anchors_preserves_matches(spark):
    rng = random.Random(0)

    def generate_noise():
        return "".join(rng.choices("abc", k=rng.randint(0, 14)))

    rows = [
        (n, f"{generate_noise()}a very common line{generate_noise()}")
        for n in range(300)
    ]
    check(spark, rows, RepeatSearchConfig(min_bytes=23, max_anchor_pieces=5))


def test_removed_spans_can_expand_to_utf8_character_boundaries(spark):
    passage = generate_text(1, 60)
    docs_df = documents(spark, [(1, f"aä{passage}éb"), (2, f"cФ{passage}èd")])
    actual = remove_repeats(docs_df, whole_characters=True).orderBy("doc_id").collect()
    assert [bytes(row.kept) for row in actual] == [b"ab", b"cd"]


def test_empty_table(spark):
    check(spark, [], RepeatSearchConfig())
