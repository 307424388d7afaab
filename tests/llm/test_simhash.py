"""Tests for SimHash, the Gray code index and near-duplicate groups, against all-pairs search."""

import random

import numpy as np
import pytest
import xxhash

from heliotally.llm.components import connected_components
from heliotally.llm.gray_index import GrayIndex
from heliotally.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from heliotally.sources.scratch import ScratchDir
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sorted_tuples,
    generate_text,
    table,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + 4]), seed=42).intdigest()
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes, edges):
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in groups[a]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return groups


def near_duplicate_components(fingerprints, max_distance):
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return components(fingerprints, pairs)


def generate_skewed_fingerprints(count):
    """Generate chains of similar fingerprints, with a third of them in one dense cluster."""
    rng = random.Random(count)
    fingerprints = [rng.getrandbits(64) for _ in range(10)]
    for n in range(count):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            (rng.choice(fingerprints) if n % 3 else fingerprints[0]) ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize(("count", "distance"), [(0, 4), (700, 1), (700, 4), (300, 40)])
def test_gray_index_components_match_brute_force(count, distance):
    fingerprints = generate_skewed_fingerprints(count)
    indices = np.arange(len(fingerprints))
    labels = GrayIndex(fingerprints).components(
        indices + 1, np.full(len(fingerprints), len(fingerprints)), distance
    )
    actual = components(
        fingerprints.tolist(), zip(fingerprints.tolist(), fingerprints[labels].tolist())
    )
    assert actual == near_duplicate_components(fingerprints.tolist(), distance)


@pytest.mark.parametrize(
    "nearness", [SimHashConfig(page_rows=29), SimHashConfig(4, 3, 1, page_rows=7)]
)
def test_components_are_preserved_when_bucket_spans_multiple_pages(spark, nearness):
    fingerprints = generate_skewed_fingerprints(300).view(np.int64).tolist()
    with ScratchDir(spark) as scratch:
        fingerprints_df = table(spark, zip(fingerprints), "fingerprint long")
        edges = find_near_duplicate_edges(fingerprints_df, nearness, scratch).collect()
    assert components(fingerprints, edges) == near_duplicate_components(
        fingerprints, nearness.max_distance
    )


def test_connected_components_of_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 400)]
        + [(1, 0), (5, 5)]
    )
    roots = dict(connected_components(table(spark, edges, "a long, b long")).collect())
    assert components(roots, roots.items()) == components(
        [*range(61), *range(100, 400)], edges
    )
    assert len(set(roots.values())) == 2


def test_groups_and_deduplicates_edited_copies_and_edge_cases(spark):
    rows = [(100, "A b"), (101, "a\tB "), (102, "É"), (103, "é"), *EDGE_CASE_DOCUMENTS]
    for seed in range(4):
        words = generate_text(seed, 300).split()
        for edit in range(12):
            words[edit * 20] = "edited"
            rows.append((seed + 4 * (11 - edit), " ".join(words)))
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = near_duplicate_components(fingerprints, 4)

    def get_min_doc_id(target_fp):
        ids = (row[0] for row, fp in zip(rows, fingerprints) if fp in groups[target_fp])
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    docs_df = documents(spark, rows)
    result_rows = near_duplicate_groups(docs_df).collect()
    actual = (
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result_rows
    )
    assert sorted_tuples(actual) == sorted_tuples(
        (r[0], fp, get_min_doc_id(fp)) for r, fp in zip(rows, fingerprints)
    )
    assert max(map(len, groups.values())) > 2

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = ([get_min_doc_id(min(group))] for group in set(groups.values()))
    assert sorted_tuples(deduplicated_df.select("doc_id").collect()) == sorted_tuples(
        expected_ids
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
