"""Tests for document statistics, gradient-boosted trees and quality filtering."""

import numpy as np
from pyspark.sql import functions as F

from heliotally.llm import queries
from heliotally.llm.boosting import fit_forest
from heliotally.llm.quality import fit_quality_model, evaluate_quality
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text, table

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id long, quality int"


def test_trees_learn_feature_interaction_and_generalize():
    features = np.random.default_rng(0).random((4000, 3))
    labels = (features[:, 0] > 0.4) ^ (features[:, 1] > 0.7)
    forest = fit_forest(features[:3000], labels[:3000].astype(float), [0, 0, 0])
    assert np.mean((forest.probability(features[3000:]) > 0.5) == labels[3000:]) > 0.97


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(1)
    features = rng.random((3000, 3))
    signal = features[:, 0] - features[:, 1] + np.sin(20 * features).sum(axis=1) / 4
    unconstrained, constrained = (
        fit_forest(features, 1.0 * (signal > 0), d) for d in ([0, 0, 0], [1, -1, 0])
    )

    def compute_deltas(forest, feature_idx):
        grid = np.repeat(features[:50], 100, axis=0)
        grid[:, feature_idx] = np.tile(np.linspace(0, 1, 100), 50)
        return np.diff(forest.probability(grid).reshape(50, 100))

    assert (
        compute_deltas(unconstrained, 0).min() < -0.01
        and compute_deltas(constrained, 2).min() < -0.01
    )
    assert (
        compute_deltas(constrained, 0).min() >= -1e-12
        and compute_deltas(constrained, 0).max() > 0.01
    )
    assert compute_deltas(constrained, 1).max() <= 1e-12


def test_document_statistics_and_base_rule_fallback_without_labels(spark):
    filler = " ".join(f"w{n:02}" for n in range(40))
    cases = {
        None: (0, 0, 0, 0, 0, True),
        "é😀\x0b#$\u00a0<": (2, 6, 3, 0, 0, True),
        "a\n\n \n \na\na \na": (4, 4, 0, 2, 0, True),
        "x x x x x": (5, 5, 0, 0, 0, True),
        "x x x x x x": (6, 6, 0, 0, 6, True),
        "0 1 2 3 4 5 6 7 8 9": (10, 10, 0, 0, 0, False),
        f"a b c d e {filler} a b\nc d e": (50, 130, 0, 0, 10, False),
        f"a b c d e {filler[4:]} a b c d e": (49, 127, 0, 0, 10, True),
    }
    docs_df = documents(spark, enumerate(cases))
    actual = evaluate_quality(
        docs_df, fit_quality_model(docs_df, table(spark, [], LABELS_SCHEMA))
    ).collect()
    assert {
        row.text: tuple(row[name] for name in COUNT_COLUMNS) for row in actual
    } == cases
    assert all(row.kept != row.base_failed for row in actual)


def test_edge_case_rows_and_empty_table(spark):
    rows = [
        (n, generate_text(n, 60).upper() if n % 2 else generate_text(n, 60))
        for n in range(60)
    ]
    labels = [(n, 1 - n % 2) for n in range(40)] + [
        (None, 1),
        (41, None),
        (0, 1),
        (-1, 0),
    ]
    docs_df = documents(spark, rows + EDGE_CASE_DOCUMENTS)
    forest = fit_quality_model(docs_df, table(spark, labels, LABELS_SCHEMA))
    retained_ids = [
        row.doc_id for row in evaluate_quality(docs_df, forest).collect() if row.kept
    ]
    assert retained_ids == [*range(0, 60, 2), None, -5, -5, -6, -6, -7]
    assert evaluate_quality(documents(spark, []), forest).isEmpty()


def test_accuracy_on_held_out_sample_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs_df, labels_df = (
        queries.load(spark, data_dir, name) for name in ("documents", "labels")
    )
    forest = fit_quality_model(
        docs_df, labels_df.filter(~queries.is_held_out()), max_rows=2000
    )
    scored_df = evaluate_quality(
        docs_df.join(labels_df.filter(queries.is_held_out()), "doc_id"), forest
    )
    is_correct = (F.col("quality_score") >= 0.5) == (F.col("quality") == 1)
    assert scored_df.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.98
