"""Tests for GRU gradients and language identification on held-out texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from heliotally.llm import gru, queries
from heliotally.llm.language import (
    TrainingConfig,
    fit_language_model,
    identify_language,
    label_spans,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    sorted_tuples,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ROWS = [
    (n, generate_text(n, 30, lang), lang) for n, lang in enumerate([*SYLLABLES] * 40)
]
EDGE_CASE_ROWS = [
    (None, generate_text(0, 30), "aa"),
    (200, None, "xx"),
    (201, "123", "xx"),
    (202, "ka", None),
]


@pytest.fixture(scope="module")
def model(spark):
    train_df = with_conflicting_columns(
        table(spark, ROWS + EDGE_CASE_ROWS + ROWS[:2], LABELLED_SCHEMA)
    )
    return fit_language_model(train_df, TrainingConfig(steps=60))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(array.astype(float) for array in gru.init_network(3, 2, rng))
    )
    symbols = rng.integers(0, 3, (7, 4))
    labels = np.array([0, 1, 1, 0])
    symbols[4:, 1] = gru.PADDING

    def compute_loss():
        label_probs = network.probabilities(symbols)[labels, :, np.arange(4)].T
        return -np.log(label_probs[symbols != gru.PADDING]).mean()

    for weights, gradient in zip(
        network, gru.compute_gradients(network, symbols, labels)
    ):
        delta = 1e-6 * rng.normal(size=weights.shape)
        weights += delta
        loss_plus = compute_loss()
        weights -= 2 * delta
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )
        weights += delta


def test_network_is_bidirectional_and_ignores_padding():
    network = gru.init_network(4, 2, np.random.default_rng(0))

    def predict_middle(*symbols):
        return network.probabilities(np.array(symbols)[:, None])[0, 1, 0]

    assert predict_middle(1, 2, 3) == pytest.approx(
        predict_middle(1, 2, 3, gru.PADDING, gru.PADDING)
    )
    assert predict_middle(9, 2, 3) != predict_middle(1, 2, 3) != predict_middle(1, 2, 9)


def test_prediction_uses_full_text_and_handles_edge_cases(spark, model):
    cases = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 + 34 😀", "und"),
        (None, generate_text("x", 9, "cc"), "cc"),
        (4, generate_text("y", 9, "bb"), "bb"),
        (4, generate_text("y", 9, "bb"), "bb"),
        (5, generate_text("z", 40_000, "aa") + generate_text("z", 60_000, "bb"), "bb"),
    ]
    actual = identify_language(
        documents(spark, (case[:2] for case in cases)), model
    ).collect()
    assert model.languages == tuple(SYLLABLES)
    assert sorted_tuples(
        (row.doc_id, row.text, row.lang_pred) for row in actual
    ) == sorted_tuples(cases)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in actual
    )
    assert identify_language(documents(spark, []), model).isEmpty()


def test_label_spans_detects_language_boundary(spark, model):
    prefix = generate_text(1, 50, "aa")
    docs_df = documents(
        spark, [(1, f"{prefix} {generate_text(2, 50, 'cc')}"), (2, None)]
    )
    mixed_spans, empty_spans = (
        row.spans for row in label_spans(docs_df, model).collect()
    )
    assert (mixed_spans[0], mixed_spans[-1].lang, empty_spans) == ((0, "aa"), "cc", [])
    assert abs(mixed_spans[-1].start - len(prefix)) < 64


def test_training_on_capped_sample_is_independent_of_partitioning(spark):
    config = TrainingConfig(max_windows=30, steps=3)
    model_a, model_b = (
        fit_language_model(table(spark, ROWS, LABELLED_SCHEMA).repartition(n), config)
        for n in (1, 5)
    )
    assert all(map(np.array_equal, model_a.network, model_b.network))


@pytest.mark.parametrize(("rows", "answer"), [([], ("und", 0)), (ROWS[:1], ("aa", 1))])
def test_training_with_zero_or_one_language(spark, rows, answer):
    model = fit_language_model(table(spark, rows, LABELLED_SCHEMA))
    predictions_df = identify_language(documents(spark, [(1, "text")]), model)
    assert predictions_df.select("lang_pred", "score").first() == answer


def test_accuracy_on_held_out_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    held_out_df = queries.document_languages(spark, data_dir).filter("held_out")
    eval_df = held_out_df.join(queries.load(spark, data_dir, "documents"), "doc_id")
    assert (
        eval_df.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )
