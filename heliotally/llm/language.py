"""Byte-level language identification (Kocmi and Bojar 2017).

The full text is split into consecutive windows, and a bidirectional recurrent network labels each
byte. A document's language probabilities are the mean over its bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotally.llm import gru
from heliotally.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from heliotally.llm.frames import (
    broadcast_if_small,
    uniform,
    utf8_bytes,
    with_computed_columns,
)

UNDETERMINED = "und"
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters. Dozens of languages need more units and steps."""

    # Maximum sample size. Takes one window per document, stratified equally by language.
    max_windows: int = 20_000
    window_bytes: int = 64
    units: int = 8
    steps: int = 160
    batch_windows: int = 96
    learning_rate: float = 0.06
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    window_bytes: int
    network: gru.Network

    def read(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and probabilities for each batch of windows.

        Probabilities have shape (language, step, window) and are 0 at padded positions.
        """
        for row_indices, symbols in _iter_window_batches(texts, self.window_bytes):
            probabilities = self.network.probabilities(symbols)
            probabilities *= symbols != gru.PADDING
            yield row_indices, probabilities


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    The sample and the model do not depend on partitioning. Rows with a null language or no letters
    are ignored. If no rows remain, the model has no languages and labels every text undetermined.
    """
    sample = _sample_windows(docs.filter(F.col("lang").isNotNull()), config)
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    rng = np.random.default_rng(config.seed)
    network = gru.init_network(config.units, len(languages), rng)

    def iter_training_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        window_batches = _iter_window_batches(
            sample["window"].combine_chunks(), config.window_bytes
        )
        symbols = np.concatenate([batch for _, batch in window_batches], axis=1)
        balanced_weights = 1 / np.bincount(labels)[labels] / len(languages)
        shape = config.steps, config.batch_windows
        for batch_indices in rng.choice(len(labels), shape, p=balanced_weights):
            yield symbols[:, batch_indices], labels[batch_indices]

    if len(languages) > 1:
        gru.train(network, iter_training_batches(), config.steps, config.learning_rate)
    return LanguageModel(tuple(languages.tolist()), config.window_bytes, network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and its probability ``score``.

    Texts that are null or have no letters get ``und`` with score 0. Ties are broken by language
    name. The prediction depends only on the text, so duplicate rows get the same result.
    """
    language_names = pa.array([UNDETERMINED, *model.languages])

    def predict_languages(texts: pa.Array) -> pa.StructArray:
        totals = np.zeros((len(texts), len(language_names)))
        for row_indices, probabilities in model.read(texts):
            np.add.at(totals[:, 1:], row_indices, probabilities.sum(axis=1).T)
        scores = totals.max(axis=1) / np.maximum(totals.sum(axis=1), 1e-9)
        columns = {
            "lang_pred": language_names.take(totals.argmax(axis=1)),
            "score": scores,
        }
        return pa.record_batch(columns).to_struct_array()

    return with_computed_columns(
        docs,
        predict_languages,
        "lang_pred string, score double",
        _model_input_bytes(model),
    )


def label_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``spans``: the zero-based start byte offset and predicted language of each segment.

    Use this to segment mixed-language documents. Undetermined texts have no spans.
    """
    language_names = pa.array(model.languages, pa.string())

    def predict_spans(texts: pa.Array) -> pa.StructArray:
        label_batches = (
            probs.argmax(axis=0).T[probs.any(axis=0).T]
            for _, probs in model.read(texts)
        )
        labels = np.concatenate([np.empty(0, int), *label_batches])
        offsets = flatten_bytes(texts)[1]
        row_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        starts = np.flatnonzero(run_start_mask(labels) | run_start_mask(row_indices))
        spans = pa.record_batch(
            {
                "start": starts - offsets[row_indices[starts]],
                "lang": language_names.take(labels[starts]),
            }
        )
        list_offsets = lengths_to_offsets(
            np.bincount(row_indices[starts], minlength=len(texts))
        ).astype(np.int32)
        span_lists = pa.ListArray.from_arrays(list_offsets, spans.to_struct_array())
        return pa.StructArray.from_arrays([span_lists], ["spans"])

    schema = "spans array<struct<start: long, lang: string>>"
    return with_computed_columns(docs, predict_spans, schema, _model_input_bytes(model))


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _model_input_bytes(model: LanguageModel) -> Column:
    return utf8_bytes(
        F.when(_has_letter() & F.lit(bool(model.languages)), F.col("text"))
    )


def _sample_windows(labelled_docs: DataFrame, config: TrainingConfig) -> pa.Table:
    language_counts = labelled_docs.groupBy("lang").count()
    num_languages = language_counts.count()
    sample_key = uniform("doc_id")
    text = utf8_bytes("text")
    num_starts = F.greatest(F.length(text) - config.window_bytes, F.lit(0)) + 1
    start = 1 + (uniform("doc_id", F.lit(config.seed)) * num_starts).cast("int")
    return (
        labelled_docs.select("doc_id", "lang", "text")
        .join(broadcast_if_small(language_counts, num_languages), "lang")
        .filter(
            (sample_key * F.col("count") * num_languages < config.max_windows)
            & _has_letter()
        )
        .select(sample_key, "lang", F.substring(text, start, config.window_bytes))
        .toDF("draw", "lang", "window")
        .orderBy("draw", "lang", "window")
        .limit(config.max_windows)
        .toArrow()
    )


def _iter_window_batches(
    texts: pa.Array, window_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split texts into consecutive windows and yield batches of (row indices, padded windows)."""
    data, offsets = flatten_bytes(texts)
    window_counts = -(-np.diff(offsets) // window_bytes)
    row_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = offsets[row_indices] + window_bytes * concat_ranges(0, window_counts)
    for batch_start in range(0, len(row_indices), _WINDOW_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        positions = starts[batch_slice] + np.arange(window_bytes)[:, None]
        symbols = data.take(positions, mode="clip").astype(np.int16)
        symbols[positions >= offsets[row_indices[batch_slice] + 1]] = gru.PADDING
        yield row_indices[batch_slice], symbols
