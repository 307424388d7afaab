"""Document quality filtering using heuristic rules and boosted trees over text statistics."""

import string
from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotally.llm.boosting import BoostingConfig, Forest, fit_forest
from heliotally.llm.frames import (
    broadcast_if_small,
    uniform,
    utf8_bytes,
    with_computed_columns,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_BYTE_CLASSES = {
    # Each code point has exactly one byte that is not a UTF-8 continuation byte.
    "word_chars": set(range(256))
    - set(range(0x80, 0xC0))
    - set(string.whitespace.encode()),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".,;:",
    "n_outcries": b"!?",
}
_BYTE_CLASS_TABLE = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES.values()]
        for byte in range(256)
    ]
)
STATISTICS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_sentence_lines",
    *_BYTE_CLASSES,
)

# Model features as (numerator, denominator) statistics. A denominator of None keeps the raw count.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "sentence_lines": ("n_sentence_lines", "n_lines"),
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "stops": ("n_stops", "n_words"),
    "outcries": ("n_outcries", "n_words"),
}
# Increasing these features must never raise the score, even if noisy labels suggest otherwise.
MONOTONE_CONSTRAINTS = dict.fromkeys(
    ("repeated_words", "repeated_lines", "symbols", "capitals", "outcries"), -1
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a ``quality`` (0 or 1) classifier on up to ``max_rows`` hash-sampled labelled documents.

    Labels with a null id or quality are ignored, and multiple labels for the same id are averaged.
    With no labels, the model scores every document 0.5, which passes the default threshold.
    """
    sample_key = uniform("doc_id")
    valid_labels = labels.select("doc_id", "quality").dropna()
    sampled_labels = valid_labels.filter(sample_key * valid_labels.count() < max_rows)
    sampled_labels = sampled_labels.groupBy("doc_id").agg(
        F.avg("quality").alias("quality")
    )
    sample = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels, sampled_labels.count()), "doc_id"
    )
    training_rows = (
        with_statistics(sample).orderBy(sample_key, *STATISTICS).limit(max_rows)
    )
    table = training_rows.select("quality", *STATISTICS).toArrow()
    features = _build_features({name: table[name].to_numpy() for name in STATISTICS})
    directions = [monotone_constraints.get(name, 0) for name in FEATURES]
    return fit_forest(features, table["quality"].to_numpy(), directions, config)


def with_statistics(docs: DataFrame, forest: Forest | None = None) -> DataFrame:
    """Add the ``STATISTICS`` of each full text, plus ``quality_score`` if a model is given.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_repeat_words`` counts the
    words covered by any 5-gram that occurs more than once. Null text is treated as empty.
    """

    def compute_batch_statistics(texts: pa.Array) -> pa.StructArray:
        counts = np.array(
            [_compute_statistics(text) for text in texts.to_pylist()], np.int64
        )
        columns = dict(zip(STATISTICS, counts.T))
        if forest:
            columns["quality_score"] = forest.probability(_build_features(columns))
        return pa.record_batch(columns).to_struct_array()

    fields = [f"{name} long" for name in STATISTICS] + (
        ["quality_score double"] if forest else []
    )
    return with_computed_columns(
        docs, compute_batch_statistics, ", ".join(fields), utf8_bytes("text")
    )


def evaluate_quality(
    docs: DataFrame, forest: Forest, min_score: float = 0.5
) -> DataFrame:
    """Add statistics, ``quality_score``, ``base_failed`` (a heuristic rule failed) and ``kept``.

    Each row is evaluated independently. Null and empty texts fail the minimum word count. The
    ``min_score`` threshold is inclusive.
    """
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    fails_rules = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    passes_filter = ~fails_rules & (F.col("quality_score") >= min_score)
    return with_statistics(docs, forest).withColumns(
        {"base_failed": fails_rules, "kept": passes_filter}
    )


def _build_features(statistics: Mapping[str, np.ndarray]) -> np.ndarray:
    ratios = [
        statistics[numerator]
        / np.maximum(statistics[denominator] if denominator else 1, 1)
        for numerator, denominator in FEATURES.values()
    ]
    return np.stack(ratios, axis=1)


def _compute_statistics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(set(words)),
        _count_repeated_words(words),
        len(lines),
        len(lines) - len(set(lines)),
        sum(line.rstrip().endswith((b".", b"!", b"?", b'"')) for line in lines),
        *np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASS_TABLE,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    shifted = [words[shift:] for shift in range(REPEAT_WINDOW)]
    ngram_counts = Counter(zip(*shifted))
    if len(ngram_counts) == len(shifted[-1]):
        return 0
    is_repeated = np.fromiter(map(ngram_counts.get, zip(*shifted)), np.int64) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW)))
