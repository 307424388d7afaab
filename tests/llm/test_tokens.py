"""Tests that token files and packed batches exactly match the tokenizer output."""

import os
import random
from collections import Counter
from dataclasses import replace
from itertools import combinations, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from heliotally.llm import queries, tokens, varint
from heliotally.llm.packing import (
    BatchingConfig,
    collate,
    optimal_boundaries,
    pack_batches,
)
from heliotally.llm.token_files import read_token_files, write_token_files
from heliotally.llm.tokens import Encoder, Vocabulary
from heliotally.session import setting
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sorted_tuples,
    generate_text,
)

ROWS = [
    (n * 7 % 101, generate_text(n, n * 3, "bb")) for n in range(101)
] + EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="module")
def vocabulary():
    return queries.word_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_varint_encodes_known_values():
    control, data = varint.encode(np.array([255, 256, 65536, 1 << 24, 7]))
    assert control == bytes([0b11_10_01_00, 0])
    assert data == bytes([255, 0, 1, 0, 0, 1, 0, 0, 0, 1, 7, 0, 0, 0])


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_varint_round_trip(values):
    assert (
        varint.decode(*varint.encode(np.array(values, "u4")), len(values)).tolist()
        == values
    )


TEXT_FRAGMENTS = [*" \n\x0b\x1c\u00a0\u0301ΣİaBÉßÿ×1.,", "'s", "<|endoftext|>"]


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_word_wise_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, counts = encoder.encode(pa.array(["skipped", *texts])[1:])
    ids_per_text = np.split(ids, np.cumsum(counts)[:-1])
    assert [text_ids.tolist() for text_ids in ids_per_text] == [
        ids_of(text) for text in texts
    ]


def test_plain_word_fast_path_does_not_split_added_tokens(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.add_tokens(["katomi"])
    extended_encoder = Encoder(replace(vocabulary, definition=tokenizer.to_str()))
    ids, _ = extended_encoder.encode(pa.array(["Rukatomi, ka"]))
    assert ids[:-1].tolist() == tokenizer.encode("Rukatomi, ka").ids


def test_encoding_is_correct_after_word_cache_reset(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_KNOWN_WORDS", 30)
    for text in (generate_text(seed, 25) for seed in range(6)):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    with pytest.raises(ValueError, match="word by word"):
        Vocabulary.load("byte_bpe_50k.json", 50256, word_wise=True)
    ids, _ = Encoder(Vocabulary.load("byte_bpe_50k.json", 70_000)).encode(
        pa.array(["a  b\n"])
    )
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    assert (tokenizer.decode(ids[:-1].tolist()), ids[-1]) == ("a  b\n", 70_000)


def test_token_files_store_all_rows_in_order_as_frequency_ranks(
    spark, tmp_path, vocabulary, ids_of
):
    output_dir = str(tmp_path / "with space")
    files = write_token_files(documents(spark, ROWS), output_dir, vocabulary).collect()
    stored = read_token_files(spark, output_dir).orderBy("start").collect()
    decoded = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored]
    assert sorted_tuples(decoded) == sorted_tuples(
        (doc_id, ids_of(text)) for doc_id, text in ROWS
    )
    non_null_ids = sorted(doc_id for doc_id, _ in ROWS if doc_id is not None)
    assert [row.doc_id for row in stored] == [None, None, *non_null_ids]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([r.n_tokens for r in stored[:-1]]),
    ]

    counts = Counter(token for _, ids in decoded for token in ids)
    ranks = (
        spark.read.parquet(f"{output_dir}/ranks")
        .filter("count > 0")
        .orderBy("rank")
        .collect()
    )
    assert [row.token_id for row in ranks] == sorted(
        counts, key=lambda t: (-counts[t], t)
    )
    assert len(files) > 1 and sum(file.n_bytes for file in files) < 1.5 * counts.total()


@pytest.mark.parametrize("damage", [lambda data: data[:-1] + b"\xff", lambda data: b""])
def test_corrupt_token_file_raises(spark, tmp_path, vocabulary, damage):
    output_dir = str(tmp_path / "tokens")
    (file_info,) = write_token_files(
        documents(spark, ROWS[5:6]), output_dir, vocabulary
    ).collect()
    path = Path(output_dir, file_info.file)
    # Deliberately corrupt the file.
    path.write_bytes(damage(path.read_bytes()))
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, output_dir).collect()


def test_handles_empty_input_and_rejects_existing_directory(
    spark, tmp_path, vocabulary
):
    empty_df = documents(spark, [])
    output_dir = str(tmp_path / "tokens")
    assert write_token_files(empty_df, output_dir, vocabulary).isEmpty()
    assert read_token_files(spark, output_dir).isEmpty()
    assert pack_batches(empty_df, vocabulary).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(empty_df, output_dir, vocabulary)


def total_padded_length(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12), max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    boundaries = optimal_boundaries(histogram, num_buckets)
    choices = combinations(sorted(histogram), min(num_buckets, len(histogram)))
    feasible = (
        choice for choice in choices if not histogram or choice[-1] == max(histogram)
    )
    assert len(boundaries) <= num_buckets
    assert total_padded_length(histogram, boundaries) == min(
        total_padded_length(histogram, choice) for choice in feasible
    )


def test_batches_are_full_and_contain_each_token_once(spark, vocabulary, ids_of):
    config = BatchingConfig(max_length=300, buckets=4, token_budget=1000)
    packed_df = pack_batches(documents(spark, ROWS), vocabulary, config)
    rows = packed_df.orderBy("batch_id", "slot").collect()
    expected = [
        (doc_id, start, ids[start : start + 300])
        for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in ROWS)
        for start in range(0, len(ids), 300)
    ]
    actual = (
        (r.doc_id, r.token_start, np.frombuffer(r.ids, "<u2").tolist()) for r in rows
    )
    assert sorted_tuples(actual) == sorted_tuples(expected)
    histogram = Counter(row.n_tokens for row in rows)
    assert sum(r.padded_length for r in rows) == total_padded_length(
        histogram, optimal_boundaries(histogram, 4)
    )

    batches = [list(batch) for _, batch in groupby(rows, lambda row: row.batch_id)]
    matrices = collate(packed_df, vocabulary, pad_id=513).orderBy("batch_id").collect()
    for batch_id, (batch, matrix) in enumerate(zip(batches, matrices, strict=True)):
        width = matrix.padded_length
        positions = [(row.batch_id, row.slot, row.padded_length) for row in batch]
        assert positions == [(batch_id, slot, width) for slot in range(len(batch))]
        is_last = (
            batch is batches[-1] or batches[batch_id + 1][0].bucket != batch[0].bucket
        )
        assert len(batch) == 1000 // width or (is_last and len(batch) < 1000 // width)
        assert matrix.ids == b"".join(
            r.ids + b"\x01\x02" * (width - r.n_tokens) for r in batch
        )

    shuffled_df = documents(
        spark, random.Random(0).sample(ROWS, len(ROWS))
    ).repartition(3)
    with setting(spark, "spark.sql.shuffle.partitions", 3):
        repacked_df = pack_batches(shuffled_df, vocabulary, config)
        assert repacked_df.orderBy("batch_id", "slot").collect() == rows
