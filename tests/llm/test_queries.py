"""Tests for the named corpus queries on sample data, against SQL or Python references."""

import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from heliotally.llm import queries, queries_sql
from heliotally.sources.scratch import ScratchDir
from tests.compare import assert_same_rows
from tests.llm.test_simhash import fingerprint


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def texts(folder):
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.mark.parametrize(
    "name", ["repeated_passages", "archived_pages", "benchmark_overlap"]
)
def test_query_matches_reference_sql(spark, folder, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, folder), expected)


def test_stored_tokens_returns_offsets_and_checksums(spark, folder, texts):
    tokenizer = Tokenizer.from_str(queries.word_vocabulary().definition)
    offset = 0
    expected = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert sorted(queries.stored_tokens(spark, folder).collect()) == expected


def test_fingerprints_are_16_digit_hex_strings(spark, folder, texts):
    actual = (
        queries.near_duplicates(spark, folder).select("doc_id", "fingerprint").collect()
    )
    assert dict(actual) == {
        doc_id: f"{fingerprint(text):016x}" for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.benchmark_overlap])
def test_query_plans_avoid_python_udfs_and_cross_joins(
    spark, folder, capsys, monkeypatch, query
):
    original_write = ScratchDir.table

    def explain_and_write(scratch, df):
        df.explain()
        return original_write(scratch, df)

    monkeypatch.setattr(ScratchDir, "table", explain_and_write)
    query(spark, folder).explain()
    plans = capsys.readouterr().out
    assert not any(
        node in plans for node in ("Python", "Arrow", "RDD", "Cartesian", "NestedLoop")
    )
