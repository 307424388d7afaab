"""Tests that each pipeline stage handles its bad documents and leaves clean ones unchanged."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from heliotally.sources.scratch import materialize
from tests.llm.corpus import SYLLABLES, generate_text, table, with_conflicting_columns

ITEM = generate_text("item", 25)
PASSAGE = generate_text("passage", 70)
CLEAN_DOCUMENTS = [
    (n, generate_text(n, 400, lang), lang) for n, lang in enumerate([*SYLLABLES] * 10)
]
BAD_DOCUMENTS = [
    (100, None, None),
    (101, "1 2 3 ...", "aa"),
    (102, "", "aa"),
    (103, CLEAN_DOCUMENTS[0][1], "aa"),
    (104, CLEAN_DOCUMENTS[1][1] + " vel", "bb"),
    (105, f"{generate_text(105, 50)} ä{PASSAGE}é", "aa"),
    (106, f"Ф{PASSAGE}è {generate_text(106, 50)}", "aa"),
    (107, PASSAGE[:250], "aa"),
    (108, f"{generate_text(108, 60)} {ITEM}", "aa"),
    (None, generate_text("no id", 30_000), None),
    CLEAN_DOCUMENTS[2],
]


@pytest.fixture
def folder(spark, tmp_path):
    docs_df = table(
        spark, CLEAN_DOCUMENTS + BAD_DOCUMENTS, "doc_id long, text string, lang string"
    )
    metadata_cols = {
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    with_conflicting_columns(docs_df.withColumns(metadata_cols)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    benchmark_df = table(spark, [(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_expected_documents(spark, folder):
    docs_df = original_df = spark.read.parquet(f"{folder}/documents.parquet")
    removed_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == original_df.dtypes
        removed_df = input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        removed_ids_by_stage[name] = sorted(row.doc_id for row in removed_df.collect())
    assert removed_ids_by_stage == {
        "language_id": [100, 101, 102],
        "near_duplicates": [2, 103, 104],
        "repeated_passages": [107],
        "decontamination": [108],
    }
    changed_rows = docs_df.exceptAll(original_df).orderBy("doc_id").collect()
    assert [row.text for row in changed_rows] == [
        f"{generate_text(105, 50)} ",
        f" {generate_text(106, 50)}",
    ]
    assert all(row.n_chars == len(row.text) for row in changed_rows)


def test_end_to_end_run_packs_retained_documents(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder)
    assert {row.doc_id for row in packed_df.collect()} == {*range(30), 105, 106, None}


def test_every_stage_handles_empty_input(spark, folder):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(
        stage(spark, empty_df, folder).isEmpty() for _, stage in corpus_pipeline.STAGES
    )
