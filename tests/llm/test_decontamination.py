"""Tests for inverted index search and contamination detection, against brute-force scans."""

import random
import re

import pytest
from pyspark.sql import functions as F

from heliotally.llm.decontamination import find_contamination
from heliotally.llm.frames import DOC_KEY, key_columns
from heliotally.llm.inverted_index import InvertedIndex
from heliotally.session import setting
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sorted_tuples,
    generate_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_decontaminate(rows, items):
    items_by_ngram = {}
    for item_id, text in items:
        terms = words(text)
        for start in range(max(len(terms) - 12, bool(terms))):
            items_by_ngram.setdefault(tuple(terms[start : start + 13]), set()).add(
                item_id
            )
    ngram_sizes = {len(ngram) for ngram in items_by_ngram}
    for doc_id, text in rows:
        terms = words(text)
        hits = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(terms) - size + 1):
                if matches := items_by_ngram.get(tuple(terms[start : start + size])):
                    hits.update(range(start, start + size))
                    matched_ids |= matches
        item_ids = sorted(map(str, matched_ids - {None}))
        yield doc_id, len(terms), len(hits), item_ids, bool(hits) and 20 * len(
            hits
        ) >= len(terms)


def check(spark, rows, items):
    result_df = find_contamination(
        documents(spark, rows), table(spark, items, ITEMS_SCHEMA)
    )
    actual = result_df.select(
        "doc_id", "n_words", "n_hit", "items", "contaminated"
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        brute_force_decontaminate(rows, items)
    )


def test_contamination_matches_brute_force_on_overlaps_and_edge_cases(spark):
    item_words = generate_text("item", 30).split()
    items = [
        (10, " ".join(item_words)),
        (10, " ".join(item_words)),
        (9, " ".join(item_words[5:25])),
        (3, "Short item"),
        (4, "solitary"),
        (5, "la " * 15),
        (None, "nameless little item"),
        (6, None),
        (7, "?!"),
        (8, generate_text("repeated row", 80)[:200]),
        (11, "ünï çöde"),
    ]
    texts = [
        "-".join(item_words).upper(),
        " ".join(item_words[:12]),
        " ".join(item_words[:13]) + " filler" * 247,
        " ".join(item_words[:13]) + " filler" * 248,
        " ".join([*item_words[:14], "break", *item_words[15:], *item_words[:13]]),
        "a short_item, solitary; item short. Nameless little item",
        "la " * 40,
    ]
    check(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS], items)


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, rows, items):
    check(spark, rows, items)


@pytest.mark.parametrize("slop", [0, 2])
def test_persisted_index_finds_phrases_without_broadcast_joins(
    spark, tmp_path, monkeypatch, slop
):
    rng = random.Random(slop)
    texts = [rng.choices("abcde", [30, 10, 5, 2, 1], k=60) for _ in range(20)]
    phrases = [rng.choices("abcdef", k=size) for size in (0, 1, 2, 2, 3, 3, 4, 5)] + [
        [*"aaab"]
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    InvertedIndex.build(docs_df, str(tmp_path / "index"))
    index = InvertedIndex.load(spark, str(tmp_path / "index"))
    monkeypatch.setattr(F, "broadcast", lambda df: df)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        phrases_df = table(
            spark, enumerate(phrases), "phrase_id int, terms array<string>"
        )
        matches_df = index.search(phrases_df, slop)

    def count_term(term):
        return sum(text.count(term) for text in texts)

    def occurs_near(text, term, position, max_distance):
        return any(
            text[i] == term
            for i in range(len(text))
            if abs(i - position) <= max_distance
        )

    expected = [
        (phrase_id, doc_id, start)
        for phrase_id, terms in enumerate(phrases)
        for rarest_idx in sorted(range(len(terms)), key=lambda i: count_term(terms[i]))[
            :1
        ]
        for doc_id, text in enumerate(texts)
        for start in range(-5, 60)
        if all(
            occurs_near(text, t, start + i, slop * (i != rarest_idx))
            for i, t in enumerate(terms)
        )
    ]
    joined_df = matches_df.join(docs_df.select("doc_id", *key_columns()), DOC_KEY)
    assert sorted_tuples(
        joined_df.select("phrase_id", "doc_id", "start").collect()
    ) == sorted_tuples(expected)
    assert index.look_up("e").count() == count_term("e")
