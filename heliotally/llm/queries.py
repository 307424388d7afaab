"""Queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotally.llm import (
    decontamination,
    language,
    packing,
    quality,
    simhash,
    token_files,
    warc,
)
from heliotally.llm.frames import utf8_bytes
from heliotally.llm.main_text import extract_main_text
from heliotally.llm.repeats import remove_repeats
from heliotally.llm.tokens import Vocabulary
from heliotally.llm.url_filter import ALLOW, BLOCK, classify_urls
from heliotally.session import configure
from heliotally.sources.scratch import create_scratch_dir

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary used to store and pack the corpus. Id 1 is the end-of-document token."""
    return Vocabulary.load(
        "word_bpe_49k.json", end_id=1, word_wise=True, folder=tokenizer_dir
    )


def is_held_out() -> Column:
    """Flag the 20% of documents held out from language model training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated-passage statistics and a hash of its deduplicated text."""
    docs = remove_repeats(load(spark, data_dir, "documents").select("doc_id", "text"))
    n_bytes = F.length(utf8_bytes("text")).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = extract_main_text(load(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and the quality model."""
    docs = load(spark, data_dir, "documents")
    forest = quality.fit_quality_model(docs, load(spark, data_dir, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_docs = quality.evaluate_quality(docs, forest)
    return scored_docs.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_score"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output_dir = f"{create_scratch_dir(spark)}/tokens"
    docs = load(spark, data_dir, "documents")
    token_files.write_token_files(docs, output_dir, word_vocabulary(tokenizer_dir))
    stored_docs = token_files.read_token_files(spark, output_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on those that are not held out."""
    docs = load(spark, data_dir, "documents")
    model = language.fit_language_model(docs.filter(~is_held_out()))
    predictions = language.identify_language(docs, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on URL rules or host reputation."""
    rule_structs = (F.struct(*map(F.lit, rule)) for rule in URL_RULES)
    rules = (
        spark.range(1)
        .select(F.inline(F.array(*rule_structs)))
        .toDF("host", "path", "verdict")
    )
    classified_pages = classify_urls(load(spark, data_dir, "pages"), rules)
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, then read back their record metadata."""
    output_dir = f"{create_scratch_dir(spark)}/archives"
    warc.write_archives(load(spark, data_dir, "pages"), output_dir)
    records = warc.read_archives(spark, output_dir)
    metadata = records.withColumn(
        "payload_bytes", F.length("payload").cast("long")
    ).drop("payload")
    resolved = warc.resolve_revisits(metadata, "payload_bytes", "payload_digest")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs, items = (load(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(load(spark, data_dir, "documents"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def training_batches(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the corpus as token id sequences, each with its length bucket, batch and slot."""
    return packing.pack_batches(
        load(spark, data_dir, "documents"), word_vocabulary(tokenizer_dir)
    )
