"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
but the last preserve their input columns, including any extra ones. Null ids and duplicate rows
are accepted, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliotally.llm.decontamination import find_contamination
from heliotally.llm.language import UNDETERMINED, fit_language_model, identify_language
from heliotally.llm.packing import pack_batches
from heliotally.llm.queries import is_held_out, load, word_vocabulary
from heliotally.llm.repeats import remove_repeats
from heliotally.llm.simhash import drop_near_duplicates
from heliotally.session import configure
from heliotally.sources.scratch import ScratchDir, materialize

# Minimum margin of the top language's score over the uniform baseline, as a fraction of the
# maximum possible margin. Low enough to keep a document split evenly between two languages.
MIN_LANGUAGE_MARGIN = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have a low-confidence language prediction.

    The model is trained on the documents' own ``lang`` labels. If there are no labels, nothing
    can be classified and all documents are kept.
    """
    configure(spark)
    model = fit_language_model(docs.filter(~is_held_out()))
    if not model.languages:
        return docs
    uniform_score = 1 / len(model.languages)
    is_confident = F.col("score") >= uniform_score + MIN_LANGUAGE_MARGIN * (
        1 - uniform_score
    )
    predictions = identify_language(_pack_passthrough_columns(docs), model)
    return _restore_columns(
        predictions.filter((F.col("lang_pred") != UNDETERMINED) & is_confident), docs
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    configure(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages from each text and drop documents that become empty.

    A character split by a removal boundary is removed entirely, and ``n_chars`` is recomputed for
    modified texts. Null and empty input texts pass through unchanged.
    """
    configure(spark)
    is_modified = F.size("removed") > 0
    text = F.when(is_modified, F.col("kept").cast("string")).otherwise(F.col("text"))
    n_chars = F.when(is_modified, F.length(text)).otherwise(F.col("others.n_chars"))
    remaining_docs = remove_repeats(
        _pack_passthrough_columns(docs), whole_characters=True
    ).filter(~is_modified | (text != ""))
    updates = {"text": text, "others": F.col("others").withField("n_chars", n_chars)}
    return _restore_columns(remaining_docs.withColumns(updates), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which 5% or more of the text overlaps the benchmark."""
    flagged_docs = find_contamination(
        _pack_passthrough_columns(docs), load(spark, sf_dir, "benchmark")
    )
    return _restore_columns(flagged_docs.filter(~F.col("contaminated")), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their sequences into length-bucketed batches."""
    configure(spark)
    return pack_batches(docs, word_vocabulary())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate results to Parquet between stages."""
    docs = load(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ScratchDir(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so operator output cannot overwrite them."""
    return docs.withColumn("others", F.struct("*").dropFields("text")).select(
        "doc_id", "text", "others"
    )


def _restore_columns(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    passthrough = F.col("others")
    return packed_df.select(
        *(c if c == "text" else passthrough[c].alias(c) for c in original_df.columns)
    )
