"""Detect benchmark contamination in training documents by n-gram overlap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliotally.llm.frames import DOC_KEY, join_results
from heliotally.llm.inverted_index import InvertedIndex, words
from heliotally.sources.scratch import ScratchDir, materialize


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_percent: int = 5,
    index: InvertedIndex | None = None,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``contaminated`` to each document.

    Each benchmark item (``item_id``, ``text``) is split into n-grams of ``ngram_size`` words; a
    shorter item is used whole. ``n_hit`` counts the document's words covered by any matching
    n-gram, and ``items`` lists the matching item ids as sorted strings. A document is contaminated
    if it has a match and at least ``min_percent`` percent of its words are covered.

    Null and empty texts have no words and match nothing. Duplicate documents are all returned.
    Duplicate items count once, and an item with a null id matches but is not listed. Pass a
    prebuilt ``index`` of the documents to reuse it across benchmarks.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        index = index or InvertedIndex.build(docs, scratch.new_path())
        ngrams = scratch.table(_benchmark_ngrams(benchmark, ngram_size))
        phrases = scratch.table(
            ngrams.select("terms")
            .distinct()
            .withColumn("phrase_id", F.monotonically_increasing_id())
        )
        phrase_items = ngrams.join(phrases, "terms").select(
            "phrase_id", "item_id", F.size("terms").alias("length")
        )
        span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
        hits = (
            index.search(phrases)
            .join(scratch.table(phrase_items), "phrase_id")
            .groupBy(*DOC_KEY)
            .agg(
                _count_covered_positions(F.collect_set(span)).alias("n_hit"),
                F.sort_array(F.collect_set("item_id")).alias("items"),
            )
        )
        results = materialize(index.lengths().join(hits, DOC_KEY, "left"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return join_results(docs, results).withColumns(
        {
            "n_hit": n_hit,
            "items": F.coalesce("items", F.array().cast("array<string>")),
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= min_percent * F.col("n_words")),
        }
    )


def _benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), words("text").alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    ngram = F.explode(
        F.transform(starts, lambda start: F.slice("words", start, ngram_size))
    )
    return (
        items.filter(F.size("words") > 0)
        .select("item_id", ngram.alias("terms"))
        .distinct()
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by the union of the spans."""

    def make_state(count: Column, end: Column) -> Column:
        return F.struct(count.alias("count"), end.alias("end"))

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        return make_state(
            acc["count"] + end - F.greatest(acc["end"], span["start"]), end
        )

    return F.aggregate(F.sort_array(spans), make_state(F.lit(0), F.lit(0)), merge_span)[
        "count"
    ]
