"""A positional inverted index with phrase and proximity search, using only the DataFrame API."""

import string
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotally.llm.frames import DOC_KEY, broadcast_if_small, key_columns
from heliotally.sources.scratch import ScratchDir, materialize

_SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
# Sentinel appended to every document. Its position is the document length; no word can equal it.
_END_MARKER = ""
_MAX_BITMAP_WORDS = 1 << 20


def words(text: Column | str) -> Column:
    """Tokenise text into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    normalized = F.translate(
        F.coalesce(text, F.lit("")),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


@dataclass(frozen=True)
class InvertedIndex:
    """An index with one ``postings`` row (``term``, ``DOC_KEY``, ``position``) per word occurrence.

    The index is partitioned by document, as in large search engines: each file covers one task's
    partition of the corpus. Building it needs no shuffle, and frequent terms cause no skew.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> Self:
        """Index the full text of each document and write to a new path. Null text has no words."""
        terms = F.array_append(words("text"), _END_MARKER)
        postings = docs.select(*key_columns(), "text").select(
            *DOC_KEY, F.posexplode(terms).alias("position", "term")
        )
        # Cluster postings by term hash, which is much faster than sorting by the term string.
        sorted_postings = postings.withColumn(
            "slot", F.hash("term")
        ).sortWithinPartitions("slot")
        sorted_postings.write.parquet(path, compression="zstd")
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark.read.parquet(path))

    def look_up(self, term: str) -> DataFrame:
        """Return the postings for ``term``. Parquet statistics let the scan skip unrelated pages."""
        is_term = (F.col("slot") == F.hash(F.lit(term))) & (F.col("term") == term)
        return self.postings.filter(is_term).select(*DOC_KEY, "position")

    def lengths(self) -> DataFrame:
        """Return the word count, ``n_words``, for each ``DOC_KEY``."""
        end_markers = self.look_up(_END_MARKER).distinct()
        return end_markers.select(
            *DOC_KEY, F.col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``phrase_id``, ``DOC_KEY`` and ``start`` for every occurrence of each phrase.

        ``phrases`` has a unique ``phrase_id`` and a ``terms`` array. Empty phrases never match.

        Candidate starts are the positions of a phrase's rarest term minus its offset. They are
        intersected with the postings of the second rarest term, which prunes most of them, and
        then with the rest. Those terms may each be up to ``slop`` words from their expected position.
        """
        with ScratchDir(phrases.sparkSession) as scratch:
            terms = self._terms_by_rarity(phrases, scratch)
            rank = F.col("rank")
            rarest = terms.filter(rank == 1).select(
                "phrase_id", "term", "offset", "n_terms"
            )
            start = (F.col("position") - F.col("offset")).alias("start")
            matches = self._lists_of(rarest).join(
                broadcast_if_small(rarest, rarest.count()), "term"
            )
            matches = matches.select("phrase_id", "n_terms", *DOC_KEY, start).distinct()
            full_matches = []
            for num_matched, rank_filter in ((1, rank == 2), (2, rank > 2)):
                matches = scratch.table(matches)
                full_matches.append(matches.filter(F.col("n_terms") == num_matched))
                partial_matches = matches.filter(F.col("n_terms") > num_matched)
                matches = self._intersect(
                    partial_matches, terms.filter(rank_filter), slop
                )
            return materialize(
                matches.union(full_matches[0]).union(full_matches[1]).drop("n_terms")
            )

    def _lists_of(self, terms: DataFrame) -> DataFrame:
        return _prefilter_postings(
            self.postings, terms.select(F.hash("term").alias("slot")), "slot"
        )

    def _terms_by_rarity(self, phrases: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Return one row per phrase term, with its ``rank`` by ascending corpus frequency."""
        exploded_terms = F.posexplode("terms").alias("offset", "term")
        terms = phrases.select(
            "phrase_id", F.size("terms").alias("n_terms"), exploded_terms
        )
        counts = scratch.table(self._lists_of(terms).groupBy("term").count())
        rarest_first = Window.partitionBy("phrase_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        with_counts = terms.join(
            broadcast_if_small(counts, counts.count()), "term", "left"
        )
        return scratch.table(
            with_counts.withColumn("rank", F.row_number().over(rarest_first))
        )

    def _intersect(
        self, candidates: DataFrame, terms: DataFrame, slop: int
    ) -> DataFrame:
        """Keep candidates whose given ``terms`` all occur within ``slop`` of the expected position."""
        required_count = (
            F.count("*").over(Window.partitionBy("phrase_id")).alias("needed")
        )
        required_terms = terms.select("phrase_id", "term", "offset", required_count)
        required_terms = broadcast_if_small(required_terms, terms.count())
        expected_pos = F.col("start") + F.col("offset")
        probes = candidates.join(required_terms, "phrase_id").withColumn(
            "position", F.explode(F.sequence(expected_pos - slop, expected_pos + slop))
        )
        postings = _prefilter_postings(self._lists_of(terms), candidates, "text_hash")
        return (
            probes.join(postings, [*DOC_KEY, "position", "term"], "left_semi")
            .groupBy(*candidates.columns, "needed")
            .agg((F.count_distinct if slop else F.count)("offset").alias("present"))
            .filter(F.col("present") == F.col("needed"))
            .select(*candidates.columns)
        )


def _prefilter_postings(
    postings: DataFrame, keys: DataFrame, hash_col: str
) -> DataFrame:
    """Keep postings whose ``hash_col`` is in ``keys``, plus false positives, before an exact join.

    The hashes are broadcast as a bitmap of at most ``_MAX_BITMAP_WORDS`` rows regardless of their
    number, so most of the index is filtered out before any shuffle.
    """
    word_index = F.shiftright(hash_col, 6).bitwiseAND(_MAX_BITMAP_WORDS - 1)
    bit_index = F.col(hash_col).bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = keys.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    is_bit_set = (word_index == F.col("word")) & (
        F.col("bits").bitwiseAND(bit_mask) != 0
    )
    return postings.join(F.broadcast(bitmap), is_bit_set, "left_semi")
