"""A persisted positional inverted index with phrase and proximity search, using only built-in Spark functions."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffmatch.llm.joins import LookupTable
from tariffmatch.llm.words import select_texts
from tariffmatch.runtime.sizing import (
    MIB,
    broadcast_if_small,
    is_small,
    repartition_if_small,
)
from tariffmatch.runtime.workspace import resolve_output_dir, store

# Matches runs of any characters except ASCII control characters, spaces and punctuation.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
POSTINGS = "term string, document bigint, position int, doc_id bigint, n_words bigint"
# Posting lists are pruned in blocks of 32 positions.
STRETCH_BITS = 5
# Dictionary-encode terms and delta-encode the other columns. Row groups are sized to fit easily in writer memory.
STORAGE = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#term": "true",
    "parquet.dictionary.page.size": str(16 * MIB),
    "parquet.block.size": str(32 * MIB),
}


def split_words(text: Column) -> Column:
    """Split text into words without normalizing them. Null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def normalize_term(word: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(word) == F.length(word)
    lowercased = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return (
        F.when(is_ascii, F.lower(word))
        .when(word.rlike("[A-Z]"), lowercased)
        .otherwise(word)
    )


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index whose ``postings`` hold ``term, document, position`` per word, partitioned by document.

    ``document`` is a surrogate key for the indexed row. Each document ends with a sentinel posting that has a null
    term and holds ``doc_id`` and ``n_words``.
    """

    postings: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, path: str | None = None) -> PositionalIndex:
        """Write the index to a new directory without a shuffle. Each row is a separate document, regardless of id."""
        spark = documents.sparkSession
        path = resolve_output_dir(spark, path, "postings")
        words = F.array_append(split_words(F.col("text")), F.lit(None).cast("string"))
        keyed_texts = repartition_if_small(select_texts(documents)).withColumn(
            "document", F.monotonically_increasing_id()
        )
        postings = keyed_texts.select(
            "doc_id", "document", F.posexplode(words).alias("position", "word")
        ).select(
            normalize_term(F.col("word")).alias("term"),
            "document",
            "position",
            F.when(F.col("word").isNull(), F.col("doc_id")).alias("doc_id"),
            F.when(F.col("word").isNull(), F.col("position").cast("long")).alias(
                "n_words"
            ),
        )
        postings.write.options(**STORAGE).parquet(path)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.schema(POSTINGS).parquet(path))

    def documents(self) -> DataFrame:
        """Return ``document``, ``doc_id`` and ``n_words`` of every indexed row."""
        return self.postings.filter(F.col("n_words").isNotNull()).select(
            "document", "doc_id", "n_words"
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, work_dir: str | None = None
    ) -> DataFrame:
        """Search all documents for ``phrases``, each given as a unique ``phrase`` and its array of ``terms``.

        Returns ``phrase``, ``document``, and the ``first`` and ``last`` position of each match. A term may be up to
        ``slop`` positions from its expected position relative to the rarest term; the nearest occurrence is used.
        An empty phrase matches nothing. Intermediate tables go to ``work_dir``, by default the shared workspace.

        Only the rarest term's posting list is replicated per phrase. It is intersected with the second rarest term's
        list, and the result with all the others. Join keys include document and position to avoid skew from frequent
        terms.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        terms, lists = self._look_up(phrases, work_dir)
        terms = _rank_terms_by_rarity(terms, lists, work_dir)
        rarity, size = F.col("rarity"), F.col("size")
        rarest_terms = broadcast_if_small(
            terms.filter(rarity == 1).select("term", "phrase", "offset")
        )
        start = F.col("position") - F.col("offset")
        span = F.col("position").alias("first"), F.col("position").alias("last")
        matches = lists.join(rarest_terms, "term").select(
            "phrase", "document", start.alias("start"), *span
        )

        # Phrases with too few terms for a stage recheck their last-ranked term.
        second_terms = terms.filter(rarity == F.least(size, F.lit(2)))
        other_terms = terms.filter(rarity >= F.least(size, F.lit(3)))
        matches = store(
            _intersect_postings(
                matches,
                second_terms.withColumn("needed", F.lit(1)),
                _filter_postings_by_terms(second_terms, lists),
                slop,
            ),
            work_dir,
        )
        lists = _prune_postings(
            _filter_postings_by_terms(other_terms, lists), matches, terms, slop
        )
        matches = _intersect_postings(
            matches,
            other_terms.withColumn("needed", F.greatest(size - 2, F.lit(1))),
            lists,
            slop,
        )
        return matches.drop("start")

    def _look_up(
        self, phrases: DataFrame, work_dir: str | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return each phrase's terms and their full posting lists, both with ``term`` encoded as an integer id.

        Strings cost several times as much to read as integers, so a search reads the indexed strings only here.
        """
        terms = phrases.select(
            "phrase",
            F.size("terms").alias("size"),
            F.posexplode("terms").alias("offset", "term"),
        )
        distinct_terms = terms.select("term").distinct()
        vocabulary = LookupTable(
            store(
                distinct_terms.withColumn("number", F.monotonically_increasing_id()),
                work_dir,
            )
        )

        def encode_terms(rows: DataFrame) -> DataFrame:
            return (
                vocabulary.join(rows).drop("term").withColumnRenamed("number", "term")
            )

        return encode_terms(terms), store(
            encode_terms(self.postings.select("term", "document", "position")), work_dir
        )


def _filter_postings_by_terms(terms: DataFrame, lists: DataFrame) -> DataFrame:
    return lists.join(broadcast_if_small(terms.select("term")), "term", "left_semi")


def _rank_terms_by_rarity(
    terms: DataFrame, lists: DataFrame, work_dir: str | None
) -> DataFrame:
    """Rank each phrase's terms, rarest first. Phrases with a term missing from the index are dropped."""
    term_counts = LookupTable(store(lists.groupBy("term").count(), work_dir)).join(
        terms
    )
    window = Window.partitionBy("phrase")
    ranked = term_counts.withColumns(
        {
            "rarity": F.row_number().over(window.orderBy("count", "offset")),
            "known": F.count("*").over(window),
        }
    )
    return store(
        ranked.filter(F.col("known") == F.col("size")).drop("known", "count"), work_dir
    )


def _prune_postings(
    lists: DataFrame, candidates: DataFrame, terms: DataFrame, slop: int
) -> DataFrame:
    """Drop postings outside the candidates' position blocks, if the block keys are small enough to broadcast."""
    max_phrase_length = terms.agg(F.max("size")).first()[0] or 1
    bounds = (
        F.shiftright(F.col("start") + shift, STRETCH_BITS)
        for shift in (-slop, max_phrase_length - 1 + slop)
    )
    blocks = candidates.select(
        "document", F.explode(F.sequence(*bounds)).alias("stretch")
    )
    block_keys = blocks.select(F.xxhash64("document", "stretch").alias("near"))
    join_condition = F.xxhash64(
        "document", F.shiftright("position", STRETCH_BITS)
    ) == F.col("near")
    return (
        lists.join(F.broadcast(block_keys), join_condition, "left_semi")
        if is_small(block_keys)
        else lists
    )


def _intersect_postings(
    candidates: DataFrame, terms: DataFrame, lists: DataFrame, slop: int
) -> DataFrame:
    """Keep candidates where all ``needed`` of the phrase's ``terms`` occur within ``slop`` of their offsets."""
    expected = candidates.join(
        broadcast_if_small(terms.select("phrase", "term", "offset", "needed")), "phrase"
    )
    expected = expected.withColumn(
        "shift", F.explode(F.sequence(F.lit(-slop), F.lit(slop))) if slop else F.lit(0)
    )
    expected = expected.withColumn(
        "position", F.col("start") + F.col("offset") + F.col("shift")
    )
    matched = expected.join(lists, ["document", "position", "term"], "left_semi")
    candidate_keys = ["phrase", "document", "start"]
    if slop:
        rank = F.row_number().over(
            Window.partitionBy(*candidate_keys, "offset").orderBy(
                F.abs("shift"), "shift"
            )
        )
        matched = matched.withColumn("nearest", rank).filter(F.col("nearest") == 1)
    spans = matched.groupBy(*candidate_keys).agg(
        F.min(F.least("first", "position")).alias("first"),
        F.max(F.greatest("last", "position")).alias("last"),
        (F.count("*") == F.max("needed")).alias("is_whole"),
    )
    return spans.filter("is_whole").drop("is_whole")
