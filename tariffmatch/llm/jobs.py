"""Jobs that run each corpus operator with its production settings. Each job takes ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``,
``quality``, ``toxic``), ``benchmark`` (``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``). When an
operator outputs text or token ids, its job returns digests instead so that runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmatch.llm.cross_entropy import CrossEntropyModel
from tariffmatch.llm.decontamination import find_contamination
from tariffmatch.llm.language import LanguageModel
from tariffmatch.llm.near_duplicates import NearDuplicates
from tariffmatch.llm.neighbours import ForestIndex
from tariffmatch.llm.packing import pack_pieces
from tariffmatch.llm.quality import QualityModel
from tariffmatch.llm.repeats import remove_repeats
from tariffmatch.llm.sharding import assign_shards
from tariffmatch.llm.tokens import tokenize_and_chunk
from tariffmatch.llm.toxicity import ToxicityModel
from tariffmatch.llm.training import assign_fold
from tariffmatch.runtime.sizing import broadcast_if_small
from tariffmatch.sources.tables import read_table, read_tables

SHARDS = 16
SEQUENCE_TOKENS = 1024
ROWS_PER_QUERY = 20


def _add_holdout_flag(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. One of five folds is excluded from training and flagged ``held_out``."""
    documents, labels = read_tables(spark, data_dir, "documents", "labels")
    held_out = assign_fold(5) == 0
    return _add_holdout_flag(
        ToxicityModel.fit(documents, labels.filter(~held_out)).score(documents),
        held_out,
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return ForestIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % ROWS_PER_QUERY == 0)
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. One of five folds is excluded from training and flagged ``held_out``."""
    documents = read_table(spark, data_dir, "documents")
    held_out = assign_fold(5) == 0
    return _add_holdout_flag(
        LanguageModel.fit(documents.filter(~held_out)).predict(documents), held_out
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document's size, checksum and placement across 16 shards, plus its shard after resharding to 17."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(manifest, SHARDS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document the minimum id in its cluster of exact and near duplicates."""
    return NearDuplicates().classes(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words seen in an earlier document; return word counts and the remaining text's digest."""
    cleaned = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    return find_contamination(
        *read_tables(spark, data_dir, "documents", "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, and list each chunk's checksum and position."""
    chunks = tokenize_and_chunk(
        read_table(spark, data_dir, "documents"), SEQUENCE_TOKENS
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def cross_entropy_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference. Lower is closer to the high-quality set, relative to the corpus."""
    documents, labels = read_tables(spark, data_dir, "documents", "labels")
    high_quality_ids = broadcast_if_small(
        labels.filter(F.col("quality") == 1).select("doc_id")
    )
    return CrossEntropyModel.fit(
        documents.join(high_quality_ids, "doc_id", "left_semi"), documents
    ).score(documents)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. One of three folds is excluded from training and flagged ``held_out``."""
    documents, labels = read_tables(spark, data_dir, "documents", "labels")
    held_out = assign_fold(3) == 1
    return _add_holdout_flag(
        QualityModel.fit(documents, labels.filter(~held_out)).score(documents), held_out
    )
