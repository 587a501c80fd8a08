"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages but
the last preserve their input columns. :func:`run` checkpoints each result to Parquet and reads it back, so losing
an executor recomputes at most part of one stage.

Every stage processes texts without truncation, returns empty output for empty input, and leaves extra columns
untouched regardless of their names. The first stage drops null and empty texts; if passed directly to later stages,
they are treated as duplicates of each other, have no passages removed, pass decontamination, and are packed as a
single end token. The second stage deduplicates identical rows; the other stages process each copy the same way.
Rows with a null id are never compared with other rows, and rows with a null ``lang`` are scored but excluded from
training. Ties are resolved by keeping the smallest ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmatch.llm.decontamination import decontaminate
from tariffmatch.llm.language import LanguageModel
from tariffmatch.llm.near_duplicates import NearDuplicates
from tariffmatch.llm.packing import pack_pieces
from tariffmatch.llm.repeats import remove_repeats
from tariffmatch.llm.tokens import tokenize_and_chunk
from tariffmatch.runtime.workspace import resolve_output_dir
from tariffmatch.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels, and drop texts that have no letters or match no language."""
    return LanguageModel.fit(docs).accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return NearDuplicates().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, recompute ``n_chars``, and drop fully duplicated documents."""
    deduped_df = remove_repeats(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("before"))
    )
    is_unchanged = F.col("n_removed") == 0
    columns = {
        name: F.col("text") if name == "text" else F.col("before")[name]
        for name in docs.columns
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(
            F.length("text")
        )
    filtered_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.select(*(expr.alias(name) for name, expr in columns.items()))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a packed 1,024-token sequence."""
    return pack_pieces(tokenize_and_chunk(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes a new table to ``out_dir``, by default in the shared directory."""
    out_dir = resolve_output_dir(spark, out_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        path = f"{out_dir}/{name}.parquet"
        stage_df.write.parquet(path)
        docs = spark.read.schema(stage_df.schema).parquet(path)
    return docs
