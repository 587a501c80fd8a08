"""Predict a declaration's two-digit tariff group from its text by weighted voting over unigrams and bigrams.

A term's vote for a group is the square of that group's share of the training texts containing the term. Product
names specific to one group therefore outweigh boilerplate common to all groups. Training is a single
aggregation and prediction a single join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffmatch.functions.analyzers import word_ngrams
from tariffmatch.functions.codes import ancestor_code, is_full_code
from tariffmatch.functions.text import normalize_text
from tariffmatch.functions.wording import stems
from tariffmatch.runtime.sizing import repartition_if_small
from tariffmatch.runtime.skew import join_lookup

# Latin homoglyphs that get typed in place of Cyrillic letters.
LATIN_LOOKALIKES = "aceopxy"
CYRILLIC_ORIGINALS = "асеорху"
# Appended to every text to provide a fallback prediction when all other terms are out of vocabulary.
BIAS_TERM = ""
# Groups below this share of a term are dropped as noise, unless they have the term's highest count.
MIN_SHARE = 0.1
# Votes are scaled to integers so that identical texts get identical totals regardless of summation order.
VOTE_SCALE = 1_000_000


def _explode_terms(text: Column) -> Column:
    normalized = F.translate(normalize_text(text), LATIN_LOOKALIKES, CYRILLIC_ORIGINALS)
    return F.explode(
        F.array_append(
            F.array_distinct(word_ngrams(stems(normalized), (1, 2))), BIAS_TERM
        )
    ).alias("term")


def regulation_groups(regulations: DataFrame) -> DataFrame:
    """Filter to regulations with a full code and add their ``group_code``."""
    code = F.col("code")
    return regulations.filter(is_full_code(code)).withColumn(
        "group_code", ancestor_code(code, "group")
    )


def label_groups(labels: DataFrame, regulations: DataFrame) -> DataFrame:
    """Return ``declaration_id`` and the ground-truth ``group_code`` for labels whose expected regulation has a group."""
    groups = regulation_groups(regulations).select(
        F.col("regulation_id").alias("expected_regulation_id"), "group_code"
    )
    return join_lookup(labels, groups, ["expected_regulation_id"]).select(
        "declaration_id", "group_code"
    )


def train_group_votes(examples: DataFrame) -> DataFrame:
    """Train the model on ``text`` and ``group_code`` rows. Return one row per ``term`` with its ``votes``."""
    term_window = Window.partitionBy("term")
    doc_count = F.col("count")
    # Smoothing: adding 1 to the denominator down-weights terms seen only once or twice.
    shares = (
        repartition_if_small(examples)
        .select("group_code", _explode_terms(F.col("text")))
        .groupBy("term", "group_code")
        .count()
        .withColumns(
            {
                "share": doc_count / (F.sum(doc_count).over(term_window) + 1),
                "most": F.max(doc_count).over(term_window),
            }
        )
    )
    vote = F.struct(
        "group_code", F.ceil(F.col("share") * F.col("share") * VOTE_SCALE).alias("vote")
    )
    eligible = shares.filter(
        (F.col("share") >= MIN_SHARE) | (doc_count == F.col("most"))
    )
    return eligible.groupBy("term").agg(F.collect_list(vote).alias("votes"))


def predict_groups(texts: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the top-voted ``group_code`` for each ``id`` and ``text``; ``confidence`` is its share of the votes."""
    votes = join_lookup(
        repartition_if_small(texts, "id").select("id", _explode_terms(F.col("text"))),
        model,
        ["term"],
    )
    return (
        votes.select("id", F.inline("votes"))
        .groupBy("id", "group_code")
        .agg(F.sum("vote").alias("vote"))
        .groupBy("id")
        .agg(
            F.min(F.struct(-F.col("vote"), "group_code"))["group_code"].alias(
                "group_code"
            ),
            # A total below one full vote is weak evidence, even when it is unanimous.
            (F.max("vote") / F.greatest(F.sum("vote"), F.lit(VOTE_SCALE))).alias(
                "confidence"
            ),
        )
    )
