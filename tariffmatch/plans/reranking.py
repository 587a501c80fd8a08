"""Jobs that retrieve the top 30 candidate regulations with the production ranker, then rerank or review them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmatch.operators import reranking
from tariffmatch.operators.embedding import Encoder
from tariffmatch.operators.pretrained import pretrained_encoder, pretrained_pair_model
from tariffmatch.operators.ranking_checks import screen_lists, validated
from tariffmatch.operators.search.index import Index
from tariffmatch.plans import inputs, ranking
from tariffmatch.runtime.skew import join_lookup
from tariffmatch.runtime.workspace import resolve_output_dir, store
from tariffmatch.schema import REQUIRED_DECLARATION_COLUMNS, SHORTLIST_LENGTH
from tariffmatch.sources.tables import quarantine, read_tables, write_table


class Shortlist(NamedTuple):
    lists: DataFrame
    declarations: DataFrame
    regulations: DataFrame


def build_shortlist(
    spark: SparkSession, data_dir: str, encoder: Encoder | None, details: bool = False
) -> Shortlist:
    """Return the production ranker's validated top 30 candidates per declaration, along with both input tables."""
    ranker = ranking.hybrid(inputs.resolve_encoder(spark, data_dir, encoder))
    tables = inputs.read_inputs(spark, data_dir)
    return Shortlist(ranking.rank(*tables, ranker, SHORTLIST_LENGTH, details), *tables)


def rerank_job(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder | None = None,
    model: reranking.PairModel | None = None,
) -> DataFrame:
    """Rescore the shortlist with a pair model (word overlap by default) and keep the top 10."""
    shortlist = build_shortlist(spark, data_dir, encoder)
    reranked = reranking.rerank_shortlist(*shortlist, model)
    return validated(reranked, shortlist.declarations, shortlist.regulations)


def rank_neural_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve and rerank with the pretrained multilingual models, which must be cached on every executor."""
    return rerank_job(spark, data_dir, pretrained_encoder(), pretrained_pair_model())


def rerank_numeric_limits(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Demote regulations whose numeric limits, such as "not more than 30 kW", conflict with the declared quantities."""
    return reranking.demote_flagged_pairs(
        reranking.add_text_comparison_flags(*build_shortlist(spark, data_dir, encoder)),
        "contradicted",
    )


def rerank_negation(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Demote regulations with a condition that the declaration negates, such as "coated" vs. "without coating"."""
    return reranking.demote_flagged_pairs(
        reranking.add_text_comparison_flags(*build_shortlist(spark, data_dir, encoder)),
        "denied",
    )


def review_queue_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Flag declarations whose top-ranked regulation may be wrong, using heuristics that need no labels.

    The flags are: no regulation shares a character n-gram with the text (``no_match``); the lexical and semantic
    rankers disagree on the top result (``components_differ``); the top result's numeric limits are violated
    (``contradicted``); or its condition is negated (``denied``). Flagged rows are written to ``review_queue`` with
    both texts for manual review.
    """
    declarations, regulations = inputs.read_validated_inputs(spark, data_dir)
    hybrid = ranking.hybrid(inputs.resolve_encoder(spark, data_dir, encoder))
    runs = {
        "hybrid": (hybrid, 1),
        "lexical": (hybrid.lexical, 1),
        "semantic": (hybrid.semantic, 1),
    }

    def get_top_value(run_name: str, column: str = "regulation_id") -> Column:
        return F.max(F.when(F.col("run_name") == run_name, F.col(column)))

    top_matches = store(Index(regulations).rank_many(declarations, runs)).groupBy(
        "declaration_id"
    )
    top_matches = top_matches.agg(
        get_top_value("hybrid").alias("regulation_id"),
        get_top_value("lexical").alias("lexical_first_id"),
        get_top_value("semantic").alias("semantic_first_id"),
        (get_top_value("lexical", "score") == 0).alias("no_match"),
        (get_top_value("lexical") != get_top_value("semantic")).alias(
            "components_differ"
        ),
    )
    with_flags = reranking.add_text_comparison_flags(
        top_matches, declarations, regulations
    )
    flags = ["no_match", "components_differ", "contradicted", "denied"]
    report_columns = [
        "declaration_id",
        "regulation_id",
        "code",
        "lexical_first_id",
        "semantic_first_id",
        *flags,
    ]
    with_codes = join_lookup(
        with_flags, regulations.select("regulation_id", "code"), ["regulation_id"]
    )
    report = store(
        with_codes.select(*report_columns, F.greatest(*flags).alias("needs_review"))
    )

    queue = report.filter("needs_review").join(
        declarations.select(*REQUIRED_DECLARATION_COLUMNS), "declaration_id"
    )
    queue = join_lookup(
        queue, regulations.select("regulation_id", "description"), ["regulation_id"]
    )
    write_table(queue, resolve_output_dir(spark, out_dir, "review"), "review_queue")
    return report


def candidate_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: str = "broker",
    strict: bool = False,
) -> DataFrame:
    """Join the query and document texts to a stored run. Rows with a null or unknown ID go to ``quarantine``."""
    rankings, *tables = read_tables(
        spark, data_dir, "run_rankings", "declarations", "regulations"
    )
    pairs = reranking.candidate_pairs(
        rankings.filter(F.col("run_name") == run), *tables
    )
    return quarantine(pairs, resolve_output_dir(spark, out_dir, "pairs"), strict)


def rerank_stored_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: str = "challenger",
    model: reranking.PairModel | None = None,
) -> DataFrame:
    """Rerank an external matcher's valid candidate lists with a pair model. Invalid lists go to ``quarantine``."""
    rankings, *tables = read_tables(
        spark, data_dir, "run_rankings", "declarations", "regulations"
    )
    checked_rankings = screen_lists(rankings.filter(F.col("run_name") == run), *tables)
    valid_rankings = quarantine(
        checked_rankings, resolve_output_dir(spark, out_dir, "rerank")
    )
    return reranking.rerank_shortlist(valid_rankings, *tables, model)
