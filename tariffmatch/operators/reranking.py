"""Second-stage reranking of a shortlist, using a pair model or rules for quantity limits and negation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmatch.functions.text import declaration_text, or_empty, words
from tariffmatch.functions.wording import affirmed_stems, denied_phrases, quantities
from tariffmatch.operators.reports import ValidationResult, first_matching_condition
from tariffmatch.runtime.sizing import repartition_if_small
from tariffmatch.runtime.skew import first_rows, join_lookup, join_skewed
from tariffmatch.schema import RANKING_COLUMNS, TOP_K, require_positive

PAIR_BATCH_SIZE = 16
FIRST_STAGE_RENAMES = {"rank": "first_rank", "score": "first_score"}

PairScorer = Callable[[list[tuple[str, str]]], np.ndarray]


@dataclass(frozen=True)
class PairModel:
    """Scores query-document text pairs. ``load()`` is called once per task and returns ``score(pairs)``."""

    load: Callable[[], PairScorer]
    batch_size: int = PAIR_BATCH_SIZE

    def __post_init__(self) -> None:
        require_positive(batch_size=self.batch_size)

    def score(self, query: Column, document: Column) -> Column:
        """Return the model's score as a column. A missing or non-finite score fails the job."""

        def score_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            score_pairs = self.load()
            for queries, documents in batches:
                pairs = list(
                    zip(_to_interned_strings(queries), _to_interned_strings(documents))
                )
                chunks = (
                    score_pairs(pairs[i : i + self.batch_size])
                    for i in range(0, len(pairs), self.batch_size)
                )
                scores = np.concatenate(
                    [np.asarray(chunk, np.float64).ravel() for chunk in chunks]
                )
                if len(scores) != len(pairs) or not np.isfinite(scores).all():
                    raise ValueError(
                        "the pair model must return one finite score for each pair"
                    )
                yield pa.array(scores)

        return F.arrow_udf(score_batches, "double")(query, document)


def _to_interned_strings(column: pa.Array) -> np.ndarray:
    """Convert an Arrow array to Python strings, with duplicate values sharing one object."""
    encoded = column.dictionary_encode()
    return encoded.dictionary.to_numpy(zero_copy_only=False)[encoded.indices.to_numpy()]


def candidate_pairs(
    shortlist: DataFrame, declarations: DataFrame, regulations: DataFrame
) -> ValidationResult:
    """Join ``query_text`` and ``document_text`` to each row of a ranking. Null and unknown ids are rejected."""
    queries = declarations.select(
        "declaration_id", declaration_text().alias("query_text")
    )
    documents = regulations.select(
        "regulation_id", or_empty("description").alias("document_text")
    )
    pairs = join_skewed(
        shortlist.withColumnsRenamed(FIRST_STAGE_RENAMES),
        queries,
        ["declaration_id"],
        "left",
    )
    pairs = join_lookup(pairs, documents, ["regulation_id"], "left")
    reason = first_matching_condition(
        {
            "unknown_declaration": F.col("query_text").isNull(),
            "unknown_regulation": F.col("document_text").isNull(),
        }
    )
    shortlist_cols = ["declaration_id", "regulation_id", "first_rank", "first_score"]
    return ValidationResult(
        pairs.filter(reason.isNull()).select(
            *shortlist_cols, "query_text", "document_text"
        ),
        pairs.filter(reason.isNotNull()).select(
            *shortlist_cols, reason.alias("reason")
        ),
    )


def rerank_pairs(pairs: DataFrame, order: Column, top_k: int = TOP_K) -> DataFrame:
    """Rerank each declaration's shortlisted pairs by ``order``, breaking ties by ascending ``first_rank``."""
    require_positive(top_k=top_k)
    return first_rows(
        pairs, ["declaration_id"], [order, "first_rank", "regulation_id"], top_k, "rank"
    )


def rerank(pairs: DataFrame, model: PairModel, top_k: int = TOP_K) -> DataFrame:
    """Rank the result of :func:`candidate_pairs` by a pair model's score, keeping ``first_rank``."""
    scored = pairs.withColumn(
        "score", model.score(F.col("query_text"), F.col("document_text"))
    )
    return rerank_pairs(scored, F.desc("score"), top_k).select(
        *RANKING_COLUMNS, "first_rank"
    )


def _join_pair_features(
    shortlist: DataFrame,
    declarations: DataFrame,
    query_cols: list[Column],
    regulations: DataFrame,
    document_cols: list[Column],
) -> DataFrame:
    """Compute feature columns once per declaration and once per regulation, and join them to a valid shortlist."""
    queries = repartition_if_small(declarations, "declaration_id").select(
        "declaration_id", *query_cols
    )
    pairs = shortlist.withColumnsRenamed(FIRST_STAGE_RENAMES).join(
        queries.hint("merge"), "declaration_id"
    )
    return join_lookup(
        pairs, regulations.select("regulation_id", *document_cols), ["regulation_id"]
    )


def rerank_shortlist(
    shortlist: DataFrame,
    declarations: DataFrame,
    regulations: DataFrame,
    model: PairModel | None = None,
    top_k: int = TOP_K,
) -> DataFrame:
    """Rerank a valid shortlist with ``model`` if given, otherwise by the fraction of query words in the document."""
    if model is not None:
        return rerank(
            candidate_pairs(shortlist, declarations, regulations).kept, model, top_k
        )
    query_words = F.array_distinct(words(declaration_text())).alias("asked")
    document_words = F.array_distinct(words(or_empty("description"))).alias("offered")
    overlap = F.size(F.array_intersect("asked", "offered")) / F.greatest(
        F.size("asked"), F.lit(1)
    )
    scored = _join_pair_features(
        shortlist, declarations, [query_words], regulations, [document_words]
    ).withColumn("score", overlap)
    return rerank_pairs(scored, F.desc("score"), top_k).select(
        *RANKING_COLUMNS, "first_rank"
    )


def add_text_comparison_flags(
    shortlist: DataFrame, declarations: DataFrame, regulations: DataFrame
) -> DataFrame:
    """Add columns comparing the declaration and regulation text of each pair in a valid shortlist.

    ``contradicted``
        The declaration states quantities in the unit of one of the regulation's limits, and none satisfies it.
    ``within_limits``
        The regulation sets limits, and each is satisfied by a declared quantity.
    ``denied``
        The declaration negates a phrase that the regulation affirms.
    ``excluded``
        The regulation negates a phrase that the declaration affirms.
    ``denied_alike``
        Both texts negate the same phrase.
    ``coverage``
        The fraction of the regulation's affirmed word stems that the declaration also affirms.

    Each text is parsed once, before the join, and only for the columns that are used downstream.
    """

    def extract_features(
        text: Column, prefix: str, quantity_filter: Callable[[Column], Column]
    ) -> list[Column]:
        return [
            F.array_distinct(F.filter(quantities(text), quantity_filter)).alias(
                f"{prefix}_quantities"
            ),
            denied_phrases(text).alias(f"{prefix}_denies"),
            affirmed_stems(text).alias(f"{prefix}_affirms"),
        ]

    query_cols = extract_features(
        declaration_text(), "declaration", lambda q: q["relation"] == "equal"
    )
    document_cols = extract_features(
        or_empty("description"), "regulation", lambda q: q["relation"] != "equal"
    )
    pairs = _join_pair_features(
        shortlist, declarations, query_cols, regulations, document_cols
    )
    declared_quantities = F.col("declaration_quantities")
    limits = F.col("regulation_quantities")

    def has_matching_unit(limit: Column) -> Column:
        return F.array_contains(declared_quantities["unit"], limit["unit"])

    def satisfies_limit(limit: Column) -> Column:
        is_lower_bound = limit["relation"] == "above"
        return F.exists(
            declared_quantities,
            lambda q: (q["unit"] == limit["unit"])
            & ((q["amount"] > limit["amount"]) == is_lower_bound),
        )

    def has_negation_conflict(negated_col: str, affirmed_col: str) -> Column:
        return F.exists(
            negated_col,
            lambda stems: F.forall(
                stems, lambda stem: F.array_contains(affirmed_col, stem)
            ),
        )

    shared_stem_count = F.size(
        F.array_intersect("declaration_affirms", "regulation_affirms")
    )
    comparisons = {
        "contradicted": F.exists(
            limits, lambda limit: has_matching_unit(limit) & ~satisfies_limit(limit)
        ),
        "within_limits": (F.size(limits) > 0) & F.forall(limits, satisfies_limit),
        "denied": has_negation_conflict("declaration_denies", "regulation_affirms"),
        "excluded": has_negation_conflict("regulation_denies", "declaration_affirms"),
        "denied_alike": F.arrays_overlap("declaration_denies", "regulation_denies"),
        "coverage": shared_stem_count
        / F.greatest(F.size("regulation_affirms"), F.lit(1)),
    }
    shortlist_cols = (FIRST_STAGE_RENAMES.get(name, name) for name in shortlist.columns)
    return pairs.select(
        *shortlist_cols,
        *(comparison.alias(name) for name, comparison in comparisons.items()),
    )


def demote_flagged_pairs(pairs: DataFrame, flag: str, top_k: int = TOP_K) -> DataFrame:
    """Rank pairs with a ``flag`` from :func:`add_text_comparison_flags` last, otherwise keeping first-stage order."""
    return rerank_pairs(pairs, F.asc(flag), top_k).select(
        "declaration_id", "rank", "regulation_id", "first_rank", flag
    )
