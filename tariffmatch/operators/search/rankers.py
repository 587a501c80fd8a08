"""Ranking strategies that select the top-k documents per query from one or two scores per query-document pair.

Each strategy has two equivalent implementations. A tile that covers the full corpus produces the final rankings
directly. For a sharded corpus, each tile produces its local top documents and Spark merges them.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffmatch.functions.numbers import TIE_TOLERANCE, quantize_score
from tariffmatch.operators.fusion import RRF_CONSTANT, SIDES, ReciprocalRankFusion
from tariffmatch.operators.search import reducers
from tariffmatch.operators.search.corpus import Corpus, TermSource
from tariffmatch.operators.search.estimates import ApproximateScorer
from tariffmatch.operators.search.tiles import (
    TileReducer,
    ScoringFactory,
    score_sharded_corpus,
    can_broadcast,
    exact_scoring,
    pair_schema,
)
from tariffmatch.operators.search.vectors import Channel, VectorTable
from tariffmatch.runtime.skew import first_rows, join_skewed, apply_per_group
from tariffmatch.runtime.workspace import materialize, store
from tariffmatch.schema import require_positive

SCORES = ("lexical_score", "semantic_score")
BOTH_SCORES = "lexical_score double, semantic_score double"
CANDIDATES_PER_ROW = 1000


@dataclass(frozen=True)
class SearchInputs:
    """Query and corpus vector tables with the same channels."""

    queries: VectorTable
    corpus: VectorTable

    def reduce(self, reducer: TileReducer, values: str) -> DataFrame:
        """Apply ``reducer`` in one pass over the sharded corpus, where each tile covers a subset of the documents."""
        schema = pair_schema(self.queries.frame, self.corpus.frame, values)
        return score_sharded_corpus(self.queries, self.corpus, reducer, schema)

    def for_several_passes(self) -> SearchInputs:
        """Return the inputs with both vector tables persisted once, if each pass would otherwise persist them again."""
        return (
            self
            if can_broadcast(self.queries)
            else SearchInputs(self.queries.stored(), self.corpus.stored())
        )

    def knowing(self, query_metadata: DataFrame) -> SearchInputs:
        """Return the inputs with an earlier pass's results attached by ``query_id``, for use within the tiles."""
        return replace(
            self,
            queries=self.queries.carrying(
                materialize(query_metadata.withColumnRenamed("query_id", "id"))
            ),
        )


class Ranker(ABC):
    """Base ranker. Outputs ``query_id``, ``doc_id``, ``rank`` and ``score``, followed by the ``details`` columns."""

    details: ClassVar[tuple[str, ...]] = ()

    @property
    @abstractmethod
    def scorers(self) -> tuple[Scorer, ...]:
        """The scorers this ranker requires, in the order of a tile's score matrices."""

    @property
    def scoring(self) -> ScoringFactory:
        """The factory a task uses to compute tile scores for its in-memory corpus."""
        return exact_scoring

    @abstractmethod
    def lister(self, top_k: int) -> TileReducer:
        """Return a reducer that computes the top-k rankings from a tile covering the full corpus."""

    @abstractmethod
    def merge(self, search: SearchInputs, top_k: int) -> DataFrame:
        """Compute the top-k rankings over a sharded corpus."""


class FittedScorer(ABC):
    """Vectorizes a corpus and queries. A query-document pair's score is the dot product of its two vectors."""

    @abstractmethod
    def corpus_channel(self) -> Channel: ...

    @abstractmethod
    def query_channel(self, queries: DataFrame, fields: Sequence[str]) -> Channel: ...

    def may_fit_broadcast(self) -> bool:
        """Return False if the corpus vectors are already known to be too large to broadcast."""
        return True

    def for_shards(self, queries: DataFrame, fields: Sequence[str]) -> FittedScorer:
        """Return an equivalent scorer for these queries with a lower cost per pass over a sharded corpus."""
        return self


class Scorer(Ranker):
    """Computes one score per pair. As a ranker, sorts by that score at nine decimals, then by ascending document id."""

    @abstractmethod
    def fit(self, corpus: Corpus) -> FittedScorer:
        """Fit the scorer to the corpus."""

    @abstractmethod
    def vector_bytes(self, documents: DataFrame) -> Column:
        """Return an upper bound on a document vector's size in bytes. Raises if a required column is missing."""

    @property
    def term_sources(self) -> list[TermSource]:
        """The term sources whose frequencies :meth:`fit` requests from the corpus."""
        return []

    @property
    def scorers(self) -> tuple[Scorer, ...]:
        return (self,)

    def lister(self, top_k: int) -> TileReducer:
        return partial(reducers.list_nearest, top_k=top_k)

    def merge(self, search: SearchInputs, top_k: int) -> DataFrame:
        return merge_top_k(
            search.reduce(self.lister(top_k), ranking_value_schema(self)), top_k
        )


@dataclass(frozen=True)
class WeightedBlend(Ranker):
    """A weighted sum of two scores, each normalized by its per-query maximum. Ties are broken by ``first``."""

    first: Scorer
    second: Scorer
    first_weight: float = 0.5
    second_weight: float = 0.5

    details = ("first_score double", "second_score double")

    @property
    def scorers(self) -> tuple[Scorer, ...]:
        return self.first, self.second

    def lister(self, top_k: int) -> TileReducer:
        return partial(
            reducers.list_blended,
            top_k=top_k,
            weights=(self.first_weight, self.second_weight),
        )

    def merge(self, search: SearchInputs, top_k: int) -> DataFrame:
        """Compute both per-query maximum scores in one corpus pass, then normalize and blend in a second."""
        search = search.for_several_passes()
        max_exprs = (
            F.max(score).alias(f"peak_{index}") for index, score in enumerate(SCORES)
        )
        max_scores = (
            _top_candidates_per_side(search, depth=1)
            .groupBy("query_id")
            .agg(*max_exprs)
        )
        tile_rankings = search.knowing(max_scores).reduce(
            self.lister(top_k), ranking_value_schema(self)
        )
        return merge_top_k(tile_rankings, top_k, _score_desc(F.col("first_score")))


@dataclass(frozen=True)
class RankFusion(Ranker):
    """Reciprocal rank fusion of two *complete* rankings. Ties are broken by the better lexical rank."""

    lexical: Scorer
    semantic: Scorer
    constant: int = RRF_CONSTANT

    details = (
        "lexical_rank bigint",
        "semantic_rank bigint",
        "lexical_score double",
        "semantic_score double",
    )

    def __post_init__(self) -> None:
        require_positive(constant=self.constant)

    @property
    def scorers(self) -> tuple[Scorer, ...]:
        return self.lexical, self.semantic

    def _depth(self, top_k: int) -> int:
        """Return a depth within which every fused top-k document appears in at least one of the two rankings.

        The top k documents of either ranking each score more than 1 / (c + k), and a document ranked beyond
        c + 2k - 1 in both rankings scores at most that.
        """
        return self.constant + 2 * top_k - 1

    def lister(self, top_k: int) -> TileReducer:
        return partial(
            reducers.list_fused,
            top_k=top_k,
            constant=self.constant,
            depth=self._depth(top_k),
        )

    def merge(self, search: SearchInputs, top_k: int) -> DataFrame:
        """Retrieve candidates in one corpus pass, then compute their exact ranks in a second."""
        search = search.for_several_passes()
        return self._best(
            self._place(
                search, _top_candidates_per_side(search, self._depth(top_k)), F.lit(0)
            ),
            top_k,
        )

    def locator(self) -> TileReducer:
        """Like :meth:`lister`, but the reducer emits each query's top document and its ``target``, at any rank."""
        return partial(reducers.locate_fused, constant=self.constant)

    def locate(self, search: SearchInputs) -> DataFrame:
        """Return each query's top document and target over a sharded corpus, as :meth:`locator` does for a tile.

        A document that reaches the target's fused score s ranks within the top 2 / s - c of at least one ranking,
        which is about twice the target's better rank. Only those candidates are retrieved, regardless of the
        target's rank in the other ranking.
        """
        search = search.for_several_passes()
        targets = materialize(
            self._place(
                search, search.reduce(reducers.target_scores, BOTH_SCORES), F.lit(0)
            )
        )
        depths = targets.select(
            "query_id", F.ceil(2 / F.col("score") - self.constant).alias("depth")
        )
        tile_candidates = store(
            search.knowing(depths).reduce(
                reducers.rivals, f"{BOTH_SCORES}, side bigint"
            )
        )
        side_sort_keys = _side_sort_keys()
        ranked_by_side = apply_per_group(
            tile_candidates,
            ["query_id", "side"],
            lambda df, groups: groups.number(df, "place", side_sort_keys),
        )
        candidates = store(
            join_skewed(ranked_by_side, depths, ["query_id"]).filter("place <= depth")
        )
        bucket_counts = candidates.groupBy("query_id").agg(
            F.ceil(F.count("*") / CANDIDATES_PER_ROW).alias("parts")
        )
        fused = self._place(
            search,
            join_skewed(candidates, bucket_counts, ["query_id"]),
            F.pmod(F.xxhash64("doc_id"), "parts"),
        )

        sort_keys = ReciprocalRankFusion(self.constant).order()
        ranked = store(
            apply_per_group(
                store(fused),
                ["query_id"],
                lambda df, groups: groups.number(df, "rank", sort_keys),
            )
        )
        outranked_targets = ranked.filter("rank > 1").join(
            targets, ["query_id", "doc_id"], "left_semi"
        )
        return ranked.filter("rank = 1").unionByName(outranked_targets)

    def _place(self, search: SearchInputs, pairs: DataFrame, part: Column) -> DataFrame:
        """Compute exact ranks and fused scores for ``pairs`` by counting the documents that outrank each one.

        Each query's candidates are collected into one array per ``part`` bucket.
        """
        candidate_set = F.collect_set(F.struct("doc_id", *SCORES)).alias("candidates")
        candidates = (
            pairs.withColumn("part", part)
            .groupBy("query_id", "part")
            .agg(candidate_set)
        )
        value_schema = f"{BOTH_SCORES}, lexical_ahead bigint, semantic_ahead bigint"
        preceding_counts = search.knowing(candidates).reduce(
            reducers.count_ahead, value_schema
        )
        return self._fuse(
            preceding_counts, [F.sum(f"{side}_ahead") + 1 for side in SIDES]
        )

    def _fuse(
        self, partial_results: DataFrame, rank_exprs: Sequence[Column]
    ) -> DataFrame:
        pairs = partial_results.groupBy("query_id", "doc_id").agg(
            *(rank.alias(f"{side}_rank") for side, rank in zip(SIDES, rank_exprs)),
            *(F.max(score).alias(score) for score in SCORES),
        )
        return pairs.withColumn("score", ReciprocalRankFusion(self.constant).score())

    def _best(self, pairs: DataFrame, top_k: int) -> DataFrame:
        return first_rows(
            pairs,
            ["query_id"],
            ReciprocalRankFusion(self.constant).order(),
            top_k,
            "rank",
        )


@dataclass(frozen=True)
class TruncatedRankFusion(RankFusion):
    """Approximates :class:`RankFusion` using the top ``depth`` documents of each ranking.

    A document beyond that cutoff is assigned a rank of twice the depth. Neither ranking is fully sorted, and a
    sharded corpus is scored once instead of twice.
    """

    depth: int = 100

    def __post_init__(self) -> None:
        require_positive(constant=self.constant, depth=self.depth)

    def _depth(self, top_k: int) -> int:
        return max(self.depth, top_k)

    def lister(self, top_k: int) -> TileReducer:
        return partial(super().lister(top_k), beyond=2 * self._depth(top_k))

    def merge(self, search: SearchInputs, top_k: int) -> DataFrame:
        depth = self._depth(top_k)
        side_rank = F.col("place").cast("long")
        rank_exprs = [
            F.min(F.when(F.col("side") == side, side_rank).otherwise(2 * depth))
            for side in (0, 1)
        ]
        return self._best(
            self._fuse(_top_candidates_per_side(search, depth), rank_exprs), top_k
        )


@dataclass(frozen=True)
class EstimatedRankFusion(TruncatedRankFusion):
    """Approximates :class:`RankFusion`, computing exact scores for only ``rescored`` documents per query.

    Both scores are estimated from ``axes`` principal components of the corpus. The documents with the highest sum
    of estimates are rescored exactly; the rest remain in the rankings with their estimated scores. For a sharded
    corpus, no single task can compute the components, so ranking falls back to :class:`TruncatedRankFusion`.
    """

    axes: int = 128
    rescored: int = 48

    def __post_init__(self) -> None:
        require_positive(
            constant=self.constant,
            depth=self.depth,
            axes=self.axes,
            rescored=self.rescored,
        )

    @property
    def scoring(self) -> ScoringFactory:
        return partial(ApproximateScorer, axes=self.axes, rescored=self.rescored)


def ranking_value_schema(ranker: Ranker | None = None) -> str:
    """Return the DDL schema of the columns that follow ``query_id`` and ``doc_id`` in a ranker's output."""
    return ", ".join(("rank int", "score double", *(ranker.details if ranker else ())))


def _score_desc(score: Column) -> Column:
    return quantize_score(score).desc()


def merge_top_k(lists: DataFrame, top_k: int, *ties: Column) -> DataFrame:
    """Merge per-tile rankings into a single top-k ranking for each query."""
    merged = first_rows(
        lists,
        ["query_id"],
        [_score_desc(F.col("score")), *ties, "doc_id"],
        top_k,
        "rank",
    )
    running_min = F.min("score").over(Window.partitionBy("query_id").orderBy("rank"))
    ordering_error = F.raise_error("a list is out of order by more than a tie")
    return merged.withColumn(
        "score",
        F.when(F.col("score") - running_min > TIE_TOLERANCE, ordering_error).otherwise(
            running_min
        ),
    )


def _side_sort_keys() -> list[Column]:
    side_score = F.when(F.col("side") == 0, F.col("lexical_score")).otherwise(
        F.col("semantic_score")
    )
    return [_score_desc(side_score), F.col("doc_id")]


def _top_candidates_per_side(search: SearchInputs, depth: int) -> DataFrame:
    """Return the top ``depth`` documents of both rankings per query, with their ``side``, ``place`` and scores."""
    tile_candidates = search.reduce(
        partial(reducers.leaders, depth=depth), f"{BOTH_SCORES}, side bigint"
    )
    return first_rows(
        tile_candidates, ["query_id", "side"], _side_sort_keys(), depth, "place"
    )
