"""Search index over a document corpus."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffmatch.operators.search import tiles
from tariffmatch.operators.search.corpus import Corpus
from tariffmatch.operators.search.rankers import (
    FittedScorer,
    Ranker,
    RankFusion,
    Scorer,
    SearchInputs,
    ranking_value_schema,
)
from tariffmatch.operators.search.tiles import (
    TileReducer,
    ScoringFactory,
    Tile,
    exact_scoring,
)
from tariffmatch.operators.search.vectors import Channel, VectorTable
from tariffmatch.runtime.session import run_concurrently
from tariffmatch.runtime.sizing import BROADCAST_BYTES, column_bytes
from tariffmatch.runtime.skew import join_lookup
from tariffmatch.schema import DECLARATION_TEXT_COLUMNS, TOP_K, require_columns

T = TypeVar("T")

# Approximate size of a vocabulary row relative to a vector entry. A vocabulary has at most one row per entry.
VOCABULARY_FACTOR = 8


class Index:
    """Ranks the documents of one corpus for any number of queries.

    Scorers are fitted on first use and cached, so an index can be reused across rankers and streaming
    micro-batches. If the corpus vectors fit the broadcast limit, ranking is a single pass over the queries without
    a shuffle; otherwise the corpus stays sharded. ``sharded=True`` forces sharding regardless of size, which suits
    a few queries against a growing corpus.

    Ties are broken by ascending document id, or by ``order_column`` if given, which must also be unique.
    """

    def __init__(
        self,
        corpus: DataFrame,
        doc_id: str = "regulation_id",
        query_id: str = "declaration_id",
        query_fields: Sequence[str] = DECLARATION_TEXT_COLUMNS,
        order_column: str | None = None,
        sharded: bool = False,
    ) -> None:
        require_columns(corpus, [doc_id, order_column or doc_id])
        self.corpus = corpus
        self.doc_id = doc_id
        self.query_id = query_id
        self._query_fields = tuple(query_fields)
        self._sharded = sharded
        self._documents = corpus.withColumn("id", F.col(order_column or doc_id))
        self._facts = Corpus(self._documents)
        self._true_ids = (
            corpus.select(order_column, doc_id).toDF("doc_id", "true_id")
            if order_column
            else None
        )
        self._fitted: dict[Scorer, FittedScorer] = {}
        self._held: dict[tuple[Scorer, ...], Broadcast | None] = {}

    @property
    def size(self) -> int:
        """The number of documents."""
        return self._facts.size

    def rank(
        self,
        queries: DataFrame,
        ranker: Ranker,
        top_k: int = TOP_K,
        details: bool = False,
    ) -> DataFrame:
        """Return exactly ``top_k`` rows per query, with the query id, ``rank``, document id and ``score``.

        Results are padded with zero-score documents. ``details`` adds the component scores and ranks of a fusion.
        """
        broadcast_corpus = self._held_corpus(ranker.scorers, top_k)
        inputs = self._search(queries, ranker.scorers)
        if broadcast_corpus is None:
            rankings = ranker.merge(inputs, top_k)
        else:
            rankings = self._in_one_pass(
                inputs,
                broadcast_corpus,
                ranker.lister(top_k),
                ranking_value_schema(ranker),
                ranker.scoring,
            )
        return self._named(rankings, _detail_column_names(ranker) if details else [])

    def rank_many(
        self, queries: DataFrame, runs: Mapping[str, tuple[Ranker, int]]
    ) -> DataFrame:
        """Compute a ranking for each ``(ranker, top_k)`` in ``runs``, labeled by a ``run_name`` column.

        With a broadcast corpus and exact scoring, the queries are read once and shared scores are computed once.
        """
        scorers = tuple(
            dict.fromkeys(
                scorer for ranker, _ in runs.values() for scorer in ranker.scorers
            )
        )
        broadcast_corpus = self._held_corpus(
            scorers, *(top_k for _, top_k in runs.values())
        )
        if broadcast_corpus is None or any(
            ranker.scoring is not exact_scoring for ranker, _ in runs.values()
        ):
            rankings = (
                self.rank(queries, *run).withColumn("run_name", F.lit(name))
                for name, run in runs.items()
            )
            return functools.reduce(DataFrame.unionByName, rankings)

        run_reducers = {
            name: (
                ranker.lister(top_k),
                [scorers.index(scorer) for scorer in ranker.scorers],
            )
            for name, (ranker, top_k) in runs.items()
        }
        inputs = self._search(queries, scorers)
        reducer = functools.partial(_rank_tile_per_run, listers=run_reducers)
        return self._named(
            self._in_one_pass(
                inputs,
                broadcast_corpus,
                reducer,
                f"{ranking_value_schema()}, run_name string",
            ),
            ["run_name"],
        )

    def locate(
        self, queries: DataFrame, fusion: RankFusion, target_column: str
    ) -> DataFrame:
        """Like :meth:`rank` with details, but return each query's top result and the document in ``target_column``.

        The target's ranks are exact over the whole corpus. Queries whose target is not in the corpus are dropped.
        """
        broadcast_corpus = self._held_corpus(fusion.scorers, 1)
        target_lookup = self._documents.select(
            F.col(self.doc_id).alias(target_column), F.col("id").alias("target")
        )
        inputs = self._search(
            join_lookup(queries, target_lookup, [target_column]),
            fusion.scorers,
            carried=("target",),
        )
        if broadcast_corpus is None:
            rankings = fusion.locate(inputs)
        else:
            rankings = self._in_one_pass(
                inputs, broadcast_corpus, fusion.locator(), ranking_value_schema(fusion)
            )
        return self._named(rankings, _detail_column_names(fusion))

    def _fit(
        self, scorers: tuple[Scorer, ...], callback: Callable[[FittedScorer], T]
    ) -> list[T]:
        """Fit any uncached scorers concurrently and return the result of ``callback`` for each scorer."""

        def fit_and_apply(scorer: Scorer) -> T:
            if scorer not in self._fitted:
                self._fitted[scorer] = scorer.fit(self._facts)
            return callback(self._fitted[scorer])

        unique_scorers = list(dict.fromkeys(scorers))
        results = run_concurrently(
            self.corpus.sparkSession,
            (functools.partial(fit_and_apply, scorer) for scorer in unique_scorers),
        )
        return [results[unique_scorers.index(scorer)] for scorer in scorers]

    def _held_corpus(
        self, scorers: tuple[Scorer, ...], *top_k_values: int
    ) -> Broadcast | None:
        """Validate ``top_k_values``, prepare the scorers and return the broadcast corpus, or None if it is sharded."""
        is_cache_miss = scorers not in self._held
        broadcast_limit = BROADCAST_BYTES.get(self.corpus.sparkSession)
        row_bytes = column_bytes(self._documents, ["id"]) + sum(
            s.vector_bytes(self._documents) for s in scorers
        )
        vector_bytes = (
            self._facts.measure(row_bytes)
            if is_cache_miss and not self._sharded
            else math.inf
        )
        for top_k in top_k_values:
            if not 1 <= top_k <= self.size:
                raise ValueError(
                    f"top_k must be between 1 and the number of documents ({self.size}), not {top_k}"
                )
        if is_cache_miss:
            sources = (source for scorer in scorers for source in scorer.term_sources)
            self._facts.count_terms(
                sources, is_small=vector_bytes * VOCABULARY_FACTOR <= broadcast_limit
            )
            broadcast_corpus = None
            if vector_bytes <= broadcast_limit and all(
                self._fit(scorers, lambda fitted: fitted.may_fit_broadcast())
            ):
                channels = (self._fitted[scorer].corpus_channel() for scorer in scorers)
                broadcast_corpus = tiles.held(
                    VectorTable(self._documents, _numbered(channels))
                )
            self._held[scorers] = broadcast_corpus
        return self._held[scorers]

    def _search(
        self,
        queries: DataFrame,
        scorers: tuple[Scorer, ...],
        carried: tuple[str, ...] = (),
    ) -> SearchInputs:
        require_columns(queries, [self.query_id])
        keyed_queries = queries.withColumn("id", F.col(self.query_id))
        is_broadcast = self._held[scorers] is not None

        def build_channels(fitted: FittedScorer) -> tuple[Channel, Channel]:
            fitted = (
                fitted
                if is_broadcast
                else fitted.for_shards(keyed_queries, self._query_fields)
            )
            return (
                fitted.query_channel(keyed_queries, self._query_fields),
                fitted.corpus_channel(),
            )

        query_channels, corpus_channels = map(
            _numbered, zip(*self._fit(scorers, build_channels))
        )
        return SearchInputs(
            VectorTable(keyed_queries, query_channels, carried),
            VectorTable(self._documents, corpus_channels),
        )

    def _in_one_pass(
        self,
        inputs: SearchInputs,
        broadcast_corpus: Broadcast,
        reducer: TileReducer,
        value_schema: str,
        scoring: ScoringFactory = exact_scoring,
    ) -> DataFrame:
        schema = tiles.pair_schema(inputs.queries.frame, self._documents, value_schema)
        return tiles.score_with_broadcast_corpus(
            inputs.queries, broadcast_corpus, reducer, schema, scoring
        )

    def _named(self, rankings: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
        doc_id_col = F.col("doc_id")
        if self._true_ids is not None:
            rankings = join_lookup(rankings, self._true_ids, ["doc_id"])
            doc_id_col = F.col("true_id")
        query_id_col = F.col("query_id").alias(self.query_id)
        rank_col = F.col("rank").cast("int")
        return rankings.select(
            query_id_col,
            rank_col,
            doc_id_col.alias(self.doc_id),
            "score",
            *extra_columns,
        )


def _numbered(channels: Iterable[Channel]) -> dict[str, Channel]:
    return {f"channel_{i}": channel for i, channel in enumerate(channels)}


def _detail_column_names(ranker: Ranker) -> list[str]:
    return [detail.split()[0] for detail in ranker.details]


def _rank_tile_per_run(
    tile: Tile, listers: Mapping[str, tuple[TileReducer, list[int]]]
) -> pa.RecordBatch:
    batches = []
    for name, (reducer, channel_indices) in listers.items():
        batch = reducer(tile._replace(scores=[tile.scores[i] for i in channel_indices]))
        batch = batch.select(["query_id", "doc_id", "rank", "score"])
        batches.append(batch.append_column("run_name", pa.repeat(name, len(batch))))
    return pa.concat_batches(batches)
