"""Rank declarations as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tariffmatch.operators.ranking_checks import require_valid_ranking
from tariffmatch.operators.search.index import Index
from tariffmatch.operators.search.rankers import Ranker
from tariffmatch.runtime.session import run_concurrently
from tariffmatch.runtime.workspace import cached
from tariffmatch.schema import RANKING_COLUMNS, REQUIRED_DECLARATION_COLUMNS, TOP_K
from tariffmatch.sources.feed import (
    VERSION_COLUMNS,
    get_latest_records,
    parse_lines,
    get_rejected_lines,
)
from tariffmatch.sources.keyed_table import KeyedTable
from tariffmatch.streaming.job import StreamingJob


class FeedRanking(StreamingJob):
    """Maintains the ranking for each declaration's latest record and quarantines invalid lines.

    Each ranking is stored with its record's version, and the table resolves to the latest one. Out-of-order records
    are therefore safe, the query is stateless, and a micro-batch does not need to read earlier output. Intermediate
    results are cached rather than written to storage, so they leave no files behind.
    """

    def __init__(
        self,
        index: Index,
        ranker: Ranker,
        out_dir: str | None = None,
        top_k: int = TOP_K,
    ) -> None:
        spark = index.corpus.sparkSession
        super().__init__(spark, out_dir)
        self.index = index
        self.ranker = ranker
        self.top_k = top_k
        self.lists = KeyedTable(
            spark, f"{self.out_dir}/predictions", ["declaration_id"], VERSION_COLUMNS
        )
        self.quarantine = KeyedTable(spark, f"{self.out_dir}/quarantine", ["line_id"])

    def write(self, batch: DataFrame) -> None:
        with cached(parse_lines(batch)) as parsed:
            rejected = get_rejected_lines(parsed).distinct()
            run_concurrently(
                batch.sparkSession,
                [lambda: self._rank(parsed), lambda: self.quarantine.upsert(rejected)],
            )

    def _rank(self, parsed: DataFrame) -> None:
        with (
            cached(
                get_latest_records(parsed).select(
                    *REQUIRED_DECLARATION_COLUMNS, *VERSION_COLUMNS
                )
            ) as records,
            cached(self.index.rank(records, self.ranker, self.top_k)) as ranking,
        ):
            require_valid_ranking(ranking, records, self.index.corpus, self.top_k)
            self.lists.upsert(
                ranking.join(
                    records.select("declaration_id", *VERSION_COLUMNS), "declaration_id"
                )
            )

    def result(self) -> DataFrame:
        """Return the current rankings, with the ``line_id`` of each row's source record."""
        return self.lists.read().select(*RANKING_COLUMNS, "line_id")
