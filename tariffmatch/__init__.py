"""Match customs declarations to tariff regulations on Spark, and evaluate match quality.

This module exports the ranking, validation and evaluation API. See :mod:`tariffmatch.operators` for additional
operators and :mod:`tariffmatch.plans` for prebuilt jobs.
"""

import sys

from pyspark import cloudpickle

from tariffmatch.functions.analyzers import (
    CHARACTERS,
    CHARACTERS_IN_WORDS,
    WORDS,
    WORDS_AND_PAIRS,
    Analyzer,
)
from tariffmatch.operators.embedding import ModelEncoder, WordVectorEncoder
from tariffmatch.operators.evaluation import score_ranking
from tariffmatch.operators.fusion import fuse_rankings
from tariffmatch.operators.ranking_checks import require_valid_ranking, validated
from tariffmatch.operators.reranking import PairModel, candidate_pairs, rerank
from tariffmatch.operators.search.index import Index
from tariffmatch.operators.search.rankers import (
    EstimatedRankFusion,
    RankFusion,
    TruncatedRankFusion,
    WeightedBlend,
)
from tariffmatch.operators.search.scorers import Bm25, Dense, StoredVectors, TfIdf
from tariffmatch.runtime.session import build_session

__all__ = [
    "CHARACTERS",
    "CHARACTERS_IN_WORDS",
    "WORDS",
    "WORDS_AND_PAIRS",
    "Analyzer",
    "Bm25",
    "Dense",
    "EstimatedRankFusion",
    "Index",
    "ModelEncoder",
    "PairModel",
    "RankFusion",
    "StoredVectors",
    "TfIdf",
    "TruncatedRankFusion",
    "WeightedBlend",
    "WordVectorEncoder",
    "build_session",
    "candidate_pairs",
    "fuse_rankings",
    "require_valid_ranking",
    "rerank",
    "score_ranking",
    "validated",
]

# Pickle the few functions that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
