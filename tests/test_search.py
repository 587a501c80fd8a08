"""Tests for index ranking: known results, brute-force references, and consistency across execution strategies."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tariffmatch import (
    CHARACTERS,
    CHARACTERS_IN_WORDS,
    WORDS,
    Bm25,
    Dense,
    Index,
    ModelEncoder,
    RankFusion,
    TfIdf,
    TruncatedRankFusion,
    WeightedBlend,
    WordVectorEncoder,
)
from tariffmatch.operators.search import estimates, rankers, reducers, tiles
from tariffmatch.plans import ranking
from tariffmatch.runtime import sizing
from tariffmatch.runtime.workspace import store
from tariffmatch.sources.tables import read_tables
from tests import plain
from tests.support import physical_plan, rows

CORPUS = ["труба стальная", "вал шарнирный", "вал шарнирный", "колесо мебельное", None]
QUERIES = ["Труба и фланец", "вал вал труба", "сурими"]


def build_index(spark, texts, **options):
    corpus = store(
        spark.createDataFrame(
            list(enumerate(texts)), "doc int, description string"
        ).coalesce(2)
    )
    return Index(
        corpus, doc_id="doc", query_id="query", query_fields=["text"], **options
    )


def make_queries_df(spark, texts):
    return store(
        spark.createDataFrame(
            list(enumerate(texts)), "query int, text string"
        ).coalesce(1)
    )


def collect_doc_scores(rankings):
    return [(doc, round(score, 6)) for _, _, doc, score in rows(rankings)]


def generate_phrases(count, seed):
    rng = random.Random(seed)
    words = [
        "вал",
        "валы",
        "труба",
        "трубка",
        "сталь",
        "стальной",
        "колесо",
        "насос",
        "насосный",
        "и",
    ]
    return [" ".join(rng.choices(words, k=rng.randint(0, 5))) for _ in range(count)]


def test_word_tfidf_pads_with_zero_scores_and_breaks_ties_by_id(spark):
    assert collect_doc_scores(
        build_index(spark, CORPUS).rank(make_queries_df(spark, QUERIES), TfIdf(), 3)
    ) == [
        *[(0, 0.707107), (1, 0), (2, 0)],
        *[(1, 0.601043), (2, 0.601043), (0, 0.372488)],
        *[(0, 0), (1, 0), (2, 0)],
    ]


def test_bm25_counts_repeated_query_terms(spark):
    rankings = build_index(spark, CORPUS).rank(
        make_queries_df(spark, QUERIES[:2]), Bm25(), 3
    )
    assert collect_doc_scores(rankings) == [
        (0, 0.987517),
        (1, 0),
        (2, 0),
        (0, 0.987517),
        (1, 0.604894),
        (2, 0.604894),
    ]


def test_bm25_ranks_unmatched_document_above_negative_scores(spark):
    rankings = build_index(spark, ["aa bb", "aa bb", "aa"]).rank(
        make_queries_df(spark, ["bb"]), Bm25(), 3
    )
    assert collect_doc_scores(rankings) == [(2, 0), (0, -0.281736), (1, -0.281736)]


def test_empty_vocabulary_still_returns_top_k_results(spark):
    rankings = build_index(spark, [None, " "]).rank(
        make_queries_df(spark, ["вал"]), WeightedBlend(Bm25(), TfIdf(CHARACTERS)), 2
    )
    assert collect_doc_scores(rankings) == [(0, 0), (1, 0)]


def test_order_column_breaks_ties(spark):
    corpus = build_index(spark, CORPUS).corpus.withColumn("position", -F.col("doc"))
    index = Index(corpus, "doc", "query", ["text"], order_column="position")
    assert [
        doc
        for doc, _ in collect_doc_scores(
            index.rank(make_queries_df(spark, ["вал"]), TfIdf(), 4)
        )
    ] == [2, 1, 4, 3]


@pytest.mark.parametrize("route", ["held corpus", "held queries", "paired blocks"])
def test_fusion_uses_exact_global_ranks(spark, settings, monkeypatch, route):
    documents = generate_phrases(300, seed=1)
    queries = generate_phrases(12, seed=2)
    constant = 5
    if route == "paired blocks":
        settings(
            {sizing.BROADCAST_BYTES.setting: 1, sizing.BLOCK_BYTES.setting: 20_000}
        )
    monkeypatch.setattr(tiles, "QUERY_GROUP_ROWS", 5)
    monkeypatch.setattr(tiles, "WIDE_TILE_CELLS", 500)
    monkeypatch.setattr(tiles, "TILE_CELLS", 100)
    fusion = RankFusion(TfIdf(CHARACTERS), TfIdf(WORDS), constant)
    rankings = build_index(spark, documents, sharded=route != "held corpus").rank(
        make_queries_df(spark, queries), fusion, 4, True
    )

    expected = []
    score_matrices = [
        plain.tfidf_cosines(queries, documents, analyzer)
        for analyzer in (CHARACTERS, WORDS)
    ]
    for query in range(len(queries)):
        char_ranks, word_ranks = (
            np.argsort(plain.order(scores[query])) + 1 for scores in score_matrices
        )
        fused = 1 / (constant + char_ranks) + 1 / (constant + word_ranks)
        top_docs = np.lexsort((char_ranks, -fused))[:4]
        expected += [
            (query, i + 1, doc, fused[doc], char_ranks[doc], word_ranks[doc])
            for i, doc in enumerate(top_docs)
        ]
    assert rows(rankings.drop("lexical_score", "semantic_score")) == expected


def test_locates_low_ranked_targets_in_broadcast_and_sharded_corpus(spark, monkeypatch):
    monkeypatch.setattr(rankers, "CANDIDATES_PER_ROW", 40)
    documents = generate_phrases(200, seed=6)
    fusion = RankFusion(TfIdf(CHARACTERS), Bm25())
    queries = make_queries_df(spark, generate_phrases(12, seed=7)).withColumn(
        "wanted", F.col("query") * 19
    )
    broadcast_index = build_index(spark, documents)
    full_rankings = broadcast_index.rank(
        queries.filter("wanted < 200"), fusion, 200, details=True
    )
    columns = "query", "rank", "doc", "lexical_rank", "semantic_rank"
    for index in (broadcast_index, build_index(spark, documents, sharded=True)):
        located = index.locate(queries, fusion, "wanted")
        assert rows(located, *columns) == rows(
            full_rankings.filter("rank = 1 or doc = query * 19"), *columns
        )


def test_thousands_of_queries_do_not_materialize_or_shuffle_corpus(spark):
    documents = generate_phrases(60, seed=8)
    queries = make_queries_df(spark, generate_phrases(5000, seed=9))
    index = build_index(spark, documents, sharded=True)
    rankings = index.rank(queries, Bm25(), 2)
    assert sorted(rankings.inputFiles()) == sorted(
        index.corpus.inputFiles()
    ) and "CoGroup" not in physical_plan(rankings)
    assert collect_doc_scores(rankings) == collect_doc_scores(
        build_index(spark, documents).rank(queries, Bm25(), 2)
    )


def test_candidate_set_stays_small_when_one_scorer_misses_target(spark, monkeypatch):
    row_counts = []

    def store_and_count(df):
        row_counts.append((stored := store(df)).count())
        return stored

    monkeypatch.setattr(rankers, "store", store_and_count)
    index = build_index(
        spark, [*generate_phrases(2000, seed=10), "фланцевый"], sharded=True
    )
    query = make_queries_df(spark, ["фланцы"]).withColumn("wanted", F.lit(2000))
    located = index.locate(query, RankFusion(Bm25(), TfIdf(CHARACTERS)), "wanted")
    assert rows(located.filter("doc = 2000"), "lexical_rank", "semantic_rank") == [
        (2001, 1)
    ]
    assert max(row_counts) < 300


def test_scores_are_clamped_only_within_tie_tolerance(monkeypatch):
    def get_top_two_scores(*scores):
        tile = tiles.Tile(
            pa.record_batch({"id": [0]}), pa.array([0, 1]), [np.array([scores])]
        )
        return reducers.list_nearest(tile, 2)["score"].to_pylist()

    assert get_top_two_scores(0.5, 0.5 + 1e-12) == [0.5, 0.5]
    monkeypatch.setattr(
        reducers, "ordered_columns", lambda scores, depth: np.array([[0, 1]])
    )
    with pytest.raises(ValueError, match="out of order"):
        get_top_two_scores(0.5, 0.5 + 1e-8)


@pytest.mark.parametrize(
    "scorer", [Bm25(), TfIdf(CHARACTERS_IN_WORDS)], ids=["bm25", "cosine"]
)
def test_vocabulary_too_large_to_broadcast_is_pruned_to_query_terms(
    spark, settings, scorer
):
    documents = [
        f"{text} редкое{n} слово{n % 40}" if text else None
        for n, text in enumerate(generate_phrases(300, seed=5))
    ]
    queries = make_queries_df(spark, ["вал слово7", "сталь неизвестная", None])
    expected = collect_doc_scores(build_index(spark, documents).rank(queries, scorer))
    settings({sizing.BROADCAST_BYTES.setting: 10_000})
    rankings = build_index(spark, documents).rank(queries, scorer)
    assert "vector" not in physical_plan(rankings)
    assert collect_doc_scores(rankings) == expected


def test_rank_many_on_broadcast_corpus_uses_one_pass_and_matches_sharded(spark):
    documents = generate_phrases(120, seed=3)
    queries = make_queries_df(spark, generate_phrases(10, seed=4))
    char_tfidf = TfIdf(CHARACTERS_IN_WORDS)
    runs = {
        "blend": (WeightedBlend(Bm25(), char_tfidf, 0.3, 0.7), 5),
        "cut": (TruncatedRankFusion(char_tfidf, Bm25(), depth=8), 3),
    }
    broadcast_df, sharded_df = (
        build_index(spark, documents, sharded=flag).rank_many(queries, runs)
        for flag in (False, True)
    )
    assert physical_plan(broadcast_df).count("MapInArrow") == 1
    assert rows(broadcast_df.drop("score")) == rows(sharded_df.drop("score"))


def test_rankings_do_not_depend_on_partitioning_batch_size_case_or_top_k(
    spark, awkward_dir
):
    declarations, regulations, words = read_tables(
        spark, awkward_dir, "declarations", "regulations", "encoder_words"
    )
    baseline = Index(regulations).rank(
        declarations, ranking.hybrid(WordVectorEncoder(words))
    )
    uppercased = declarations.withColumn("g31_1", F.upper("g31_1")).repartition(7)
    actual = Index(regulations.repartition(3)).rank(
        uppercased, ranking.hybrid(WordVectorEncoder(words, batch_size=1)), 56
    )
    assert rows(actual.filter("rank <= 10")) == rows(baseline)


def test_ranking_large_inputs_prunes_columns_and_avoids_shuffle(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(sizing, "ROW_GROUP_BYTES", 0)
    declarations, regulations, words = read_tables(
        spark, awkward_dir, "declarations", "regulations", "encoder_words"
    )
    plan = physical_plan(
        Index(regulations).rank(declarations, ranking.hybrid(WordVectorEncoder(words)))
    )
    assert "Exchange" not in plan
    assert (
        "ReadSchema: struct<declaration_id:string,g31_1:string,desc_extention:string>"
        in plan
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_fusion_is_close_to_exact_and_rescores_few_pairs(
    spark, data_root, monkeypatch, scale
):
    scored_pairs = spark.sparkContext.accumulator(0)
    paired_products = estimates.paired_products

    def count_and_score(queries, documents, candidates):
        scored_pairs.add(candidates.size)
        return paired_products(queries, documents, candidates)

    monkeypatch.setattr(estimates, "paired_products", count_and_score)
    data_dir = str(data_root / scale)
    exact, approx = (
        rows(job(spark, data_dir))
        for job in (ranking.rank_hybrid, ranking.rank_hybrid_approx)
    )
    assert len(
        {(d, r) for d, _, r, _ in exact} & {(d, r) for d, _, r, _ in approx}
    ) >= 0.9 * len(exact)
    assert (
        np.mean([a[2] == b[2] for a, b in zip(exact, approx, strict=True) if a[1] == 1])
        >= 0.95
    )
    brute_force_count = 2 * len(exact) / 10 * len(plain.read(data_dir, "regulations"))
    assert 0 < scored_pairs.value < brute_force_count / 15


def test_custom_encoder_receives_prefixed_batches_and_recovers_on_task_retry(spark):
    def load_model():
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

        def encode(texts):
            assert len(texts) <= 2 and all(
                text.startswith(("query: ", "passage: ")) for text in texts
            )
            return np.array([[3 * ("вал" in text), 4] for text in texts])

        return encode

    rankings = build_index(spark, CORPUS).rank(
        make_queries_df(spark, ["вал"]),
        Dense(ModelEncoder(load_model, 2, batch_size=2)),
        3,
    )
    assert collect_doc_scores(rankings) == [(1, 1), (2, 1), (0, 0.8)]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1])
def test_two_passes_over_sharded_corpus_encode_each_document_once(
    spark, settings, broadcast_bytes
):
    settings({sizing.BROADCAST_BYTES.setting: broadcast_bytes})
    encode_count = spark.sparkContext.accumulator(0)

    def encode(texts):
        encode_count.add(texts.count("passage: труба стальная"))
        return np.array([[len(text), 20] for text in texts])

    fusion = RankFusion(TfIdf(), Dense(ModelEncoder(lambda: encode, 2)))
    queries = make_queries_df(spark, QUERIES)
    sharded_scores = collect_doc_scores(
        build_index(spark, CORPUS, sharded=True).rank(queries, fusion, 3)
    )
    assert encode_count.value == 1
    assert sharded_scores == collect_doc_scores(
        build_index(spark, CORPUS).rank(queries, fusion, 3)
    )


def test_non_finite_embedding_fails_job(spark):
    nan_encoder = ModelEncoder(
        lambda: lambda texts: np.full((len(texts), 2), np.nan), dimensions=2
    )
    with pytest.raises(PythonException, match="finite numbers"):
        build_index(spark, CORPUS).rank(
            make_queries_df(spark, ["вал"]), Dense(nan_encoder), 1
        ).collect()


def test_invalid_arguments_are_rejected_eagerly(spark):
    index = build_index(spark, CORPUS)
    queries = make_queries_df(spark, QUERIES)
    for top_k in (0, 6):
        with pytest.raises(ValueError, match="between 1 and the number of documents"):
            index.rank(queries, TfIdf(), top_k)
    with pytest.raises(ValueError, match="missing columns.*'notes'"):
        index.rank(queries, TfIdf(fields=("description", "notes")), 1)
    with pytest.raises(ValueError, match="constant must be positive"):
        RankFusion(TfIdf(), Bm25(), constant=0)
    with pytest.raises(ValueError, match="batch_size must be positive"):
        ModelEncoder(list, batch_size=0)
    with pytest.raises(ValueError, match="needs an encoder"):
        Dense(None)
