"""Jobs that retrieve the top ten regulations for each declaration, with input and output validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmatch.functions.analyzers import CHARACTERS_IN_WORDS, WORDS, WORDS_AND_PAIRS
from tariffmatch.operators import hierarchy, terms
from tariffmatch.operators.embedding import Encoder
from tariffmatch.operators.fusion import RRF_CONSTANT
from tariffmatch.operators.ranking_checks import require_valid_runs, validated
from tariffmatch.operators.search.index import Index
from tariffmatch.operators.search.rankers import (
    EstimatedRankFusion,
    Ranker,
    RankFusion,
    WeightedBlend,
)
from tariffmatch.operators.search.scorers import (
    DOCUMENT_FIELDS,
    Bm25,
    Dense,
    StoredVectors,
    TfIdf,
)
from tariffmatch.plans import inputs
from tariffmatch.plans.settings import RankerSettings
from tariffmatch.runtime.session import run_concurrently
from tariffmatch.runtime.workspace import materialize, resolve_output_dir, store
from tariffmatch.schema import RANKING_COLUMNS, REQUIRED_DECLARATION_COLUMNS, TOP_K
from tariffmatch.sources.csv_files import write_predictions
from tariffmatch.sources.tables import write_table

WORD_TFIDF = TfIdf(WORDS)
BIGRAM_TFIDF = TfIdf(WORDS_AND_PAIRS)
CHAR_TFIDF = TfIdf(CHARACTERS_IN_WORDS)
WORD_CHAR_BLEND = WeightedBlend(WORD_TFIDF, CHAR_TFIDF)
WITH_EXPLANATION = TfIdf(CHARACTERS_IN_WORDS, ("description", "explanation"))
WITH_EXPLANATION_AND_NOTES = TfIdf(
    CHARACTERS_IN_WORDS, ("description", "explanation", "notes")
)
WITH_HIERARCHY = TfIdf(CHARACTERS_IN_WORDS, ("description", "hierarchy_text"))


def hybrid(encoder: Encoder) -> RankFusion:
    """Build the production ranker: character TF-IDF (robust to inflection and typos) fused with dense retrieval."""
    return RankFusion(CHAR_TFIDF, Dense(encoder))


def rank(
    declarations: DataFrame,
    regulations: DataFrame,
    ranker: Ranker,
    top_k: int = TOP_K,
    details: bool = False,
) -> DataFrame:
    """Rank all declarations and return the validated rankings. Input validation runs concurrently with indexing."""
    tasks = [
        lambda: inputs.validate_inputs(declarations, regulations),
        lambda: Index(regulations).rank(declarations, ranker, top_k, details),
    ]
    _, rankings = run_concurrently(declarations.sparkSession, tasks)
    return validated(rankings, declarations, regulations, top_k)


def ranking_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder | None = None,
    top_k: int = TOP_K,
    single_file: bool = False,
    constant: int = RRF_CONSTANT,
    batch_size: int | None = None,
    device: str | None = None,
    analyzer: str = "char_wb",
    ngram_range: Sequence[int] = (3, 5),
    document_columns: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Run the production ranking on ``declarations.jsonl`` and ``regulations.jsonl`` and write ``predictions.csv``.

    ``constant`` is the reciprocal rank fusion constant. ``batch_size`` and ``device`` configure the encoder;
    ``analyzer``, ``ngram_range`` and ``document_columns`` configure TF-IDF. Nothing is written unless the inputs and
    rankings pass validation. Returns the rows read back from the output.
    """
    encoder = inputs.resolve_encoder(spark, data_dir, encoder).configured(
        batch_size, device
    )
    ranker = RankerSettings(
        "hybrid", analyzer, ngram_range, document_columns, constant=constant
    ).ranker(encoder)
    rankings = rank(
        *inputs.read_jsonl_inputs(spark, data_dir, REQUIRED_DECLARATION_COLUMNS),
        ranker,
        top_k,
    )
    return write_predictions(
        rankings, resolve_output_dir(spark, out_dir, "ranking"), single_file
    )


def rank_hybrid(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder | None = None,
    top_k: int = TOP_K,
    constant: int = RRF_CONSTANT,
    batch_size: int | None = None,
    device: str | None = None,
) -> DataFrame:
    """Run the production ranker directly on the stored tables, without JSONL input or CSV output."""
    encoder = inputs.resolve_encoder(spark, data_dir, encoder).configured(
        batch_size, device
    )
    return rank(
        *inputs.read_inputs(spark, data_dir),
        RankerSettings(constant=constant).ranker(encoder),
        top_k,
    )


def rank_hybrid_approx(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder | None = None,
    top_k: int = TOP_K,
    constant: int = RRF_CONSTANT,
    rescored: int = EstimatedRankFusion.rescored,
) -> DataFrame:
    """Approximate the production ranking, computing exact scores only for each declaration's top candidates."""
    dense_scorer = Dense(inputs.resolve_encoder(spark, data_dir, encoder))
    ranker = EstimatedRankFusion(CHAR_TFIDF, dense_scorer, constant, rescored=rescored)
    return rank(*inputs.read_inputs(spark, data_dir), ranker, top_k)


def rank_tfidf_word(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    top_k: int = TOP_K,
    analyzer: str = "word",
    ngram_range: Sequence[int] = (1, 1),
    document_columns: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Run the word TF-IDF baseline, write ``predictions.csv``, and return the rows read back from it."""
    ranker = RankerSettings("tfidf", analyzer, ngram_range, document_columns).ranker()
    rankings = rank(*inputs.read_inputs(spark, data_dir), ranker, top_k)
    return write_predictions(rankings, resolve_output_dir(spark, out_dir, "ranking"))


def rank_tfidf_bigram(
    spark: SparkSession, data_dir: str, top_k: int = TOP_K
) -> DataFrame:
    """Rank by TF-IDF over word unigrams and bigrams, which boosts matches on fixed trade phrases."""
    return rank(*inputs.read_inputs(spark, data_dir), BIGRAM_TFIDF, top_k)


def rank_tfidf_char(
    spark: SparkSession,
    data_dir: str,
    top_k: int = TOP_K,
    analyzer: str = "char_wb",
    ngram_range: Sequence[int] = (3, 5),
    document_columns: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Rank by TF-IDF over within-word character 3- to 5-grams, the lexical component of the production ranker."""
    ranker = RankerSettings("tfidf", analyzer, ngram_range, document_columns).ranker()
    return rank(*inputs.read_inputs(spark, data_dir), ranker, top_k)


def rank_bm25(
    spark: SparkSession,
    data_dir: str,
    top_k: int = TOP_K,
    k1: float = Bm25.k1,
    b: float = Bm25.b,
    document_columns: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Rank by Okapi BM25 over words."""
    return rank(
        *inputs.read_inputs(spark, data_dir),
        Bm25(k1, b, tuple(document_columns)),
        top_k,
    )


def rank_word_char_blend(
    spark: SparkSession, data_dir: str, top_k: int = TOP_K, word_weight: float = 0.5
) -> DataFrame:
    """Rank by a weighted blend of word and character TF-IDF, with equal weights by default."""
    ranker = WeightedBlend(WORD_TFIDF, CHAR_TFIDF, word_weight, 1 - word_weight)
    return rank(*inputs.read_inputs(spark, data_dir), ranker, top_k)


def rank_dense(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder | None = None,
    top_k: int = TOP_K,
    batch_size: int | None = None,
    device: str | None = None,
) -> DataFrame:
    """Rank by cosine similarity of embeddings, the semantic component of the production ranker."""
    encoder = inputs.resolve_encoder(spark, data_dir, encoder).configured(
        batch_size, device
    )
    return rank(*inputs.read_inputs(spark, data_dir), Dense(encoder), top_k)


def rank_multi_field(
    spark: SparkSession, data_dir: str, top_k: int = TOP_K
) -> DataFrame:
    """Rank by character TF-IDF over description and explanation (variant ``E4a``), and with notes added (``E4b``)."""
    declarations, regulations = inputs.read_validated_inputs(spark, data_dir)
    variants = {
        "E4a": (WITH_EXPLANATION, top_k),
        "E4b": (WITH_EXPLANATION_AND_NOTES, top_k),
    }
    rankings = store(Index(regulations).rank_many(declarations, variants))
    require_valid_runs(rankings, declarations, regulations, list(variants), top_k)
    return rankings.select(F.col("run_name").alias("variant"), *RANKING_COLUMNS)


def rank_with_hierarchy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, top_k: int = TOP_K
) -> DataFrame:
    """Rank by character TF-IDF over regulation descriptions enriched with their ancestors' names.

    Also writes ``hierarchy_coverage`` and ``without_path``. The latter lists regulations with no hierarchy path,
    which are scored on their description alone.
    """
    declarations, regulations = inputs.read_validated_inputs(spark, data_dir)
    nodes = hierarchy.hierarchy_nodes(inputs.read_tariff_lines(spark, data_dir))
    enriched = store(
        hierarchy.with_ancestors(
            regulations.select("regulation_id", "code", "description"), nodes
        )
    )
    without_path = enriched.filter(F.col("hierarchy_text") == "").select(
        "regulation_id", "code"
    )
    out_dir = resolve_output_dir(spark, out_dir, "hierarchy")
    tasks = [
        lambda: rank(declarations, enriched, WITH_HIERARCHY, top_k),
        lambda: write_table(
            hierarchy.hierarchy_coverage(enriched), out_dir, "hierarchy_coverage"
        ),
        lambda: write_table(without_path, out_dir, "without_path"),
    ]
    return run_concurrently(spark, tasks)[0]


def rank_stored_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, top_k: int = TOP_K
) -> DataFrame:
    """Rank by cosine similarity of precomputed embeddings and write invalid vectors' IDs to ``unusable_vectors``."""
    queries, corpus = (
        inputs.read_vectors(spark, data_dir, entity)
        for entity in ("declaration", "regulation")
    )
    rejected = queries.rejected.unionByName(corpus.rejected)
    tasks = [
        lambda: Index(corpus.kept).rank(queries.kept, StoredVectors(), top_k),
        lambda: write_table(
            rejected, resolve_output_dir(spark, out_dir, "vectors"), "unusable_vectors"
        ),
    ]
    return run_concurrently(spark, tasks)[0]


def explain_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shared term's contribution to the score of the baseline's top-ranked regulation."""
    declarations, regulations = inputs.read_inputs(spark, data_dir)
    queries = inputs.declaration_texts(declarations)
    documents = inputs.regulation_descriptions(regulations)
    vocabulary = materialize(terms.fit_idf(documents, WORDS))
    return terms.shared_terms(
        Index(regulations).rank(declarations, WORD_TFIDF, top_k=1),
        terms.term_weights(queries, WORDS, vocabulary),
        store(terms.term_weights(documents, WORDS, vocabulary)),
    )
