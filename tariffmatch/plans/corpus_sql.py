"""Reference SQL for :mod:`tariffmatch.plans.corpus`."""

from tariffmatch.plans import shared_sql as sql

QUERY_TEXTS = "(SELECT item_id AS id, coalesce(text, '') AS text FROM benchmark)"
CORPUS_TEXTS = "(SELECT doc_id AS id, coalesce(text, '') AS text FROM documents)"
_BM25 = sql.bm25_scores(QUERY_TEXTS, CORPUS_TEXTS)

SEARCH_CORPUS_BM25 = sql.top_ten(sql.add_rank(_BM25), "item_id", "doc_id")

SEARCH_CORPUS_FUSED = sql.top_ten(
    sql.fuse_rrf(
        sql.tfidf_scores(sql.char_wb_counts, QUERY_TEXTS, CORPUS_TEXTS), _BM25
    ),
    "item_id",
    "doc_id",
    ", lexical_rank::BIGINT AS char_rank, semantic_rank::BIGINT AS bm25_rank",
)

FIT_IDF = f"""
    SELECT 'word' AS analyzer, * FROM {sql.idf(sql.word_counts(CORPUS_TEXTS), CORPUS_TEXTS)}
    UNION ALL SELECT 'char_wb', * FROM {sql.idf(sql.char_wb_counts(CORPUS_TEXTS), CORPUS_TEXTS)}"""
