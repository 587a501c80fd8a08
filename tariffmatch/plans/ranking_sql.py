"""Reference SQL for :mod:`tariffmatch.plans.ranking`."""

from tariffmatch.plans import shared_sql as sql
from tariffmatch.plans.shared_sql import DOCUMENTS, QUERIES, add_rank, top_ten
from tariffmatch.plans.tariff_sql import HIERARCHY_PATH

_WORD_SCORES = sql.tfidf_scores(sql.word_counts)
CHAR_SCORES = sql.tfidf_scores(sql.char_wb_counts)
DENSE_SCORES = f"""(
    SELECT a.id AS q, b.id AS d, list_inner_product(a.v, b.v) AS score
    FROM {sql.embeddings(QUERIES, "query")} a, {sql.embeddings(DOCUMENTS, "passage")} b)"""


def _char_tfidf_ranking(*fields: str, table: str = "regulations") -> str:
    return top_ten(
        add_rank(
            sql.tfidf_scores(
                sql.char_wb_counts, documents=sql.regulation_texts(*fields, table=table)
            )
        )
    )


def _valid_vectors(table: str) -> str:
    return f"""(
        SELECT * REPLACE (embedding::DOUBLE[] AS embedding) FROM {table}
        WHERE {sql.is_finite_vector("embedding")} AND len(list_filter(embedding, lambda x: x <> 0)) > 0)"""


FULL_HYBRID_RANKS = sql.fuse_rrf(CHAR_SCORES, DENSE_SCORES)
RANK_HYBRID = top_ten(FULL_HYBRID_RANKS)
RANK_TFIDF_WORD = top_ten(add_rank(_WORD_SCORES))
RANK_TFIDF_BIGRAM = top_ten(add_rank(sql.tfidf_scores(sql.word_and_pair_counts)))
RANK_TFIDF_CHAR = top_ten(add_rank(CHAR_SCORES))
RANK_BM25 = top_ten(add_rank(sql.bm25_scores()))
RANK_DENSE = top_ten(add_rank(DENSE_SCORES))
RANK_WITH_EXPLANATION = _char_tfidf_ranking("description", "explanation")
RANK_WITH_EXPLANATION_AND_NOTES = _char_tfidf_ranking(
    "description", "explanation", "notes"
)

RANK_WITH_HIERARCHY = _char_tfidf_ranking(
    "description",
    "hierarchy_text",
    table=f"regulations JOIN ({HIERARCHY_PATH}) USING (regulation_id)",
)

RANK_MULTI_FIELD = f"""
    SELECT 'E4a' AS variant, * FROM ({RANK_WITH_EXPLANATION})
    UNION ALL SELECT 'E4b', * FROM ({RANK_WITH_EXPLANATION_AND_NOTES})"""

_BLEND = f"""(
    SELECT q, d, a.rank AS word_rank,
        (a.score / if(max(a.score) OVER w > 0, max(a.score) OVER w, 1)
         + b.score / if(max(b.score) OVER w > 0, max(b.score) OVER w, 1)) / 2 AS score
    FROM {add_rank(_WORD_SCORES)} a JOIN {CHAR_SCORES} b USING (q, d) WINDOW w AS (PARTITION BY q))"""
RANK_WORD_CHAR_BLEND = top_ten(add_rank(_BLEND, "round(score, 9) DESC, word_rank"))

_COSINES = f"""(
    WITH a AS MATERIALIZED {_valid_vectors("declaration_vectors")}, b AS MATERIALIZED {_valid_vectors("regulation_vectors")}
    SELECT declaration_id AS q, regulation_id AS d, list_cosine_similarity(a.embedding, b.embedding) AS score
    FROM a, b)"""
RANK_STORED_VECTORS = top_ten(add_rank(_COSINES))

EXPLAIN_MATCHES = f"""
    WITH terms AS {sql.idf(sql.word_counts(DOCUMENTS), DOCUMENTS)}
    SELECT declaration_id, a.term, regulation_id, a.weight AS query_weight, b.weight AS document_weight,
        a.weight * b.weight AS contribution
    FROM ({RANK_TFIDF_WORD})
    JOIN {sql.normalized_weights(sql.word_counts(QUERIES), "terms")} a ON a.id = declaration_id
    JOIN {sql.normalized_weights(sql.word_counts(DOCUMENTS), "terms")} b ON b.id = regulation_id AND b.term = a.term
    WHERE rank = 1"""
