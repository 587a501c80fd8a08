"""Reference SQL for :mod:`tariffmatch.plans.reranking`."""

from tariffmatch.plans import shared_sql as sql
from tariffmatch.plans.maintenance_sql import WRITE_RANKING
from tariffmatch.plans.ranking_sql import FULL_HYBRID_RANKS
from tariffmatch.plans.shared_sql import DOCUMENTS, QUERIES
from tariffmatch.plans.text_sql import EXTRACT_QUANTITIES

_SHORTLIST = (
    f"SELECT q, d, rank AS first_rank FROM {FULL_HYBRID_RANKS} WHERE rank <= 30"
)


def _rerank_by_word_overlap(shortlist: str) -> str:
    scores = f"""(
        SELECT q, d, first_rank, len(list_intersect(a.words, b.words)) / greatest(len(a.words), 1) AS score
        FROM ({shortlist})
        JOIN (SELECT id AS q, list_distinct({sql.words("text")}) AS words FROM {QUERIES}) a USING (q)
        JOIN (SELECT id AS d, list_distinct({sql.words("text")}) AS words FROM {DOCUMENTS}) b USING (d))"""
    return sql.top_ten(
        sql.add_rank(scores, "score DESC, first_rank"), more=", first_rank"
    )


RERANK_JOB = _rerank_by_word_overlap(_SHORTLIST)

RERANK_STORED_RUN = _rerank_by_word_overlap(f"""
    SELECT declaration_id AS q, regulation_id AS d, rank AS first_rank
    FROM ({WRITE_RANKING}) WHERE run_name = 'challenger'""")

RERANK_NUMERIC_LIMITS = f"""
    WITH shortlist AS MATERIALIZED ({_SHORTLIST}), quantities AS MATERIALIZED ({EXTRACT_QUANTITIES}),
    broken AS (
        SELECT DISTINCT q, d, true AS found
        FROM shortlist
        JOIN quantities fact ON fact.dataset = 'declarations' AND fact.record_id = q AND fact.relation = 'equal'
        JOIN quantities bound ON bound.dataset = 'regulations' AND bound.record_id = d AND bound.relation <> 'equal'
        WHERE fact.unit = bound.unit
        GROUP BY q, d, bound.quantity_no
        HAVING NOT bool_or(if(bound.relation = 'above', fact.amount > bound.amount, fact.amount <= bound.amount))),
    judged AS (
        SELECT q, d, first_rank, coalesce(found, false) AS contradicted FROM shortlist LEFT JOIN broken USING (q, d))
    SELECT q AS declaration_id, rank, d AS regulation_id, first_rank, contradicted
    FROM {sql.add_rank("judged", "contradicted, first_rank")} WHERE rank <= 10"""

CANDIDATE_PAIRS = f"""
    SELECT declaration_id, regulation_id, rank AS first_rank, score AS first_score,
        {sql.strip_whitespace("a.text")} AS query_text, b.text AS document_text
    FROM run_rankings JOIN {QUERIES} a ON a.id = declaration_id JOIN {DOCUMENTS} b ON b.id = regulation_id
    WHERE run_name = 'broker'"""
