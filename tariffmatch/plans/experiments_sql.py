"""Reference SQL for :mod:`tariffmatch.plans.experiments`."""

from functools import partial

from tariffmatch.plans import ranking_sql, reranking_sql
from tariffmatch.plans import shared_sql as sql
from tariffmatch.plans.experiments import EXPERIMENT_DESCRIPTIONS
from tariffmatch.plans.shared_sql import METRICS, SLICED_LABELS, label_outcomes

_RANKINGS = {
    "E0": ranking_sql.RANK_TFIDF_WORD,
    "E1": ranking_sql.RANK_TFIDF_BIGRAM,
    "E2": ranking_sql.RANK_TFIDF_CHAR,
    "E2b": ranking_sql.RANK_BM25,
    "E3": ranking_sql.RANK_WORD_CHAR_BLEND,
    "E4a": ranking_sql.RANK_WITH_EXPLANATION,
    "E4b": ranking_sql.RANK_WITH_EXPLANATION_AND_NOTES,
    "E4c": ranking_sql.RANK_WITH_HIERARCHY,
    "E5": ranking_sql.RANK_DENSE,
    "E6": ranking_sql.RANK_HYBRID,
    "E7": reranking_sql.RERANK_JOB,
}
_ALL_RANKINGS = " UNION ALL ".join(
    f"SELECT '{name}' AS run_name, declaration_id, rank, regulation_id FROM ({ranking_query})"
    for name, ranking_query in _RANKINGS.items()
)
_RUNS = ", ".join(
    f"({position}, '{name}', '{EXPERIMENT_DESCRIPTIONS[name]}')"
    for position, name in enumerate(_RANKINGS)
)

EXPERIMENT_SUITE_JOB = f"""
    WITH runs(number, run_name, configuration) AS (VALUES {_RUNS}),
    scored AS (
        SELECT number, run_name AS experiment, slice_name, configuration, {METRICS}
        FROM runs CROSS JOIN (VALUES ('dev'), ('dev_high')) slices(slice_name)
        LEFT JOIN {label_outcomes(SLICED_LABELS, "(SELECT run_name FROM runs)", f"({_ALL_RANKINGS})")}
        USING (run_name, slice_name)
        GROUP BY ALL)
    SELECT * EXCLUDE number,
        row_number() OVER (PARTITION BY slice_name ORDER BY round(mrr_at_10, 9) DESC, number) = 1 AS is_best
    FROM scored"""

_TRIAL_RANKINGS = [
    *(
        sql.fuse_rrf(ranking_sql.CHAR_SCORES, ranking_sql.DENSE_SCORES, constant)
        for constant in (60, 10)
    ),
    sql.add_rank(sql.bm25_scores(k1=1.2, b=0.75)),
    sql.add_rank(sql.bm25_scores(k1=0.9, b=0.4)),
    sql.add_rank(sql.tfidf_scores(partial(sql.word_run_counts, longest=3))),
    sql.add_rank(sql.tfidf_scores(partial(sql.char_wb_counts, shortest=2, longest=4))),
    sql.add_rank(sql.tfidf_scores(sql.char_counts)),
    sql.add_rank(
        sql.tfidf_scores(
            sql.char_counts,
            documents=sql.regulation_texts("description", "explanation"),
        )
    ),
]
_TRIALS = " UNION ALL ".join(
    f"""SELECT {setting_no} AS setting_no, {METRICS}
        FROM {sql.DEV_LABELS} LEFT JOIN (SELECT q, d, rank AS expected_rank FROM {ranking_query})
        ON q = declaration_id AND d = expected_regulation_id"""
    for setting_no, ranking_query in enumerate(_TRIAL_RANKINGS, start=1)
)
TUNE_RANKING_JOB = f"""
    SELECT *, row_number() OVER (ORDER BY round(mrr_at_10, 9) DESC, setting_no) = 1 AS is_best FROM ({_TRIALS})"""

HOLDOUT_EVALUATION_JOB = f"""
    WITH ranks AS (
        SELECT declaration_id, regulation_id AS expected_regulation_id, rank AS expected_rank
        FROM ({ranking_sql.RANK_HYBRID}))
    SELECT {METRICS},
        coalesce(round(hit_at_1, 9) >= 0.3 AND round(hit_at_5, 9) >= 0.68 AND round(hit_at_10, 9) >= 0.8
                 AND round(mrr_at_10, 9) >= 0.45, false) AS meets_minimum
    FROM label_sheet LEFT JOIN ranks USING (declaration_id, expected_regulation_id) WHERE split = 'holdout'"""

ERROR_ANALYSIS_JOB = f"""
    WITH ranks AS MATERIALIZED {ranking_sql.FULL_HYBRID_RANKS}
    SELECT declaration_id, split, confidence, expected_regulation_id,
        e.lexical_rank, e.semantic_rank, e.rank AS fused_rank,
        w.d AS winner_id, w.lexical_rank AS winner_lexical_rank, w.semantic_rank AS winner_semantic_rank,
        CASE WHEN e.rank = 1 THEN 'first' WHEN e.rank <= 10 THEN 'misordered' ELSE 'missed' END AS outcome
    FROM label_sheet
    JOIN ranks e ON e.q = declaration_id AND e.d = expected_regulation_id
    JOIN ranks w ON w.q = declaration_id AND w.rank = 1"""
