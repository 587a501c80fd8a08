"""Reference SQL for :mod:`tariffmatch.plans.fusion`."""

from tariffmatch.plans.shared_sql import DEV_LABELS, METRICS, add_rank, top_ten

_VALID_SCORES = """(
    SELECT scorer, declaration_id, regulation_id, max(score) AS score FROM pair_scores
    WHERE declaration_id IS NOT NULL AND regulation_id IS NOT NULL AND isfinite(score) GROUP BY ALL)"""

TOP_K = f"""
    SELECT scorer, declaration_id,
        (row_number() OVER (PARTITION BY scorer, declaration_id ORDER BY score DESC, regulation_id))::INTEGER AS rank,
        regulation_id, score
    FROM {_VALID_SCORES} QUALIFY rank <= 10"""

NORMALIZE_SCORES = f"""
    SELECT *, score / if(max(score) OVER pool > 0, max(score) OVER pool, 1) AS normalized
    FROM {_VALID_SCORES} WINDOW pool AS (PARTITION BY scorer, declaration_id)"""

ALIGN_RANKINGS = """
    SELECT declaration_id, regulation_id,
        count(*) FILTER (scorer = 'lexical') AS n_lexical, count(*) FILTER (scorer = 'semantic') AS n_semantic,
        CASE WHEN greatest(n_lexical, n_semantic) > 1 THEN 'repeated' WHEN n_lexical = n_semantic THEN 'matched'
             WHEN n_lexical = 1 THEN 'lexical_only' ELSE 'semantic_only' END AS status,
        if(n_lexical = 1, max(score) FILTER (scorer = 'lexical' AND isfinite(score)), NULL) AS lexical_score,
        if(n_semantic = 1, max(score) FILTER (scorer = 'semantic' AND isfinite(score)), NULL) AS semantic_score
    FROM pair_scores
    WHERE scorer IN ('lexical', 'semantic') AND declaration_id IS NOT NULL AND regulation_id IS NOT NULL
    GROUP BY declaration_id, regulation_id"""

_ALIGNED_PAIRS = f"""(
    WITH unsound AS (
        SELECT declaration_id FROM pair_scores WHERE scorer IN ('lexical', 'semantic') AND regulation_id IS NULL
        UNION SELECT declaration_id FROM ({ALIGN_RANKINGS}) WHERE lexical_score IS NULL OR semantic_score IS NULL),
    sides AS (
        SELECT *, row_number() OVER (PARTITION BY scorer, declaration_id ORDER BY score DESC, regulation_id) AS place
        FROM ({NORMALIZE_SCORES}) ANTI JOIN unsound USING (declaration_id))
    SELECT declaration_id AS q, regulation_id AS d, a.place::INTEGER AS lexical_rank, b.place::INTEGER AS semantic_rank,
        a.normalized AS lexical, b.normalized AS semantic
    FROM sides a JOIN sides b USING (declaration_id, regulation_id)
    WHERE a.scorer = 'lexical' AND b.scorer = 'semantic')"""


def _rrf_ranking(constant: int) -> str:
    scores = f"(SELECT *, 1 / ({constant} + lexical_rank) + 1 / ({constant} + semantic_rank) AS score FROM sound)"
    return add_rank(scores, "score DESC, lexical_rank")


def _weighted_ranking(lexical_percent: int) -> str:
    scores = f"(SELECT *, ({lexical_percent} / 100) * lexical + ({100 - lexical_percent} / 100) * semantic AS score FROM sound)"
    return add_rank(scores, "round(score, 9) DESC, lexical_rank")


FUSE_RRF = f"WITH sound AS {_ALIGNED_PAIRS} {top_ten(_rrf_ranking(60), more=', lexical_rank, semantic_rank')}"
FUSE_WEIGHTED = f"WITH sound AS {_ALIGNED_PAIRS} {top_ten(_weighted_ranking(50))}"

FUSE_STORED_RUNS = """
    WITH usable AS (
        SELECT run_name, declaration_id, regulation_id, max(rank) AS place FROM run_rankings
        GROUP BY ALL HAVING count(*) = 1 AND place >= 1),
    pairs AS (
        SELECT b.run_name AS other_run, declaration_id, regulation_id, a.place AS baseline_rank, b.place AS other_rank,
            1 / (60 + a.place::BIGINT) + 1 / (60 + b.place::BIGINT) AS score
        FROM usable a JOIN usable b USING (declaration_id, regulation_id)
        WHERE a.run_name = 'baseline' AND b.run_name <> 'baseline')
    SELECT other_run, declaration_id, (row_number() OVER list)::INTEGER AS rank, regulation_id, score,
        baseline_rank, other_rank
    FROM pairs
    WINDOW list AS (
        PARTITION BY other_run, declaration_id ORDER BY score DESC, baseline_rank, other_rank, regulation_id)
    QUALIFY rank <= 10"""

_SETTINGS = [
    *(("rrf", constant, _rrf_ranking(constant)) for constant in (1, 10, 30, 60, 100)),
    *(
        ("weighted", percent, _weighted_ranking(percent))
        for percent in (0, 25, 50, 75, 100)
    ),
]
FUSION_PARAMETER_SWEEP = f"WITH sound AS MATERIALIZED {_ALIGNED_PAIRS} " + " UNION ALL ".join(
    f"""SELECT '{method}' AS method, {setting} AS setting, {METRICS}
        FROM {DEV_LABELS} LEFT JOIN (SELECT q, d, rank AS expected_rank FROM {ranking_query})
        ON q = declaration_id AND d = expected_regulation_id"""
    for method, setting, ranking_query in _SETTINGS
)
