"""Reference SQL for :mod:`tariffmatch.plans.evaluation`."""

from tariffmatch.plans.shared_sql import (
    DEV_LABELS,
    METRICS,
    RUNS,
    SLICED_LABELS,
    label_outcomes,
)
from tariffmatch.plans.text_sql import TAG_PATTERNS

_DECLARED_LABELS = (
    "(SELECT * FROM label_sheet SEMI JOIN declarations USING (declaration_id))"
)
_TOP_TEN_OUTCOMES = f"(SELECT *, if(expected_rank <= 10, expected_rank, NULL) AS rank FROM {label_outcomes(DEV_LABELS)})"

EXPECTED_RANKS = f"""
    SELECT run_name, declaration_id, expected_rank FROM {label_outcomes("label_sheet")} WHERE expected_rank IS NOT NULL"""

LABEL_OUTCOMES = f"""
    SELECT run_name, declaration_id, selection_type, expected_regulation_id, confidence, expected_rank,
        (SELECT max(score) FROM run_rankings r
         WHERE r.run_name = o.run_name AND r.declaration_id = o.declaration_id
             AND r.regulation_id = o.expected_regulation_id AND r.rank = o.expected_rank AND isfinite(score)
        ) AS expected_score
    FROM {label_outcomes(DEV_LABELS)} o"""

RANKING_METRICS = f"""
    SELECT run_name, n_queries, if(n_unranked = 0, COLUMNS('_at_'), NULL), n_unranked
    FROM (SELECT run_name, {METRICS}, count(declaration_id) - count(is_ranked) AS n_unranked
          FROM {RUNS} LEFT JOIN {label_outcomes(_DECLARED_LABELS)} USING (run_name)
          LEFT JOIN (SELECT DISTINCT run_name, declaration_id, true AS is_ranked FROM run_rankings)
          USING (run_name, declaration_id)
          GROUP BY run_name)"""

SLICE_METRICS = f"""
    SELECT run_name, slice_name, {METRICS}
    FROM {RUNS} CROSS JOIN (VALUES ('dev'), ('dev_high'), ('holdout')) slices(slice_name)
    LEFT JOIN {label_outcomes(SLICED_LABELS)} USING (run_name, slice_name) GROUP BY ALL"""

CHALLENGE_METRICS = f"""
    SELECT run_name, coalesce(tag, 'untagged') AS tag, {METRICS}
    FROM {label_outcomes(_DECLARED_LABELS)} LEFT JOIN ({TAG_PATTERNS}) USING (declaration_id) GROUP BY ALL"""

UNMATCHED_QUERIES = """
    SELECT run_name, count(declaration_id) AS n_declarations, count(declaration_id) FILTER (best = 0) AS n_unmatched
    FROM (SELECT run_name, declaration_id, max(score) FILTER (NOT isnan(score)) AS best FROM run_rankings GROUP BY ALL)
    GROUP BY run_name"""

INSPECT_CANDIDATES = """
    SELECT DISTINCT run_name, declaration_id, rank, regulation_id, code, description,
        coalesce(regulation_id = expected_regulation_id, false) AS is_expected
    FROM run_rankings JOIN label_sheet USING (declaration_id) LEFT JOIN regulations USING (regulation_id)
    WHERE rank IN (1, 2, 3) AND regulation_id IS NOT NULL AND split = 'holdout'"""

CODE_LEVEL_ERRORS = f"""
    WITH answers AS (
        SELECT run_name, declaration_id, min(regulation_id) AS answer FROM run_rankings WHERE rank = 1 GROUP BY ALL),
    judged AS (
        SELECT run_name, left(e.code, 2) AS group_code,
            CASE WHEN answer IS NULL THEN -1 WHEN answer = e.regulation_id THEN 10
                 WHEN left(a.code, 6) = left(e.code, 6) THEN 6 WHEN left(a.code, 4) = left(e.code, 4) THEN 4
                 WHEN left(a.code, 2) = left(e.code, 2) THEN 2 ELSE 0 END AS digits
        FROM {RUNS} CROSS JOIN label_sheet
        JOIN regulations e ON e.regulation_id = expected_regulation_id AND regexp_full_match(e.code, '[0-9]{{10}}')
        LEFT JOIN answers USING (run_name, declaration_id) LEFT JOIN regulations a ON a.regulation_id = answer)
    SELECT run_name, group_code, count(*) AS n_queries,
        count(*) FILTER (digits = -1) AS n_no_answer, count(*) FILTER (digits = 10) AS n_exact,
        count(*) FILTER (digits = 6) AS n_same_subheading, count(*) FILTER (digits = 4) AS n_same_heading,
        count(*) FILTER (digits = 2) AS n_same_group, count(*) FILTER (digits = 0) AS n_other
    FROM judged GROUP BY ALL"""

COMPARE_RUNS = f"""
    SELECT declaration_id, expected_regulation_id, selection_type,
        min(rank) FILTER (run_name = 'baseline') AS baseline_rank,
        min(rank) FILTER (run_name = 'challenger') AS challenger_rank,
        min(rank) FILTER (run_name = 'live') AS live_rank,
        baseline_rank - challenger_rank AS rank_change
    FROM {_TOP_TEN_OUTCOMES} GROUP BY 1, 2, 3"""

RANK_CHANGE_SUMMARY = f"""
    SELECT x.run_name AS old_run, y.run_name AS new_run,
        count(*) FILTER (b.rank < a.rank) AS improved, count(*) FILTER (b.rank = a.rank) AS unchanged,
        count(*) FILTER (b.rank > a.rank) AS worsened,
        count(b.rank) FILTER (a.rank IS NULL) AS recovered_in_top_10,
        count(a.rank) FILTER (b.rank IS NULL) AS lost_from_top_10
    FROM {RUNS} x JOIN {RUNS} y ON x.run_name <> y.run_name
    LEFT JOIN {_TOP_TEN_OUTCOMES} a ON a.run_name = x.run_name
    LEFT JOIN {_TOP_TEN_OUTCOMES} b ON b.run_name = y.run_name AND b.declaration_id = a.declaration_id
    GROUP BY ALL"""

RUN_OVERLAP = f"""
    WITH lists AS (
        SELECT run_name, declaration_id, list(DISTINCT regulation_id) AS members FROM run_rankings
        WHERE rank BETWEEN 1 AND 10 AND regulation_id IS NOT NULL GROUP BY ALL),
    compared AS (
        SELECT a.run_name AS run_a, b.run_name AS run_b, len(list_intersect(a.members, b.members)) AS shared,
            len(list_distinct(a.members || b.members)) AS together
        FROM lists a JOIN lists b USING (declaration_id))
    SELECT run_a, run_b, count(shared) AS n_declarations, coalesce(sum(shared), 0)::BIGINT AS n_shared,
        count(*) FILTER (shared = 0) AS n_disjoint, avg(shared / together) AS mean_jaccard
    FROM {RUNS} x(run_a) JOIN {RUNS} y(run_b) ON run_a < run_b LEFT JOIN compared USING (run_a, run_b) GROUP BY ALL"""

LEADERBOARD = f"""
    WITH latest AS (
        SELECT * FROM run_submissions QUALIFY submission_no = max(submission_no) OVER (PARTITION BY experiment))
    SELECT experiment, submission_no, configuration, run_name, {METRICS}
    FROM latest LEFT JOIN {label_outcomes(DEV_LABELS, "(SELECT DISTINCT run_name FROM latest)")} USING (run_name)
    GROUP BY ALL"""
