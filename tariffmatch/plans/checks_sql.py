"""Reference SQL for :mod:`tariffmatch.plans.checks`."""

from tariffmatch.plans.maintenance_sql import FEED_OBJECTS
from tariffmatch.plans.shared_sql import is_blank

CHECK_TABLE = f"""
    WITH records AS (SELECT record FROM ({FEED_OBJECTS}) WHERE record IS NOT NULL),
    ids AS (
        SELECT 'declarations' AS dataset, declaration_id AS id FROM declarations
        UNION ALL SELECT 'regulations', regulation_id FROM regulations
        UNION ALL SELECT 'declaration_feed', record ->> 'declaration_id' FROM records),
    feed_keys AS (
        SELECT count(DISTINCT key) AS found FROM (SELECT unnest(json_keys(record)) AS key FROM records)
        WHERE key IN ('declaration_id', 'G31_1', 'desc_extention'))
    SELECT dataset, count(*) AS n_records,
        if(dataset = 'declaration_feed', 3 - (FROM feed_keys), 0)::INTEGER AS n_missing_columns,
        count(*) - count(id) AS n_null_ids, count(id) - count(DISTINCT id) AS n_surplus_ids,
        count(*) = count(DISTINCT id) AND (dataset <> 'declaration_feed' OR (FROM feed_keys) = 3) AS passed
    FROM ids GROUP BY dataset"""

CHECK_CODES = """
    SELECT *, n_violations = 0 AS passed FROM (
        SELECT 'row_count' AS rule_name, abs(count(*) - 900) AS n_violations FROM regulations
        UNION ALL SELECT 'code_null', count(*) FROM regulations WHERE code IS NULL
        UNION ALL SELECT 'code_repeated', count(code) - count(DISTINCT code) FROM regulations
        UNION ALL SELECT 'code_length', count(*) FROM regulations WHERE length(code) <> 10
        UNION ALL SELECT 'code_digits', count(*) FROM regulations WHERE NOT regexp_full_match(code, '[0-9]+'))"""

CHECK_RANKING = """
    WITH runs AS (SELECT DISTINCT run_name FROM run_rankings),
    lists AS (
        SELECT run_name, declaration_id, count(*) AS size, list(coalesce(rank, -1) ORDER BY rank) AS ranks,
            count(regulation_id) > count(DISTINCT regulation_id) AS repeats
        FROM run_rankings WHERE declaration_id IS NOT NULL GROUP BY ALL),
    scored AS (SELECT DISTINCT run_name, declaration_id, rank, score FROM run_rankings WHERE NOT isnan(score)),
    found(run_name, number) AS (
        SELECT run_name, 1 FROM run_rankings
        WHERE declaration_id IS NULL OR rank IS NULL OR regulation_id IS NULL OR score IS NULL OR isnan(score)
        UNION ALL SELECT run_name, 2 FROM run_rankings WHERE isinf(score)
        UNION ALL SELECT run_name, 3 FROM runs CROSS JOIN declarations ANTI JOIN lists USING (run_name, declaration_id)
        UNION ALL SELECT run_name, 3 FROM lists ANTI JOIN declarations USING (declaration_id)
        UNION ALL SELECT run_name, 4 FROM run_rankings ANTI JOIN regulations USING (regulation_id)
        WHERE regulation_id IS NOT NULL GROUP BY run_name, regulation_id
        UNION ALL SELECT run_name, 5 FROM lists WHERE repeats
        UNION ALL SELECT run_name, 6 FROM lists WHERE size <> 10
        UNION ALL SELECT run_name, 7 FROM lists WHERE ranks <> range(1, 11)
        UNION ALL SELECT run_name, 8 FROM scored a JOIN scored b USING (run_name, declaration_id)
        WHERE a.rank > b.rank AND a.score > b.score GROUP BY run_name, declaration_id),
    rules(number, rule_name) AS (VALUES
        (1, 'missing_values'), (2, 'infinite_score'), (3, 'declaration_mismatch'), (4, 'unknown_regulations'),
        (5, 'repeated_regulation'), (6, 'list_size'), (7, 'rank_sequence'), (8, 'score_order'))
    SELECT run_name, rule_name, coalesce(n, 0) AS n_violations,
        coalesce(number = min(number) FILTER (n > 0) OVER (PARTITION BY run_name), false) AS first_failure
    FROM runs CROSS JOIN rules LEFT JOIN (SELECT *, count(*) AS n FROM found GROUP BY ALL) USING (run_name, number)"""

CHECK_LABELS = f"""
    SELECT declaration_id, 'bad_split' AS rule_name FROM label_sheet WHERE split NOT IN ('dev', 'holdout')
    UNION ALL SELECT declaration_id, 'unknown_declaration' FROM label_sheet
    ANTI JOIN declarations USING (declaration_id)
    UNION ALL SELECT declaration_id, 'bad_confidence' FROM label_sheet
    WHERE confidence IS NULL OR confidence NOT IN ('high', 'medium', 'low')
    UNION ALL SELECT declaration_id, 'unknown_regulation' FROM label_sheet
    ANTI JOIN regulations ON regulation_id = expected_regulation_id
    UNION ALL SELECT declaration_id, 'blank_rationale' FROM label_sheet WHERE {is_blank("rationale")}"""

COMPARE_ID_SETS = """
    WITH ids(source_name, id) AS (
        SELECT 'label_sheet', declaration_id FROM label_sheet
        UNION SELECT 'declaration_vectors', declaration_id FROM declaration_vectors
        UNION SELECT 'pair_scores', declaration_id FROM pair_scores
        UNION SELECT 'run:' || run_name, declaration_id FROM run_rankings
        UNION VALUES ('label_sheet', NULL), ('declaration_vectors', NULL), ('pair_scores', NULL)),
    wanted AS (SELECT source_name, declaration_id AS id FROM (SELECT DISTINCT source_name FROM ids), declarations),
    states AS (
        SELECT source_name, id, ids.id IS NULL AS missing, wanted.id IS NULL AS stray
        FROM ids FULL JOIN wanted USING (source_name, id) WHERE id IS NOT NULL)
    SELECT source_name, count(*) FILTER (NOT missing AND NOT stray) AS n_common,
        count(*) FILTER (missing) AS n_missing, count(*) FILTER (stray) AS n_unknown,
        coalesce(array_to_string((list(id ORDER BY id) FILTER (missing))[:5], ','), '') AS first_missing,
        coalesce(array_to_string((list(id ORDER BY id) FILTER (stray))[:5], ','), '') AS first_unknown,
        n_missing + n_unknown = 0 AS is_equal, n_common = 0 AS is_disjoint
    FROM states GROUP BY source_name"""
