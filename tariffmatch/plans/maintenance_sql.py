"""Reference SQL for :mod:`tariffmatch.plans.maintenance`."""

from tariffmatch.plans.evaluation_sql import LEADERBOARD
from tariffmatch.plans.ranking_sql import RANK_HYBRID
from tariffmatch.plans.shared_sql import is_blank

LOAD_RECORDS = "SELECT * FROM declarations"

FEED_OBJECTS = """
    SELECT *, CASE WHEN NOT json_valid(line) THEN NULL WHEN json_type(line) = 'OBJECT' THEN line END AS record
    FROM declaration_feed"""

INGEST_DECLARATIONS = f"""
    SELECT line_id,
        CASE WHEN {is_blank("line")} THEN 'blank'
             WHEN record IS NULL THEN 'malformed'
             WHEN declaration_id IS NULL THEN 'no_id'
             WHEN row_number() OVER (PARTITION BY declaration_id ORDER BY sent_at DESC NULLS LAST, line_id DESC) > 1
             THEN 'superseded' ELSE 'accepted' END AS status,
        declaration_id, record ->> 'G31_1' AS g31_1, record ->> 'desc_extention' AS desc_extention,
        record ->> 'G34' AS g34, record ->> 'G42' AS g42,
        if(record IS NULL, NULL, coalesce(json_array_length(record, 'permitting_docs'), 0))::INTEGER AS n_permits
    FROM (SELECT DISTINCT *, record ->> 'declaration_id' AS declaration_id FROM ({FEED_OBJECTS}))"""

WRITE_RANKING = """
    SELECT run_name, declaration_id, rank, regulation_id, score FROM run_rankings
    SEMI JOIN (
        SELECT run_name, declaration_id
        FROM run_rankings r SEMI JOIN declarations USING (declaration_id) LEFT JOIN regulations g USING (regulation_id)
        GROUP BY ALL
        HAVING count(*) = 10 AND count(rank) = 10 AND list(rank ORDER BY rank) = range(1, 11)
            AND count(DISTINCT g.regulation_id) = 10 AND count(*) FILTER (isfinite(score)) = 10
            AND list(score ORDER BY rank) = list(score ORDER BY score DESC)
    ) USING (run_name, declaration_id)"""

UPSERT_RESULTS = LEADERBOARD


def hybrid_ranking_query(table: str) -> str:
    """Return a subquery that applies the production ranking to a table with the declarations schema."""
    return f"(WITH declarations AS (FROM {table}) {RANK_HYBRID})"


REFRESH_PREDICTIONS = f"""
    WITH accepted AS MATERIALIZED (SELECT * FROM ({INGEST_DECLARATIONS}) WHERE status = 'accepted'),
    merged AS MATERIALIZED (
        SELECT a.declaration_id, a.g31_1, a.desc_extention,
            CASE WHEN b.declaration_id IS NULL THEN 'inserted'
                 WHEN a.g31_1 IS DISTINCT FROM b.g31_1 OR a.desc_extention IS DISTINCT FROM b.desc_extention
                 THEN 'updated' ELSE 'unchanged' END AS change_type
        FROM accepted a LEFT JOIN declarations b ON a.declaration_id = b.declaration_id
        UNION ALL
        SELECT declaration_id, g31_1, desc_extention, 'unchanged'
        FROM declarations ANTI JOIN accepted USING (declaration_id))
    SELECT lists.*, change_type FROM {hybrid_ranking_query("merged")} lists JOIN merged USING (declaration_id)"""
