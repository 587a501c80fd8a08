"""Reference SQL for the output of :mod:`tariffmatch.plans.streams` once all input has been processed."""

from tariffmatch.plans.maintenance_sql import INGEST_DECLARATIONS, hybrid_ranking_query
from tariffmatch.plans.shared_sql import (
    DEV_LABELS,
    METRICS,
    RUNS,
    is_blank,
    label_outcomes,
)

STREAM_RANK_DECLARATIONS = f"""
    WITH accepted AS MATERIALIZED (SELECT * FROM ({INGEST_DECLARATIONS}) WHERE status = 'accepted')
    SELECT lists.*, line_id FROM {hybrid_ranking_query("accepted")} lists JOIN accepted USING (declaration_id)"""

STREAM_FEED_AUDIT = f"""
    SELECT sent_at::DATE AS sent_day, count(*) AS n_lines, count(*) FILTER (status = 'blank') AS n_blank,
        count(*) FILTER (status = 'malformed') AS n_malformed, count(*) FILTER (status = 'no_id') AS n_no_id,
        count(declaration_id) FILTER ({is_blank("g31_1")} AND {is_blank("desc_extention")}) AS n_no_text,
        count(declaration_id) - n_no_text AS n_rankable
    FROM ({INGEST_DECLARATIONS}) JOIN (SELECT DISTINCT line_id, sent_at FROM declaration_feed) USING (line_id)
    GROUP BY sent_day"""

STREAM_RANKING_METRICS = f"""
    SELECT run_name, {METRICS} FROM {RUNS} LEFT JOIN {label_outcomes(DEV_LABELS)} USING (run_name) GROUP BY ALL"""
