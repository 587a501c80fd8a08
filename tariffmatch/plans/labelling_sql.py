"""Reference SQL for :mod:`tariffmatch.plans.labelling`."""

from tariffmatch.plans.ranking_sql import RANK_TFIDF_WORD
from tariffmatch.plans.shared_sql import DEV, SLICED_LABELS
from tariffmatch.plans.text_sql import TAG_PATTERNS

_UNLABELLED = (
    "(SELECT * FROM declarations ANTI JOIN label_sheet USING (declaration_id))"
)
_TAGS = ("numbers", "negation", "materials", "condition")


def _random_sort_key(seed: int) -> str:
    return f"md5('{seed}:' || declaration_id)"


def _build_sampling_query(*steps: tuple[str, str, str, str, int]) -> str:
    """Build SQL that samples without replacement. Each step is (split, selection type, candidates, sort key, size)."""
    ctes = [
        "picks_0 AS (SELECT 0 AS pick_no, '' AS split, '' AS selection_type, '' AS declaration_id LIMIT 0)"
    ]
    offset = 0
    for step_index, (split, selection_type, candidates, sort_key, size) in enumerate(
        steps
    ):
        ctes.append(f"""picks_{step_index + 1} AS MATERIALIZED (
            FROM picks_{step_index} UNION ALL
            SELECT ({offset} + row_number() OVER (ORDER BY {sort_key}, declaration_id))::INTEGER AS pick_no,
                '{split}', '{selection_type}', declaration_id
            FROM {candidates} ANTI JOIN label_sheet USING (declaration_id)
            ANTI JOIN (SELECT declaration_id FROM picks_{step_index}) USING (declaration_id)
            QUALIFY pick_no <= {offset + size})""")
        offset += size
    return f"WITH tags AS MATERIALIZED ({TAG_PATTERNS}), {', '.join(ctes)} FROM picks_{len(steps)}"


_HARD_CASES = [
    ("dev", tag, f"(FROM tags WHERE tag = '{tag}')", _random_sort_key(43 + i), 1)
    for i, tag in enumerate(_TAGS)
]

SEEDED_SAMPLE = f"SELECT pick_no, declaration_id FROM ({_build_sampling_query(('dev', 'random', 'declarations', _random_sort_key(142), 10))})"
CHALLENGE_SAMPLE = f"SELECT pick_no, selection_type AS tag, declaration_id FROM ({_build_sampling_query(*_HARD_CASES)})"

EVALUATION_SPLIT = _build_sampling_query(
    ("holdout", "random", "declarations", _random_sort_key(42), 5),
    *_HARD_CASES,
    (
        "dev",
        "low_lexical_score",
        f"(FROM ({RANK_TFIDF_WORD}) WHERE rank = 1)",
        "round(score, 9)",
        1,
    ),
    ("dev", "random", "declarations", _random_sort_key(142), 10),
)

LABEL_SHEET_JOB = f"""
    SELECT *, NULL::VARCHAR AS expected_regulation_id, NULL::VARCHAR AS confidence,
        NULL::VARCHAR AS alternative_regulation_id, NULL::VARCHAR AS rationale
    FROM ({EVALUATION_SPLIT})"""

CURRENT_LABEL_SHEET = f"SELECT * EXCLUDE pick_no FROM ({LABEL_SHEET_JOB})"

STRATIFIED_SAMPLE = f"""
    SELECT g011, g34, row_number() OVER (PARTITION BY g011, g34 ORDER BY {_random_sort_key(42)}) AS pick_no,
        count(*) OVER (PARTITION BY g011, g34) AS stratum_size, declaration_id
    FROM {_UNLABELLED} QUALIFY pick_no <= (stratum_size + 9) // 10"""

HARDEST_QUERY = f"""
    SELECT run_name, declaration_id, max(score) AS best_score
    FROM run_rankings SEMI JOIN {_UNLABELLED} USING (declaration_id) WHERE isfinite(score)
    GROUP BY run_name, declaration_id
    QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY best_score, declaration_id) = 1"""

SELECT_BY_IDS = f"""
    SELECT 'holdout' AS selection, declaration_id, g31_1, desc_extention
    FROM declarations JOIN label_sheet USING (declaration_id) WHERE split = 'holdout'
    UNION ALL SELECT 'unlabelled', declaration_id, g31_1, desc_extention FROM {_UNLABELLED}
    UNION ALL SELECT 'lookup', declaration_id, g31_1, desc_extention FROM declarations
    WHERE declaration_id = 'D000000001'"""

SLICE_LABELS = f"SELECT slice_name, declaration_id, expected_regulation_id, confidence FROM {SLICED_LABELS}"

READ_LABELS = f"""
    SELECT nullif(COLUMNS(*), ''), {DEV} AS in_dev,
        split = 'dev' AND confidence IS NOT DISTINCT FROM 'high' AS in_dev_high, split = 'holdout' AS in_holdout
    FROM label_sheet"""
