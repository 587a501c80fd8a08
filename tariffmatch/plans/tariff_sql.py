"""Reference SQL for :mod:`tariffmatch.plans.tariff`."""

from tariffmatch.plans.shared_sql import SPACE, strip_whitespace

_CODE_FIELD = strip_whitespace("split_part(line, '|', 1)")
_DESCRIPTION_FIELD = strip_whitespace("substring(line, strpos(line, '|') + 1)")
_TRIMMED_DESCRIPTION = strip_whitespace(f"ltrim({_DESCRIPTION_FIELD}, '-–—')")
_LEVELS = "left(code, 2) AS group_code, left(code, 4) AS heading_code, left(code, 6) AS subheading_code"

HIERARCHY_NODES = rf"""
    SELECT {_CODE_FIELD} AS code, rtrim({_TRIMMED_DESCRIPTION}, ':') AS description, line_no
    FROM tariff_lines WHERE regexp_matches(line, '(?s)^{SPACE}*[0-9]{{2,10}}{SPACE}*\|.')
    QUALIFY row_number() OVER (PARTITION BY {_CODE_FIELD} ORDER BY line_no) = 1"""

KNOWN_CODES = f"""
    SELECT DISTINCT code FROM (SELECT {_CODE_FIELD} AS code FROM tariff_lines)
    WHERE regexp_full_match(code, '[0-9]{{4,10}}')"""

CODE_LEVELS = f"SELECT code, {_LEVELS} FROM ({KNOWN_CODES})"

_ANCESTORS = f"""(
    WITH nodes AS MATERIALIZED ({HIERARCHY_NODES})
    SELECT r.*, a.description AS a, b.description AS b, c.description AS c
    FROM (SELECT regulation_id, {_LEVELS} FROM regulations) r
    LEFT JOIN nodes a ON a.code = group_code
    LEFT JOIN nodes b ON b.code = heading_code
    LEFT JOIN nodes c ON c.code = subheading_code)"""

HIERARCHY_PATH = f"""
    SELECT * EXCLUDE (a, b, c),
        concat_ws(' ', nullif(a, ''), nullif(nullif(b, ''), a), nullif(nullif(nullif(c, ''), a), b)) AS hierarchy_text
    FROM {_ANCESTORS}"""

HIERARCHY_COVERAGE = f"""
    SELECT count(*) AS n_regulations, count(a) AS group_2, count(b) AS heading_4, count(c) AS subheading_6,
        count(*) FILTER (concat(a, b, c) <> '') AS non_empty_path, non_empty_path = n_regulations AS passed
    FROM {_ANCESTORS}"""

CODE_COVERAGE = f"""
    SELECT *, count(*) FILTER (is_known) OVER () AS n_known, count(*) OVER () AS n_regulations
    FROM (SELECT regulation_id, code, description, coalesce(code IN ({KNOWN_CODES}), false) AS is_known
          FROM regulations)"""

CODE_DISTRIBUTION = """
    SELECT left(code, 2) AS group_code, count(*) AS n_regulations, count(*) OVER () AS n_groups
    FROM regulations WHERE code IS NOT NULL GROUP BY 1"""
