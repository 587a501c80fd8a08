"""Reference SQL for :mod:`tariffmatch.plans.audit`."""

from tariffmatch.plans.shared_sql import NON_SPACE, TEXT_CELLS, is_blank, normalize_text
from tariffmatch.plans.tariff_sql import KNOWN_CODES
from tariffmatch.sources.records import DECLARATION_KEYS, REGULATION_KEYS

_HAS_PERMITS = "coalesce(len(permitting_docs) > 0, false)"
_NUMBER = r"try_cast(regexp_extract(g42, '^[ \t-\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t-\r]*$', 1) AS DOUBLE)"
_AMOUNT = f"if(isfinite({_NUMBER}), {_NUMBER}, NULL)"

DATA_AUDIT_JOB = f"""
    SELECT 'declarations' AS dataset, 'rows' AS measure, count(*) AS n FROM declarations
    UNION ALL SELECT 'declarations', 'blank_g31_1', count(*) FROM declarations WHERE {is_blank("g31_1")}
    UNION ALL SELECT 'declarations', 'blank_desc_extention', count(*) FROM declarations WHERE {is_blank("desc_extention")}
    UNION ALL SELECT 'declarations', 'with_permits', count(*) FROM declarations WHERE {_HAS_PERMITS}
    UNION ALL SELECT 'declarations', 'flag_conflicts', count(*) FROM declarations
    WHERE has_acceptance_docs <> {_HAS_PERMITS}
    UNION ALL SELECT 'declarations', 'bad_amounts', count(*) FROM declarations WHERE {_AMOUNT} IS NULL
    UNION ALL SELECT 'regulations', 'rows', count(*) FROM regulations
    UNION ALL SELECT 'regulations', 'blank_description', count(*) FROM regulations WHERE {is_blank("description")}
    UNION ALL SELECT 'regulations', 'bad_codes', count(*) FROM regulations
    WHERE code IS NULL OR NOT regexp_full_match(code, '[0-9]{{10}}')
    UNION ALL SELECT 'regulations', 'distinct_notes', count(DISTINCT notes) FROM regulations
    UNION ALL SELECT 'regulations', 'distinct_explanations', count(DISTINCT explanation) FROM regulations
    UNION ALL SELECT 'regulations', 'code_groups', count(DISTINCT left(code, 2)) FROM regulations
    UNION ALL SELECT 'regulations', 'codes_known', count(*) FROM regulations WHERE code IN ({KNOWN_CODES})
    UNION ALL SELECT 'tariff_lines', 'rows', count(*) FROM tariff_lines
    UNION ALL SELECT 'tariff_lines', 'codes', count(*) FROM ({KNOWN_CODES})"""

_ALL_CELLS = " UNION ALL ".join(
    f"""SELECT '{entity}s' AS dataset, '{key.lower()}' AS column_name, '{dtype}' AS dtype, {entity}_id AS id,
        {f"to_json({key})" if dtype.startswith("array") else key}::VARCHAR AS value FROM {entity}s"""
    for entity, keys in (
        ("declaration", DECLARATION_KEYS),
        ("regulation", REGULATION_KEYS),
    )
    for key, dtype in keys.items()
)
PROFILE_COLUMNS = f"""
    SELECT dataset, column_name, dtype, missing_n, round_even(10000 * missing_n / total, 0) / 100 AS missing_pct,
        n_unique, round_even(10000 * n_unique / total, 0) / 100 AS unique_pct,
        shown[1] AS example_1, shown[2] AS example_2, shown[3] AS example_3
    FROM (SELECT dataset, column_name, dtype, sum(n) AS total, sum(if(value IS NULL, n, 0))::BIGINT AS missing_n,
              count(value) AS n_unique, list(value ORDER BY id) FILTER (value IS NOT NULL) AS shown
          FROM (SELECT * EXCLUDE id, min(id) AS id, count(*) AS n FROM ({_ALL_CELLS}) GROUP BY ALL) GROUP BY ALL)"""

BLANK_COUNTS = f"""
    SELECT dataset, column_name, count(*) AS n_rows, count(*) FILTER ({is_blank("value")}) AS n_blank
    FROM {TEXT_CELLS} GROUP BY ALL"""

CROSSTAB_MARGINS = f"""
    WITH pairs(report, a, b) AS (
        SELECT 'permits', has_acceptance_docs::VARCHAR, {_HAS_PERMITS}::VARCHAR FROM declarations
        WHERE has_acceptance_docs IS NOT NULL
        UNION ALL SELECT 'labels', split, confidence FROM label_sheet WHERE confidence IS NOT NULL)
    SELECT report, 'cell' AS kind, a AS row_value, b AS column_value, count(pairs.a) AS n
    FROM (SELECT DISTINCT report, a FROM pairs) JOIN (SELECT DISTINCT report, b FROM pairs) USING (report)
    LEFT JOIN pairs USING (report, a, b) GROUP BY ALL
    UNION ALL SELECT report, 'row_total', a, 'All', count(*) FROM pairs GROUP BY report, a
    UNION ALL SELECT report, 'column_total', 'All', b, count(*) FROM pairs GROUP BY report, b
    UNION ALL SELECT report, 'total', 'All', 'All', count(a)
    FROM (VALUES ('permits'), ('labels')) reports(report) LEFT JOIN pairs USING (report) GROUP BY report"""

VALUE_COUNTS = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, {column}::VARCHAR AS value, count(*) AS n FROM declarations GROUP BY {column}"
    for column in ("g011", "g221", "g34", "gd0", "has_acceptance_docs")
)

DESCRIBE_BY_GROUP = f"""
    SELECT g221 AS currency, count(*) - count(x) AS n_failed, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
        min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
        quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT g221, {_AMOUNT} AS x FROM declarations WHERE g221 IS NOT NULL) GROUP BY g221"""


def _quantile(lengths: str, percentile: int) -> str:
    position = f"((len({lengths}) - 1) * {percentile})"
    lower = f"{lengths}[{position} // 100 + 1]"
    upper = f"{lengths}[({position} + 99) // 100 + 1]"
    return f"({lower} + ({upper} - {lower}) * ({position} % 100) // 100)::INTEGER"


TEXT_LENGTH_STATS = f"""
    SELECT dataset, column_name, {_quantile("chars", 0)} AS min_chars, {_quantile("chars", 50)} AS median_chars,
        {_quantile("chars", 90)} AS p90_chars, {_quantile("chars", 95)} AS p95_chars,
        {_quantile("chars", 100)} AS max_chars,
        {_quantile("words", 50)} AS median_words, {_quantile("words", 100)} AS max_words
    FROM (SELECT dataset, column_name, list_sort(list(length(coalesce(value, '')))) AS chars,
              list_sort(list(len(regexp_extract_all(coalesce(value, ''), '{NON_SPACE}+')))) AS words
          FROM {TEXT_CELLS} GROUP BY ALL)"""

LENGTH_HISTOGRAM = f"""
    WITH lengths AS (SELECT dataset, column_name, length(coalesce(value, '')) AS size FROM {TEXT_CELLS}),
    ranges AS (
        SELECT dataset, if(dataset = 'declarations', 30, 40) AS bins,
            min(size)::DOUBLE - if(min(size) = max(size), 0.5, 0) AS lo,
            max(size)::DOUBLE + if(min(size) = max(size), 0.5, 0) AS hi
        FROM lengths GROUP BY dataset)
    SELECT dataset, column_name, i::INTEGER AS bin_no,
        lo + (i - 1) * (hi - lo) / bins AS bin_low, lo + i * (hi - lo) / bins AS bin_high,
        count(*) FILTER ((size - lo) * bins >= (i - 1) * (hi - lo) AND ((size - lo) * bins < i * (hi - lo) OR i = bins))
        AS n
    FROM lengths JOIN (SELECT *, unnest(range(1, bins + 1)) AS i FROM ranges) USING (dataset) GROUP BY 1, 2, 3, 4, 5"""

DUPLICATE_AUDIT = f"""
    SELECT dataset, column_name, count(*) - count(DISTINCT [value]) AS exact_duplicates,
        count(*) - count(DISTINCT {normalize_text("value")}) AS normalized_duplicates
    FROM {TEXT_CELLS} GROUP BY ALL"""

TOP_VALUES = f"""
    SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value))::INTEGER AS rank,
        value, count(*) AS n
    FROM (SELECT column_name, value FROM {TEXT_CELLS} WHERE column_name <> 'description'
          UNION ALL SELECT 'group_code', left(code, 2) FROM regulations)
    WHERE value IS NOT NULL GROUP BY column_name, value QUALIFY rank <= if(column_name = 'group_code', 20, 5)"""
