"""Reference SQL for :mod:`tariffmatch.plans.text`."""

from tariffmatch.plans import shared_sql as sql
from tariffmatch.plans.shared_sql import (
    DOCUMENTS,
    NON_WORD,
    QUERIES,
    SPACE,
    strip_whitespace,
    word_counts,
)

COMPOSE_TEXT = f"""
    SELECT 'declarations' AS dataset, id AS record_id, {strip_whitespace("text")} AS search_text FROM {QUERIES}
    UNION ALL
    SELECT 'regulations', id, {strip_whitespace("text")} FROM {sql.regulation_texts("description", "explanation", "notes")}"""

NORMALIZE_TEXT = f"SELECT * EXCLUDE value, {sql.normalize_text('value')} AS normalized FROM {sql.TEXT_CELLS}"

WORD_TERM_COUNTS = f"""
    SELECT id AS declaration_id, term, len(string_split(term, ' '))::INTEGER AS n_words, n AS term_count
    FROM {sql.word_and_pair_counts(QUERIES)}"""

CHAR_WB_TERM_COUNTS = f"SELECT id AS declaration_id, term, n AS term_count FROM {sql.char_wb_counts(QUERIES)}"

CHAR_TERM_COUNTS = f"SELECT id AS declaration_id, term, n AS term_count FROM {sql.char_counts(QUERIES)}"

TFIDF_WEIGHTS = f"""
    WITH terms AS {sql.idf(word_counts(DOCUMENTS), DOCUMENTS)}
    SELECT 'declarations' AS dataset, id AS record_id, term, weight
    FROM {sql.normalized_weights(word_counts(QUERIES), "terms")}
    UNION ALL SELECT 'regulations', * FROM {sql.normalized_weights(word_counts(DOCUMENTS), "terms")}"""

EMBED_TEXTS = f"""
    SELECT 'declarations' AS dataset, id AS record_id, v::FLOAT[] AS embedding FROM {sql.embeddings(QUERIES, "query")}
    UNION ALL SELECT 'regulations', id, v::FLOAT[] FROM {sql.embeddings(DOCUMENTS, "passage")}"""

KEYWORD_SEARCH = f"""
    SELECT * FROM (VALUES ('СТАЛИ'), ('без покрытия'), ('(кроме'), ('%')) terms(search_term), regulations
    WHERE contains(lower({sql.joined("description", "notes", "explanation")}), lower(search_term))"""

TAG_PATTERNS = rf"""
    WITH texts AS (SELECT id AS declaration_id, ' ' || lower(text) || ' ' AS text FROM {QUERIES})
    SELECT declaration_id, 'numbers' AS tag FROM texts
    WHERE regexp_matches(text, '\p{{Nd}}+([.,]\p{{Nd}}+)?{SPACE}*(%|кг|мм|см|см3|л|квт|лет|год)')
    UNION ALL SELECT declaration_id, 'negation' FROM texts
    WHERE regexp_matches(text, '{NON_WORD}(не|без|отсутств[\p{{L}}\p{{N}}_]*){NON_WORD}')
    UNION ALL SELECT declaration_id, 'materials' FROM texts
    WHERE regexp_matches(text, '{NON_WORD}(стал|металл|пластмасс|полимер|текстил|дерев|кож)')
    UNION ALL SELECT declaration_id, 'condition' FROM texts
    WHERE regexp_matches(text, '{NON_WORD}(нов|бывш|б/у{NON_WORD}|употреблен|заморож|сушен|необработан)')"""

# DuckDB regexes do not support lookarounds, so try the pattern at every position where a number may start.
_QUANTITY_PATTERN = f"^([0-9]+(?:[.,][0-9]+)?){SPACE}*(?:(%)|(кг|мм|см3|см³|см|квт|лет|год|л){NON_WORD})"
EXTRACT_QUANTITIES = rf"""
    WITH texts AS (SELECT dataset, id AS record_id, ' ' || lower(text) || ' ' AS text FROM {sql.ALL_TEXTS}),
    starts AS (
        SELECT * FROM (SELECT *, unnest(range(2, length(text))) AS place FROM texts)
        WHERE regexp_full_match(substring(text, place - 1, 2), '[^\p{{L}}\p{{N}}_.,][0-9]')),
    matches AS (
        SELECT dataset, record_id, place, left(text, place - 1) AS lead_in,
            regexp_extract(substring(text, place), '{_QUANTITY_PATTERN}', ['number', 'sign', 'word']) AS m
        FROM starts)
    SELECT dataset, record_id,
        (row_number() OVER (PARTITION BY dataset, record_id ORDER BY place))::INTEGER AS quantity_no,
        replace(m.number, ',', '.')::DOUBLE AS amount,
        CASE m.word WHEN 'см³' THEN 'см3' WHEN 'год' THEN 'лет' ELSE m.sign || m.word END AS unit,
        CASE WHEN regexp_matches(lead_in, '{NON_WORD}не{SPACE}+более{SPACE}+$') THEN 'at_most'
             WHEN regexp_matches(lead_in, '{NON_WORD}более{SPACE}+$') THEN 'above' ELSE 'equal' END AS relation
    FROM matches WHERE m.number <> ''"""

VOCABULARY_GAPS = f"""
    SELECT term AS word, count(*) AS n_declarations, sum(n)::BIGINT AS n_occurrences,
        term IN (SELECT term FROM {word_counts(sql.regulation_texts("notes", "explanation"))}) AS in_context
    FROM {word_counts(QUERIES)} ANTI JOIN {word_counts(DOCUMENTS)} USING (term) GROUP BY term"""
