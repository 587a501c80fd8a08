"""Shared reference SQL fragments for DuckDB. For simplicity, every query-document pair is scored by brute force."""

SPACES = r"\p{Z}\t-\r\x1c-\x1f\x85"
SPACE = f"[{SPACES}]"
NON_SPACE = f"[^{SPACES}]"
NON_WORD = r"[^\p{L}\p{N}_]"

RUNS = "(SELECT DISTINCT run_name FROM run_rankings)"
DEV = "split = 'dev' AND confidence IS DISTINCT FROM 'low'"
DEV_LABELS = f"(SELECT * FROM label_sheet WHERE {DEV})"
SLICED_LABELS = f"""(
    SELECT 'dev' AS slice_name, * FROM label_sheet WHERE {DEV}
    UNION ALL SELECT 'dev_high', * FROM label_sheet WHERE split = 'dev' AND confidence = 'high'
    UNION ALL SELECT 'holdout', * FROM label_sheet WHERE split = 'holdout')"""

# Expects declaration_id and expected_rank for each label; both are null for a group with no labels.
METRICS = """
    count(declaration_id) AS n_queries,
    count(*) FILTER (expected_rank <= 1) / nullif(count(declaration_id), 0) AS hit_at_1,
    count(*) FILTER (expected_rank <= 5) / nullif(count(declaration_id), 0) AS hit_at_5,
    count(*) FILTER (expected_rank <= 10) / nullif(count(declaration_id), 0) AS hit_at_10,
    sum(if(expected_rank <= 10, 1 / expected_rank, 0)) / nullif(count(declaration_id), 0) AS mrr_at_10"""


def joined(*fields: str) -> str:
    return " || ' ' || ".join(f"coalesce({field}, '')" for field in fields)


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def is_blank(text: str) -> str:
    return f"({strip_whitespace(joined(text))} = '')"


def normalize_text(text: str) -> str:
    return strip_whitespace(
        f"regexp_replace(replace(lower({joined(text)}), 'ё', 'е'), '{SPACE}+', ' ', 'g')"
    )


def words(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}_]{{2,}}')"


def regulation_texts(*fields: str, table: str = "regulations") -> str:
    return f"(SELECT regulation_id AS id, {joined(*fields)} AS text FROM {table})"


QUERIES = f"(SELECT declaration_id AS id, {joined('g31_1', 'desc_extention')} AS text FROM declarations)"
DOCUMENTS = regulation_texts("description")
ALL_TEXTS = f"(SELECT 'declarations' AS dataset, * FROM {QUERIES} UNION ALL SELECT 'regulations', * FROM {DOCUMENTS})"
TEXT_CELLS = """(
    SELECT 'declarations' AS dataset, declaration_id AS record_id, 'g31_1' AS column_name, g31_1 AS value
    FROM declarations
    UNION ALL SELECT 'declarations', declaration_id, 'desc_extention', desc_extention FROM declarations
    UNION ALL SELECT 'regulations', regulation_id, 'description', description FROM regulations
    UNION ALL SELECT 'regulations', regulation_id, 'notes', notes FROM regulations
    UNION ALL SELECT 'regulations', regulation_id, 'explanation', explanation FROM regulations)"""


def word_counts(texts: str) -> str:
    return f"""(
        SELECT id, term, count(*) AS n FROM (SELECT id, unnest({words("text")}) AS term FROM {texts}) GROUP BY ALL)"""


def word_and_pair_counts(texts: str) -> str:
    return f"""(
        SELECT id, term, count(*) AS n
        FROM (SELECT id, unnest(w || list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS term
              FROM (SELECT id, {words("text")} AS w FROM {texts}))
        GROUP BY ALL)"""


def word_run_counts(texts: str, longest: int) -> str:
    return f"""(
        SELECT id, term, count(*) AS n
        FROM (SELECT id, array_to_string(w[i:i + size - 1], ' ') AS term
              FROM (SELECT id, w, size, unnest(range(1, len(w) - size + 2)) AS i
                    FROM (SELECT id, {words("text")} AS w FROM {texts}), range(1, {longest + 1}) sizes(size)))
        GROUP BY ALL)"""


def substring_counts(segments: str, shortest: int = 3, longest: int = 5) -> str:
    return f"""(
        SELECT id, term, count(*) AS n
        FROM (SELECT id, substring(piece, unnest(range(1, length(piece) - size + 2)), size) AS term
              FROM {segments}, range({shortest}, {longest + 1}) sizes(size))
        GROUP BY ALL)"""


def char_wb_counts(texts: str, shortest: int = 3, longest: int = 5) -> str:
    tokens = f"unnest(regexp_extract_all(lower(text), '{NON_SPACE}+'))"
    return substring_counts(
        f"(SELECT id, ' ' || {tokens} || ' ' AS piece FROM {texts})", shortest, longest
    )


def char_counts(texts: str) -> str:
    normalized_text = (
        f"regexp_replace(lower({strip_whitespace('text')}), '{SPACE}{{2,}}', ' ', 'g')"
    )
    return substring_counts(f"(SELECT id, {normalized_text} AS piece FROM {texts})")


def idf(counts: str, documents: str) -> str:
    return f"""(
        SELECT term, count(*) AS doc_freq, ln((1 + (SELECT count(*) FROM {documents})) / (1 + count(*))) + 1 AS idf
        FROM {counts} GROUP BY term)"""


def normalized_weights(counts: str, vocabulary: str) -> str:
    return f"""(
        SELECT id, term, n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY id)) AS weight
        FROM {counts} JOIN {vocabulary} USING (term))"""


def _fill_missing_pair_scores(scores: str, queries: str, documents: str) -> str:
    return f"""(
        SELECT q, d, coalesce(score, 0) AS score
        FROM (SELECT id AS q FROM {queries}) CROSS JOIN (SELECT id AS d FROM {documents})
        LEFT JOIN ({scores}) USING (q, d))"""


def tfidf_scores(
    count_terms, queries: str = QUERIES, documents: str = DOCUMENTS
) -> str:
    scores = f"""
        WITH counts AS MATERIALIZED {count_terms(documents)}, vocabulary AS MATERIALIZED {idf("counts", documents)}
        SELECT a.id AS q, b.id AS d, sum(a.weight * b.weight) AS score
        FROM {normalized_weights(count_terms(queries), "vocabulary")} a JOIN {normalized_weights("counts", "vocabulary")} b USING (term)
        GROUP BY ALL"""
    return _fill_missing_pair_scores(scores, queries, documents)


def bm25_scores(
    queries: str = QUERIES, documents: str = DOCUMENTS, k1: float = 1.5, b: float = 0.75
) -> str:
    scores = f"""
        WITH counts AS MATERIALIZED (SELECT *, sum(n) OVER (PARTITION BY id) AS size FROM {word_counts(documents)}),
        corpus AS (SELECT count(*) AS total, (SELECT sum(n) FROM counts) / count(*) AS mean_size FROM {documents}),
        raws AS (
            SELECT term, ln((total - count(*) + 0.5::DOUBLE) / (count(*) + 0.5::DOUBLE)) AS raw
            FROM counts, corpus GROUP BY term, total),
        vocabulary AS (SELECT term, if(raw < 0, 0.25 * avg(raw) OVER (), raw) AS idf FROM raws)
        SELECT a.id AS q, b.id AS d,
            sum(a.n * idf * b.n * ({k1} + 1) / (b.n + {k1} * (1 - {b} + {b} * size / mean_size))) AS score
        FROM {word_counts(queries)} a JOIN counts b USING (term) JOIN vocabulary USING (term), corpus
        GROUP BY ALL"""
    return _fill_missing_pair_scores(scores, queries, documents)


def is_finite_vector(vector: str) -> str:
    return f"len({vector}) = 384 AND len(list_filter({vector}, lambda x: isfinite(x))) = 384"


def embeddings(texts: str, prefix: str) -> str:
    counts = word_counts(f"(SELECT id, '{prefix}: ' || text AS text FROM {texts})")
    return f"""(
        WITH axes AS (
            SELECT word AS term, unnest(weights)::DOUBLE AS weight, generate_subscripts(weights, 1) AS axis
            FROM encoder_words WHERE {is_finite_vector("weights")}),
        sums AS (SELECT id, axis, sum(n * weight) AS x FROM {counts} JOIN axes USING (term) GROUP BY ALL),
        vectors AS (SELECT id, list(x ORDER BY axis) AS v, sqrt(sum(x * x)) AS size FROM sums GROUP BY id)
        SELECT id, if(size > 0, list_transform(v, lambda x: x / size), list_resize([]::DOUBLE[], 384, 0)) AS v
        FROM {texts} LEFT JOIN vectors USING (id))"""


def add_rank(scores: str, order_by: str = "round(score, 9) DESC, d") -> str:
    return f"(SELECT *, (row_number() OVER (PARTITION BY q ORDER BY {order_by}))::INTEGER AS rank FROM {scores})"


def fuse_rrf(lexical_scores: str, semantic_scores: str, constant: int = 60) -> str:
    scores = f"""(
        SELECT q, d, a.rank AS lexical_rank, b.rank AS semantic_rank,
            1 / ({constant} + a.rank) + 1 / ({constant} + b.rank) AS score
        FROM {add_rank(lexical_scores)} a JOIN {add_rank(semantic_scores)} b USING (q, d))"""
    return add_rank(scores, "score DESC, lexical_rank")


def top_ten(
    ranks: str,
    query_id: str = "declaration_id",
    doc_id: str = "regulation_id",
    more: str = "",
) -> str:
    return f"SELECT q AS {query_id}, rank, d AS {doc_id}, score{more} FROM {ranks} WHERE rank <= 10"


def label_outcomes(
    labels: str, runs: str = RUNS, rankings: str = "run_rankings"
) -> str:
    return f"""(
        SELECT * FROM {runs} CROSS JOIN {labels}
        LEFT JOIN (
            SELECT run_name, declaration_id, regulation_id AS expected_regulation_id, min(rank) AS expected_rank
            FROM {rankings} WHERE rank >= 1 GROUP BY ALL
        ) USING (run_name, declaration_id, expected_regulation_id))"""
