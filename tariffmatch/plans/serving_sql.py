"""Reference SQL for :mod:`tariffmatch.plans.serving`. Builds and searches the index in a single query."""

from tariffmatch.plans import shared_sql as sql
from tariffmatch.plans.corpus_sql import CORPUS_TEXTS, QUERY_TEXTS

SEARCH_STORED_INDEX = " UNION ALL ".join(
    f"""SELECT '{analyzer}' AS analyzer, *
        FROM ({sql.top_ten(sql.add_rank(sql.tfidf_scores(count_terms, QUERY_TEXTS, CORPUS_TEXTS)), "item_id", "doc_id")})"""
    for analyzer, count_terms in {
        "word": sql.word_counts,
        "char_wb": sql.char_wb_counts,
    }.items()
)
