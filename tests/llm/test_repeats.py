"""Test passage deduplication against a brute-force index of all sliding windows."""

import random
import re
from collections import Counter

import pytest

from tariffmatch.llm import repeats
from tariffmatch.llm.repeats import remove_repeats
from tests.llm.corpora import documents, make_edge_case_records, generate_text, words
from tests.support import LARGE_SCALE_CONF, physical_plan, rows

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def brute_force_deduplicate_passages(records, window):
    tokenized_docs = [
        (doc_id, WORD_PATTERN.findall(text or "")) for doc_id, text in records
    ]

    def get_windows(doc_id, tokens):
        return (
            []
            if doc_id is None
            else [
                tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)
            ]
        )

    min_ids = {}
    for doc_id, tokens in tokenized_docs:
        min_ids |= {
            passage: min(min_ids.get(passage, doc_id), doc_id)
            for passage in get_windows(doc_id, tokens)
        }
    for doc_id, tokens in tokenized_docs:
        starts = [
            i
            for i, passage in enumerate(get_windows(doc_id, tokens))
            if min_ids[passage] < doc_id
        ]
        removed = {pos for start in starts for pos in range(start, start + window)}
        yield doc_id, len(tokens), len(removed), tuple(
            word for pos, word in enumerate(tokens) if pos not in removed
        )


@pytest.mark.parametrize(
    ("window", "group_suffixes"), [(50, 10_000), (50, 40), (9, 400), (3, 2000)]
)
def test_retained_words_match_brute_force(spark, settings, window, group_suffixes):
    settings(LARGE_SCALE_CONF)
    rng = random.Random(8)
    passage, unique = words(rng, 130), words(rng, 70)
    texts = [
        words(rng, rng.randint(0, 60))
        + passage[rng.randint(0, 50) : rng.randint(80, 130)]
        for _ in range(60)
    ]
    texts += [
        unique * 2,
        ["ka"] * 49,
        ["ka"] * 50,
        ["ka"] * 400,
        ["ka", "ri"] * 90,
        ["ri", "ka"] * 40,
        *[passage] * 9,
    ]
    texts += [rng.choices("ab", [30, 1], k=300) for _ in range(6)] + [
        words(rng, 8000) + passage[:50]
    ]
    rng.shuffle(texts)
    spaced_texts = (
        "".join(word + rng.choice([" ", "\n", " \t"]) for word in text)
        for text in texts
    )
    id_edge_cases = [
        (900, " ".join(passage)),
        (900, generate_text(rng, 140)),
        (None, " ".join(passage)),
    ]
    records = [
        *enumerate(spaced_texts, -5),
        *id_edge_cases,
        *make_edge_case_records(1000),
    ]

    result = remove_repeats(documents(spark, records), window, group_suffixes)
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(WORD_PATTERN.findall(row.text or "")),
        )
        for row in result.collect()
    ]
    assert Counter(actual) == Counter(brute_force_deduplicate_passages(records, window))
    assert "ReusedExchange" in physical_plan(result)


def test_removes_only_repeated_passage_and_trailing_whitespace(spark):
    texts = ["a b c d", " x\ta b  c\n\ny A b c ", "z b c d ", None, "a b"]
    docs = documents(spark, enumerate(texts))
    result = remove_repeats(docs, window=3)
    assert rows(result, "doc_id", "text", "removed.first", "removed.end") == [
        (0, "a b c d", [], []),
        (1, " x\ty A b c ", [1], [4]),
        (2, "z ", [1], [4]),
        (3, None, [], []),
        (4, "a b", [], []),
    ]
    assert rows(result, *docs.drop("text").columns) == rows(docs.drop("text"))


def test_exact_duplicates_are_emptied_without_suffix_tree_search(spark, monkeypatch):
    duplicates_searched = spark.sparkContext.accumulator(0)
    repeated_windows = repeats.repeated_windows

    def count_and_search(contexts, lead, doc_ids, window):
        duplicates_searched.add(int((doc_ids >= 100).sum()))
        return repeated_windows(contexts, lead, doc_ids, window)

    monkeypatch.setattr(repeats, "repeated_windows", count_and_search)
    rng = random.Random(3)
    passage = generate_text(rng, 80)
    texts = [
        passage,
        f"{generate_text(rng, 30)} {passage}",
        generate_text(rng, 50),
        generate_text(rng, 49),
    ]
    records = [*enumerate(texts), (0, passage), *enumerate(texts * 5, 100)]

    result = remove_repeats(documents(spark, records))
    actual = [
        (row.doc_id, row.n_words, row.n_removed, tuple(WORD_PATTERN.findall(row.text)))
        for row in result.collect()
    ]
    assert Counter(actual) == Counter(brute_force_deduplicate_passages(records, 50))
    assert duplicates_searched.value == 0
