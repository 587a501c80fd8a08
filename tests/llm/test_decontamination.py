"""Test phrase search and contamination detection against a brute-force sliding-window scan."""

import random
import re
from collections import Counter

import pyarrow as pa

from tariffmatch.llm import decontamination, positional_index
from tariffmatch.llm.decontamination import find_contamination
from tariffmatch.llm.positional_index import PositionalIndex
from tariffmatch.runtime.workspace import store
from tests.llm.corpora import (
    documents,
    make_edge_case_records,
    generate_text,
    table,
    words,
)
from tests.support import LARGE_SCALE_CONF, physical_plan, rows


def terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(records, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        tokens = terms(text)
        for start in range(max(len(tokens) - 9, 1) if tokens else 0):
            item_ids_by_ngram.setdefault(tuple(tokens[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text in records:
        tokens = terms(text)
        hit_positions = set()
        item_ids = set()
        for size in {*map(len, item_ids_by_ngram)}:
            for start in range(len(tokens) - size + 1):
                if matched := item_ids_by_ngram.get(
                    tuple(tokens[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched
        yield doc_id, len(tokens), len(hit_positions), tuple(
            sorted(map(str, item_ids - {None}))
        ), bool(hit_positions)


def test_reports_match_brute_force_with_and_without_broadcasts(spark, settings):
    rng = random.Random(9)
    long, other = words(rng, 40), words(rng, 12)
    items = [
        (10, " ".join(long)),
        (9, " ".join(long[5:20])),
        (9, "Éa Ri"),
        (3, "ka " * 12),
        (4, None),
        (5, "?!"),
    ]
    items += [
        (6, "mota"),
        (None, " ".join(other)),
        (7, "never seen anywhere"),
        (8, "ka ri mo"),
    ]
    leaks = [
        long[i : i + size] for i, size in [(0, 40), (3, 9), (3, 10), (30, 10), (6, 13)]
    ] + [other, ["ka"] * 25]
    texts = [
        f"{generate_text(rng, 20)} {', '.join(leak).upper()}.\n{generate_text(rng, 5)}"
        for leak in leaks
    ]
    texts += [
        " ".join(long),
        "éa ri",
        "ÉA-ri",
        generate_text(rng, 30_000) + " " + " ".join(long[-10:]),
    ]
    records = [
        *enumerate(texts),
        (50, " ".join(long[:5])),
        (50, " ".join(other[:5] + long[5:10])),
        *make_edge_case_records(1000),
    ]
    docs = documents(spark, records)
    benchmark = table(spark, items, item_id=pa.int64(), text=pa.string())

    for conf in ({}, LARGE_SCALE_CONF):
        settings(conf)
        report = rows(find_contamination(docs, benchmark).drop("spans"))
        assert Counter((*row[:3], tuple(row[3]), row[4]) for row in report) == Counter(
            brute_force_contamination(records, items)
        )


def test_postings_are_scanned_once(spark, settings, monkeypatch):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    plans = []

    def record_plan_and_store(frame, folder=None):
        plans.append(physical_plan(frame))
        return store(frame, folder)

    for module in (decontamination, positional_index):
        monkeypatch.setattr(module, "store", record_plan_and_store)
    benchmark = table(spark, [(1, "ka ri mo")], item_id=pa.int64(), text=pa.string())
    assert rows(
        find_contamination(documents(spark, [(1, "ta Ka ri mo")]), benchmark),
        "n_words",
        "n_hit",
    ) == [(4, 3)]
    assert (
        len(re.findall(r"FileScan parquet \[term#.*/postings", "\n".join(plans))) == 1
    )


def test_reloaded_index_supports_phrase_and_proximity_queries(spark, tmp_path):
    texts = [
        "the quick fox",
        "the quick brown fox",
        "the very very quick fox",
        "the quick",
        "quick the",
    ]
    PositionalIndex.build(documents(spark, enumerate(texts)), str(tmp_path / "index"))
    index = PositionalIndex.load(spark.newSession(), str(tmp_path / "index"))
    queries = [(1, ["the", "quick", "fox"]), (2, [])]
    phrases = table(
        index.postings.sparkSession,
        queries,
        phrase=pa.int64(),
        terms=pa.list_(pa.string()),
    )

    def find_matches(slop):
        matches = index.search(phrases, slop).join(index.documents(), "document")
        assert not re.search(
            "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(matches)
        )
        return rows(matches, "doc_id", "first", "last")

    assert find_matches(0) == [(0, 0, 2)]
    assert find_matches(1) == [(0, 0, 2), (1, 0, 3)]
