"""Test near-duplicate clustering against brute-force pairwise edit distance."""

import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tariffmatch.llm import near_duplicates
from tariffmatch.llm.components import connected_components
from tariffmatch.llm.near_duplicates import NearDuplicates
from tariffmatch.llm.order_minhash import Shingles
from tariffmatch.runtime.sizing import GROUP_ROWS
from tests.llm.corpora import (
    documents,
    make_edge_case_records,
    generate_text,
    table,
    words,
)
from tests.llm.test_words import edit_distance
from tests.support import LARGE_SCALE_CONF, rows


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1), "bb")
    return edited


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    base, passage = words(rng, 100), words(rng, 60)
    texts = [apply_random_edits(rng, base, rng.randint(0, 8)) for _ in range(50)]
    texts += itertools.accumulate(
        range(12),
        lambda text, _: apply_random_edits(rng, text, 3),
        initial=words(rng, 100),
    )
    texts += [words(rng, rng.randint(0, 40)) + passage for _ in range(30)]
    texts += [base[50:] + base[:50], *[base] * 20, *(["ka"] * n for n in (40, 45, 90))]
    texts += [words(rng, 80) for _ in range(9)]
    rng.shuffle(texts)
    records = [
        *enumerate(map(" ".join, texts)),
        (500, ", ".join(base).upper()),
        *make_edge_case_records(1000),
    ]

    def hash_shingles(text):
        tokens = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        return [
            hash(tuple(tokens[start : start + 5]))
            for start in range(max(len(tokens) - 4, 1))
        ]

    def is_similar(left, right):
        max_length = max(len(left), len(right))
        overlap = (Counter(left) & Counter(right)).total()
        return (
            5 * (max_length - overlap) <= max_length
            and 5 * edit_distance(left, right) <= max_length
        )

    hashes = {
        doc_id: hash_shingles(text) for doc_id, text in records if doc_id is not None
    }
    return records, find_connected_components(
        hashes,
        [
            (a, b)
            for a, b in itertools.combinations(hashes, 2)
            if is_similar(hashes[a], hashes[b])
        ],
    )


@pytest.mark.parametrize("route", ["whole circles", "blocks"])
def test_clusters_match_brute_force_pairwise_comparison(
    spark, settings, monkeypatch, corpus, route
):
    records, expected = corpus
    if route == "blocks":
        settings(LARGE_SCALE_CONF | {GROUP_ROWS.setting: 20})
        monkeypatch.setattr(near_duplicates, "VISITORS", 1)
    detector = (
        NearDuplicates(block_bytes=4000) if route == "blocks" else NearDuplicates()
    )
    actual = rows(detector.classes(documents(spark, records)))
    assert Counter(actual) == Counter(
        (n, expected.get(n), expected.get(n) != n) for n, _ in records
    )
    assert 20 < len(set(expected.values())) < 70


def test_deduplicate_keeps_one_row_per_cluster_including_long_documents(spark):
    rng = random.Random(5)
    long_doc = words(rng, 30_000)
    shared_prefix_doc = long_doc[:15_000] + words(rng, 15_000)
    texts = [
        " ".join(text)
        for text in (
            apply_random_edits(rng, long_doc, 300),
            long_doc,
            shared_prefix_doc,
        )
    ]
    docs = documents(
        spark, [*enumerate(texts), (None, "kari mota"), *make_edge_case_records(1000)]
    )
    deduped_df = NearDuplicates().deduplicate(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert [n for (n,) in rows(deduped_df, "doc_id")] == [
        None,
        None,
        0,
        2,
        999,
        1000,
        1003,
        1004,
        1005,
        1006,
    ]


def test_sketches_are_sensitive_to_order_and_repetition():
    rng = random.Random(6)
    parts = [generate_text(rng, 300) for _ in range(6)]
    texts = [
        " ".join(parts),
        " ".join(parts) + " one more",
        " ".join(reversed(parts)),
        " ".join(parts * 3),
    ]
    original, *others = Shingles.of(pa.array(texts), 5).sketch(sketches=200, picks=3)
    near_duplicate, reordered, repeated = (
        (original == other).mean() for other in others
    )
    assert near_duplicate > 0.95 and reordered < 0.15 and repeated < 0.15


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = random.Random(7).sample(range(40), 40)
    edges = [
        *itertools.pairwise(path_nodes),
        *((99, n) for n in range(50, 99)),
        (200, 200),
        (301, 300),
        (300, 301),
    ]
    expected = find_connected_components(itertools.chain(*edges), edges)
    actual = connected_components(table(spark, edges, a=pa.int64(), b=pa.int64()))
    assert rows(actual.table) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
