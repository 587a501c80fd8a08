"""Test sharded language models against a dictionary-based reference implementation."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tariffmatch.llm import blocks
from tariffmatch.llm.cross_entropy import CrossEntropyModel
from tariffmatch.runtime.sizing import BLOCK_BYTES
from tests.llm.corpora import documents, make_edge_case_records, generate_text
from tests.support import rows


def tokens(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())


def fit_reference_bigram_model(texts, vocabulary, discount):
    def extract_bigrams(text):
        terms = [word if word in vocabulary else "?" for word in tokens(text)]
        return list(zip(["^", *terms], terms))

    counts = Counter(pair for text in texts for pair in extract_bigrams(text))
    totals = Counter(left for left, _ in counts.elements())
    successors = Counter(left for left, _ in counts)
    predecessors = Counter(right for _, right in counts)

    def compute_probability(left, right):
        uniform_mass = discount * len(predecessors) / (len(vocabulary) + 1)
        unigram = (max(predecessors[right] - discount, 0) + uniform_mass) / len(counts)
        discounted_count = max(counts[left, right] - discount, 0)
        return (
            (discounted_count + discount * successors[left] * unigram) / totals[left]
            if totals[left]
            else unigram
        )

    return lambda text: [
        -math.log2(compute_probability(*pair)) for pair in extract_bigrams(text)
    ]


@pytest.mark.parametrize(("min_share", "discount"), [(1e-6, 1.0), (2e-3, 0.7)])
def test_losses_match_reference_kneser_ney(spark, monkeypatch, min_share, discount):
    monkeypatch.setattr(blocks, "RECORDS_IN_MEMORY", 500)
    rng = random.Random(10)
    target = [generate_text(rng, 100) for _ in range(40)]
    texts = [
        generate_text(rng, rng.randint(30, 200), "aa" if n % 2 else "bb")
        for n in range(60)
    ] + [generate_text(rng, 100_000, "bb")]
    records = [*enumerate(texts), *make_edge_case_records(1000)]
    docs = documents(spark, records)
    model = CrossEntropyModel.fit(
        documents(spark, enumerate([*target, None])), docs, min_share, discount
    )
    scored = rows(model.score(docs))

    word_counts = Counter(word for text in target for word in tokens(text))
    vocabulary = {word for word, count in word_counts.items() if count >= 2}
    models = [
        fit_reference_bigram_model(corpus, vocabulary, discount)
        for corpus in (target, [text for _, text in records])
    ]
    losses = defaultdict(list)
    for doc_id, text in records:
        losses[doc_id] += zip(*(loss_fn(text) for loss_fn in models))
    means = {
        n: np.mean(doc_losses or [(0, 0)], axis=0)
        for n, doc_losses in losses.items()
        if n is not None
    }
    expected = [
        (n, len(losses[n]), *means[n], means[n][0] - means[n][1]) for n in sorted(means)
    ]
    np.testing.assert_allclose(scored, expected, atol=1e-5)
    assert max(row[4] for row in scored[1:60:2]) < min(row[4] for row in scored[0:60:2])


def test_word_seen_twice_keeps_counts_regardless_of_min_share(spark):
    target = documents(
        spark, enumerate([generate_text(random.Random(11), 2000), *["вода реми"] * 2])
    ).select("text")
    records = [
        (1, "вода реми"),
        (2, "нука тожи"),
        (3, "ka вода ri нука"),
        *make_edge_case_records(1000),
    ]
    background = documents(spark, records)
    all_broadcast = rows(CrossEntropyModel.fit(target, background).score(background))
    none_broadcast = rows(
        CrossEntropyModel.fit(target, background, min_share=1).score(
            documents(spark, records)
        )
    )
    assert none_broadcast == all_broadcast
    assert none_broadcast[0][2] < none_broadcast[1][2]


def test_shard_count_scales_with_text_size(spark, settings):
    settings({BLOCK_BYTES.setting: 24_000, "spark.sql.shuffle.partitions": 1})
    text = generate_text(random.Random(12), 2000)
    docs = documents(spark, [(1, text)])
    model = CrossEntropyModel.fit(docs, docs)
    assert model.shards == 4
    vocabulary = {word for word, count in Counter(tokens(text)).items() if count >= 2}
    loss = np.mean(fit_reference_bigram_model([text], vocabulary, 1.0)(text))
    np.testing.assert_allclose(
        rows(model.score(docs)), [(1, 2000, loss, loss, 0)], atol=1e-5
    )


def test_empty_tables_give_uniform_models(spark):
    empty_df = documents(spark, [])
    model = CrossEntropyModel.fit(empty_df, empty_df)
    assert rows(model.score(empty_df)) == []
    assert rows(model.score(documents(spark, [(1, "kari mota")]))) == [(1, 2, 0, 0, 0)]
