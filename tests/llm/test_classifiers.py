"""Test the toxicity, quality and language classifiers on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tariffmatch.llm.arrays import mix64, sigmoid
from tariffmatch.llm.language import LanguageModel
from tariffmatch.llm.network import fit_temperature
from tariffmatch.llm.quality import QualityModel, fit_word_vectors
from tariffmatch.llm.toxicity import KneserNeyPair, ToxicityModel
from tariffmatch.llm.training import sample_labelled_documents
from tariffmatch.llm.words import TokenizedTexts
from tests.llm.corpora import (
    documents,
    make_edge_case_records,
    generate_text,
    table,
    words,
)
from tests.support import physical_plan, rows

TRAINED, TOTAL = 300, 400
# Synthetic placeholders for toxic language.
TOXIC_WORDS = ["grumblox", "snarfle", "blargh"]


def abusive(rng):
    return " ".join(
        rng.choice(TOXIC_WORDS) if i % 15 == 7 else word
        for i, word in enumerate(words(rng, 90))
    )


def junk(rng):
    return rng.choice(
        ["{0} " * 80, " | ".join(words(rng, 60)), "$$$ ".join(words(rng, 60))]
    ).format(*words(rng, 1))


def make_labels_df(spark, records, name):
    return table(spark, records, doc_id=pa.int64(), **{name: pa.int32()})


@pytest.mark.parametrize(
    ("model", "column", "odd_one", "its_label"),
    [(ToxicityModel, "toxic", abusive, 1), (QualityModel, "quality", junk, 0)],
)
def test_classifies_held_out_documents_and_scores_edge_cases(
    spark, model, column, odd_one, its_label
):
    rng = random.Random(1)
    texts = [
        (n, odd_one(rng) if n % 4 == 0 else generate_text(rng, rng.randint(40, 150)))
        for n in range(TOTAL)
    ]
    labels = [(n, its_label if n % 4 == 0 else 1 - its_label) for n in range(TOTAL)]
    docs = documents(
        spark,
        [*texts, *make_edge_case_records(1000), (2000, generate_text(rng, 200_000))],
    )
    fitted = model.fit(
        docs,
        make_labels_df(
            spark,
            [*labels[:TRAINED], *labels[:5], (None, 1), (301, None), (302, 7)],
            column,
        ),
    )
    scored = rows(fitted.score(docs), "doc_id", "predicted", "score")

    assert len(scored) == docs.count() and all(
        0 <= score <= 1 and pred == (score >= 0.5) for _, pred, score in scored
    )
    assert len({row[:2] for row in scored} & {*labels[TRAINED:]}) >= 0.97 * (
        TOTAL - TRAINED
    )
    assert [score for doc_id, _, score in scored if doc_id in (1000, 1001, 1002)] == [
        0,
        0,
        0,
    ]
    assert len({row for row in scored if row[0] == 999}) == 1
    assert (
        rows(fitted.score(docs.repartition(3)), "doc_id", "predicted", "score")
        == scored
    )


@pytest.mark.parametrize(
    ("model", "column"), [(ToxicityModel, "toxic"), (QualityModel, "quality")]
)
def test_model_fitted_on_empty_input_predicts_negative_class(spark, model, column):
    empty_df = documents(spark, [])
    fitted = model.fit(empty_df, make_labels_df(spark, [], column))
    assert rows(fitted.score(empty_df)) == []
    assert rows(fitted.score(documents(spark, [(1, "kari")])), "predicted") == [(0,)]


def test_kneser_ney_probabilities_sum_to_one_and_agree_on_rare_words():
    hashes = mix64(np.arange(1, 6, dtype=np.uint64))
    bigrams = (
        hashes[[0, 1, 2, 0, 1]],
        hashes[[1, 1, 1, 2, 3]],
        np.array([[5, 2, 1, 1, 0], [1, 4, 1, 0, 1]]),
    )
    unigrams = hashes[:4], np.array([[0, 3, 1, 0], [0, 3, 0, 1]])
    pair = KneserNeyPair(
        unigrams, (hashes[:3], np.array([[6, 2, 1], [1, 5, 1]])), bigrams, discount=1.0
    )
    for previous in hashes:
        np.testing.assert_allclose(
            np.exp(pair.log_probabilities(np.full(5, previous), hashes)).sum(axis=1), 1
        )
    np.testing.assert_allclose(*pair.log_probabilities(hashes[[4, 4]], hashes[[2, 3]]))


def test_sampling_respects_row_and_byte_limits_without_truncating_texts(spark):
    docs = documents(spark, [(n, f"{n:010d}" * (1 + n % 2)) for n in range(200)])
    labels = make_labels_df(spark, [(n, n % 2) for n in range(200)], "label")
    sample = sample_labelled_documents(docs, labels, max_rows=30, max_bytes=400)
    assert rows(sample.groupBy("label", F.length("text")).count()) == [
        (0, 10, 30),
        (1, 20, 20),
    ]
    assert rows(
        sample_labelled_documents(docs.repartition(5), labels.repartition(3), 30, 400)
    ) == rows(sample)


def test_words_with_shared_context_have_similar_vectors(spark):
    texts = ["red cat runs", "red dog runs", "tall oak stands", "tall elm stands"] * 3
    vectors = fit_word_vectors(documents(spark, enumerate(texts)), dimensions=256)
    cat, dog, oak = vectors.table.T[
        vectors.terms.of(TokenizedTexts.split(pa.array(["cat dog oak"])))
    ]
    assert cat @ dog > 0.35 > cat @ oak


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels, np.ones(len(labels))) == pytest.approx(
        3, rel=0.1
    )


def test_identifies_languages_across_scripts_and_rejects_unknown_languages(spark):
    rng = random.Random(2)
    # One language is written in two scripts.
    variants = [("aa", "one"), ("cc", "one"), ("bb", "two")] * 60
    labelled = [
        (n, generate_text(rng, rng.randint(5, 200), code), lang)
        for n, (code, lang) in enumerate(variants)
    ]
    edge_cases = [(500, None, "one"), (501, "123", "digits"), (502, "kari", None)]
    model = LanguageModel.fit(
        documents(spark, labelled[:150] + edge_cases, lang=pa.string())
    )

    extra = [
        (600, "γλώσσα άγνωστη " * 40),
        (601, generate_text(rng, 200_000, "bb").upper()),
    ]
    docs = documents(
        spark,
        [row[:2] for row in labelled[150:]] + extra + make_edge_case_records(1000),
    )
    predictions = rows(model.predict(docs))
    preds_by_id = {row[0]: row[1:] for row in predictions}
    assert len(predictions) == docs.count() and all(
        0 <= score <= 1 for _, score, _ in preds_by_id.values()
    )
    assert all(preds_by_id[n][::2] == (lang, False) for n, _, lang in labelled[150:])
    assert (
        min(preds_by_id[n][1] for n, text, _ in labelled[150:] if len(text) > 500) > 0.8
    )
    assert (
        preds_by_id[600][0] in ("one", "two")
        and preds_by_id[600][2]
        and preds_by_id[601][::2] == ("two", False)
    )
    assert {preds_by_id[n] for n in range(1000, 1004)} == {("und", 0, True)}

    accepted_df = model.accepted(docs)
    assert accepted_df.columns == docs.columns and "Exchange" not in physical_plan(
        accepted_df
    )
    assert rows(accepted_df, "doc_id") == [row[:1] for row in predictions if not row[3]]


def test_empty_language_model_rejects_only_texts_without_letters(spark):
    empty_df = documents(spark, [], lang=pa.string())
    model = LanguageModel.fit(empty_df)
    assert rows(model.predict(empty_df)) == []
    assert rows(model.predict(documents(spark, [(1, "kari"), (2, "7")]))) == [
        (1, "und", 0, False),
        (2, "und", 0, True),
    ]
