"""Tests for reranking with pair models and text-based rules."""

import sys
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PythonException

from tariffmatch import PairModel, candidate_pairs, rerank
from tariffmatch.operators import pretrained
from tariffmatch.operators.reports import literal_rows
from tariffmatch.operators.reranking import (
    add_text_comparison_flags,
    demote_flagged_pairs,
)
from tariffmatch.plans import ranking, reranking
from tariffmatch.sources.csv_files import RANKING_SCHEMA
from tariffmatch.sources.tables import read_table
from tests import plain
from tests.support import rows


def make_reranking_inputs(spark, details, *descriptions):
    return (
        literal_rows(
            spark,
            [("d", n + 1, text, 0.0) for n, text in enumerate(descriptions)],
            RANKING_SCHEMA,
        ),
        literal_rows(
            spark,
            [("d", "Валы,", details)],
            "declaration_id string, g31_1 string, desc_extention string",
        ),
        literal_rows(
            spark,
            [(text, text) for text in descriptions],
            "regulation_id string, description string",
        ),
    )


def test_custom_model_receives_batches_and_ties_keep_original_order(spark):
    def score(pairs):
        assert len(pairs) <= 2 and all(query == "Валы," for query, _ in pairs)
        return [len(document) for _, document in pairs]

    pairs_df = candidate_pairs(
        *make_reranking_inputs(spark, None, "c", "zz", "aa", "b")
    ).strict()
    reranked_df = rerank(pairs_df, PairModel(lambda: score, batch_size=2), top_k=3)
    assert rows(reranked_df) == [
        ("d", 1, "zz", 2.0, 2),
        ("d", 2, "aa", 2.0, 3),
        ("d", 3, "c", 1.0, 1),
    ]


@pytest.mark.parametrize("scores", [[], [None], [np.inf]])
def test_missing_or_non_finite_score_raises(spark, scores):
    with pytest.raises(PythonException, match="one finite score"):
        rerank(
            candidate_pairs(*make_reranking_inputs(spark, None, "a")).kept,
            PairModel(lambda: lambda pairs: scores),
        ).collect()


def test_every_candidate_is_paired_or_quarantined(spark, awkward_dir, tmp_path):
    n_valid = reranking.candidate_pairs(spark, awkward_dir, str(tmp_path)).count()
    n_rejected = read_table(spark, str(tmp_path), "quarantine").count()
    assert (
        n_valid + n_rejected
        == read_table(spark, awkward_dir, "run_rankings")
        .filter("run_name = 'broker'")
        .count()
    )
    with pytest.raises(ValueError, match="unknown_declaration.*unknown_regulation"):
        reranking.candidate_pairs(spark, awkward_dir, strict=True)


def test_numeric_limit_is_satisfied_by_any_in_range_value_with_same_unit(spark):
    limits = (
        "более 80 кВт",
        "не более 30 кВт",
        "более 10 кВт, но не более 20 кВт",
        "более 99 кг",
        "прочие",
    )
    reranked_df = demote_flagged_pairs(
        add_text_comparison_flags(
            *make_reranking_inputs(spark, "30 кВт или 80 кВт, не более 5 кг", *limits)
        ),
        "contradicted",
    )
    assert [row[3:] for row in rows(reranked_df)] == [
        (2, False),
        (4, False),
        (5, False),
        (1, True),
        (3, True),
    ]


def test_negation_demotes_only_candidates_affirming_the_full_phrase(spark):
    texts = (
        "Валы с покрытием",
        "Валы для сушки тканей",
        "Валы без покрытия",
        "Валы для сушки кож",
        "Валы прочие",
    )
    reranked_df = demote_flagged_pairs(
        add_text_comparison_flags(
            *make_reranking_inputs(spark, "БЕЗ ПОКРЫТИЯ; не для сушки ткани", *texts)
        ),
        "denied",
    )
    assert [row[3:] for row in rows(reranked_df)] == [
        (3, False),
        (4, False),
        (5, False),
        (1, True),
        (2, True),
    ]


def test_negation_reranking_improves_mrr_on_unseen_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    baseline_mrr, reranked_mrr = (
        plain.reciprocal_ranks(
            job(spark, data_dir).collect(), plain.read(data_dir, "label_sheet")
        ).mean()
        for job in (ranking.rank_hybrid, reranking.rerank_negation)
    )
    assert reranked_mrr > baseline_mrr


def test_pretrained_models_load_offline_at_pinned_revisions(monkeypatch):
    load_options = {}

    # Stub for the optional sentence_transformers models that only records how it is called.
    def fake_model(name, **options):
        load_options[name] = options
        return SimpleNamespace(
            encode=lambda texts, **_: np.ones((len(texts), 384)),
            predict=lambda pairs, **_: [0.5],
        )

    fake_module = SimpleNamespace(
        SentenceTransformer=fake_model, CrossEncoder=fake_model
    )
    monkeypatch.setitem(sys.modules, "sentence_transformers", fake_module)
    assert pretrained.pretrained_encoder().load()(["a", "b"]).shape == (2, 384)
    assert pretrained.pretrained_pair_model().load()([("a", "b")]) == [0.5]
    revisions = [options["revision"] for options in load_options.values()]
    assert revisions == [pretrained.ENCODER_REVISION, pretrained.PAIR_MODEL_REVISION]
    assert all(options["local_files_only"] for options in load_options.values())
