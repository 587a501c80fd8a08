"""Tests for reciprocal rank fusion (RRF), top-k selection and quarantining of invalid stored scores."""

import pytest

from tariffmatch import fuse_rankings
from tariffmatch.operators.reports import literal_rows
from tariffmatch.plans import fusion
from tariffmatch.sources.csv_files import RANKING_SCHEMA
from tariffmatch.sources.tables import read_table
from tests.support import rows


def make_ranking_df(spark, ranks):
    return literal_rows(
        spark,
        [("d", rank, regulation_id, 0.0) for regulation_id, rank in ranks],
        RANKING_SCHEMA,
    )


def test_rrf_prefers_high_rank_in_both_inputs_over_single_top_rank(spark):
    ranks_by_id = {"both": (3, 4), "near": (2, 6), "one_sided": (1, 16), "far": (8, 36)}
    ranking_dfs = (
        make_ranking_df(spark, [(key, ranks[i]) for key, ranks in ranks_by_id.items()])
        for i in (0, 1)
    )
    assert rows(fuse_rankings(*ranking_dfs, top_k=3)) == [
        ("d", 1, "both", pytest.approx(0.031498016)),
        ("d", 2, "near", pytest.approx(0.031280547)),
        ("d", 3, "one_sided", pytest.approx(0.029551337)),
    ]


def test_rrf_breaks_ties_by_lexical_rank(spark):
    fused_df = fuse_rankings(
        make_ranking_df(spark, [("z", 1), ("a", 2)]),
        make_ranking_df(spark, [("z", 2), ("a", 1)]),
    )
    assert rows(fused_df) == [
        ("d", 1, "z", 1 / 61 + 1 / 62),
        ("d", 2, "a", 1 / 61 + 1 / 62),
    ]


@pytest.mark.parametrize(
    "semantic", [[("a", 1)], [("a", 1), ("b", 2), ("b", 3)], [("a", 1), ("c", 2)]]
)
def test_rrf_rejects_rankings_with_mismatched_pairs(spark, semantic):
    with pytest.raises(ValueError, match="same pairs"):
        fuse_rankings(
            make_ranking_df(spark, [("a", 1), ("b", 2)]),
            make_ranking_df(spark, semantic),
        )


def test_every_declaration_is_either_fused_or_quarantined(spark, awkward_dir, tmp_path):
    fused_ids_df = (
        fusion.fuse_rrf(spark, awkward_dir, str(tmp_path))
        .select("declaration_id")
        .distinct()
    )
    quarantine_df = read_table(spark, str(tmp_path), "quarantine")
    all_ids_df = (
        read_table(spark, awkward_dir, "pair_scores")
        .select("declaration_id")
        .dropna()
        .distinct()
    )
    assert rows(fused_ids_df.union(quarantine_df.select("declaration_id"))) == rows(
        all_ids_df
    )
    reasons = {reason for _, reason in rows(quarantine_df)}
    assert reasons == {
        "null_regulation",
        "repeated_pair",
        "unmatched_pair",
        "score_not_finite",
    }


def test_smaller_top_k_is_prefix_and_invalid_rows_are_quarantined(
    spark, awkward_dir, tmp_path
):
    ranking_df = fusion.top_k(spark, awkward_dir, str(tmp_path), k=2000)
    assert ranking_df.filter("declaration_id = 'D000000001'").count() == 600
    assert rows(ranking_df.filter("rank <= 3")) == rows(
        fusion.top_k(spark, awkward_dir, k=3)
    )
    assert set(rows(read_table(spark, str(tmp_path), "quarantine"), "reason")) == {
        ("null_id",),
        ("score_not_finite",),
    }


@pytest.mark.parametrize(
    ("job", "arguments", "message"),
    [
        (fusion.top_k, {"k": 0}, "top_k must be positive"),
        (fusion.top_k, {"strict": True}, "score_not_finite"),
        (fusion.fuse_rrf, {"k": 0}, "top_k must be positive"),
        (fusion.fuse_rrf, {"constant": 0}, "constant must be positive"),
        (fusion.fuse_rrf, {"strict": True}, "repeated_pair"),
        (fusion.align_rankings, {"strict": True}, "same pairs"),
    ],
)
def test_raises_on_invalid_arguments_or_strict_mode_violations(
    spark, awkward_dir, job, arguments, message
):
    with pytest.raises(ValueError, match=message):
        job(spark, awkward_dir, **arguments)
