"""Tests that settings propagate from jobs and the command line to the rankers."""

import numpy as np
import pyarrow.compute as pc
import pytest

from tariffmatch import ModelEncoder
from tariffmatch.plans import experiments, ranking
from tariffmatch.sources.csv_files import read_predictions
from tests.support import copy_tables, rows


def test_batch_size_and_device_propagate_to_model(spark, awkward_dir):
    def load_model(device):
        def encode(texts):
            assert device == "gpu:1" and len(texts) <= 3
            return np.ones((len(texts), 2))

        return encode

    assert ranking.rank_dense(
        spark,
        awkward_dir,
        ModelEncoder(load_model, 2),
        top_k=1,
        batch_size=3,
        device="gpu:1",
    ).count()


def test_tuning_writes_predictions_for_all_declarations_with_best_setting(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    dev_dir = copy_tables(
        data_dir,
        tmp_path / "dev",
        label_sheet=lambda t: t.filter(pc.field("split") != "holdout"),
    )
    candidate_settings = [
        {"method": "bm25", "document_columns": ["code"]},
        *['{"method": "bm25", "k1": 1}'] * 2,
    ]
    report = experiments.tune_ranking_job(
        spark, dev_dir, str(tmp_path), candidate_settings, top_k=4
    )
    assert rows(report, "setting_no", "is_best") == [(1, False), (2, True), (3, False)]
    predictions = read_predictions(spark, f"{tmp_path}/predictions.csv").drop("score")
    assert rows(predictions) == rows(
        ranking.rank_bm25(spark, data_dir, top_k=4, k1=1).drop("score")
    )


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"settings": [{"analyzer": "syllable"}]}, "analyzer kind"),
        ({"settings": [{"document_columns": ["title"]}]}, "missing columns.*title"),
        ({"settings": [{"constant": 0}]}, "constant must be positive"),
        ({"settings": [{"colour": "red"}]}, "unknown settings"),
        ({"top_k": 0}, "top_k must be positive"),
        ({"batch_size": 0}, "batch_size must be positive"),
        ({"device": "cuda"}, "on the cpu"),
    ],
)
def test_invalid_settings_are_rejected(spark, awkward_dir, options, message):
    with pytest.raises(ValueError, match=message):
        experiments.tune_ranking_job(spark, awkward_dir, **options)
